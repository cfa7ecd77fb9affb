"""Upkeep of stored results: repeated runs, deletions, updates, boards from the store, alerts, gaps."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tests.streams_data import split_feed
from trendlens.operators import feed, gaps
from trendlens.plans import collection, posts, report, report_update, streams
from trendlens.schemas import LINES_SCHEMA, POSTS_SCHEMA, REPORT_SCHEMAS
from trendlens.sources.sinks import read_result
from trendlens.sources.tables import read_lines, read_posts


def sorted_rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def tables(spark, store: str) -> dict[str, list[str]]:
    return {name: sorted_rows(read_result(spark, store, name, schema)) for name, schema in REPORT_SCHEMAS.items()}


def test_updated_report_equals_a_full_recount(spark, small_dir, scratch):
    stored = read_posts(spark, f"{small_dir}/posts.parquet")
    batch = feed.enrich_posts(read_lines(spark, f"{small_dir}/feed_events.parquet"))
    report.build_trend_report(stored, f"{scratch}/0")
    half = batch.where("line_id % 2 = 0")
    assert report_update.update_trend_report(half, f"{scratch}/0", f"{scratch}/1").count()
    report_update.update_trend_report(batch, f"{scratch}/1", f"{scratch}/2")
    every = stored.union(batch.select(*POSTS_SCHEMA.fieldNames()))
    report.build_trend_report(every, f"{scratch}/full")
    assert tables(spark, f"{scratch}/2") == tables(spark, f"{scratch}/full")
    again = report_update.update_trend_report(batch, f"{scratch}/2", f"{scratch}/3")
    assert again.count() == 0
    assert tables(spark, f"{scratch}/3") == tables(spark, f"{scratch}/2")
    with pytest.raises(ValueError):
        report_update.update_trend_report(batch, f"{scratch}/3", f"{scratch}/3/")


def test_registered_boards_read_the_last_report(spark, small_dir, scratch):
    table = read_posts(spark, f"{small_dir}/posts.parquet")
    table.write.parquet(f"{scratch}/posts.parquet")
    posts.build_trend_report(spark, scratch)
    before = sorted_rows(posts.serve_trend_report(spark, scratch))
    table.limit(5).write.mode("append").parquet(f"{scratch}/posts.parquet")
    assert sorted_rows(posts.serve_trend_report(spark, scratch)) == before
    plan = posts.top_words(spark, scratch)._jdf.queryExecution().toString()
    assert "trend-reports" in plan and "posts.parquet" not in plan
    posts.build_trend_report(spark, scratch)
    assert sorted_rows(posts.serve_trend_report(spark, scratch)) != before


def line(number: int, value: dict) -> tuple:
    return number, dt.datetime(2026, 2, 2, 12, 0, number), json.dumps(value)


def made_up_post(post_id: str, text: str) -> dict:
    """A made-up feed document that passes the post shape check."""
    created = "Mon Feb 02 12:00:00 +0000 2026"
    return {"id_str": post_id, "text": text, "created_at": created, "user": {"id": 1}, "place": {"full_name": "A"}}


def test_collection_takes_new_posts_once_and_honours_deletions(spark, scratch):
    notice = {"delete": {"status": {"id_str": "late"}}}
    lines = spark.createDataFrame(
        [
            line(1, {"delete": {"status": {"id_str": "early"}}}),
            line(2, made_up_post("early", "deleted before it came")),
            line(4, made_up_post("new", "second delivery")),
            line(3, made_up_post("new", "first delivery")),
            line(5, made_up_post("late", "deleted after it came")),
            line(6, made_up_post("stored", "already there")),
            line(7, notice),
            line(8, {"delete": {"status": {"id_str": 77}}}),
        ],
        LINES_SCHEMA,
    )
    rows = [(name, *[None] * 17) for name in ("stored", "stored", "late", "77", None)]
    stored = spark.createDataFrame(rows, POSTS_SCHEMA)
    first = collection.load_feed_into_posts(stored, lines, f"{scratch}/1")
    got = sorted((row.post_id or "", row.text or "") for row in first.collect())
    assert got == [("", ""), ("77", ""), ("new", "first delivery"), ("stored", ""), ("stored", "")]
    assert spark.read.parquet(f"{scratch}/1/quarantine").count() == 3
    second = collection.load_feed_into_posts(first, lines, f"{scratch}/2")
    assert sorted_rows(second) == sorted_rows(first)


def test_alerts_do_not_depend_on_micro_batches_or_restarts(spark, medium_dir, scratch):
    whole = sorted_rows(streams.hashtag_velocity_alerts(spark, medium_dir))
    assert whole
    parts = split_feed(spark, medium_dir, f"{scratch}/feed", 6)
    seen = []
    for upto in (2, 4, 6):
        parts(upto)
        alerts = streams.hashtag_velocity_alerts(spark, medium_dir, f"{scratch}/run", f"{scratch}/feed", 1)
        seen.append(sorted_rows(alerts))
    assert seen[0] and len(seen[0]) < len(seen[1]) < len(seen[2])  # emitted as hours complete
    assert set(seen[0]) < set(seen[1]) < set(seen[2])
    assert seen[2] == whole


def test_gaps_equal_a_sorted_scan(spark, monkeypatch):
    monkeypatch.setattr(gaps, "CELLS_PER_RANGE", 3)
    draw, at, times = random.Random(1), dt.datetime(1969, 12, 30), []
    for _ in range(400):
        at += dt.timedelta(seconds=draw.choice([0, 0.5, 1, 9.999999, 10, 10.000001, 11, 45, 7000]))
        times.append(at)
    lines = spark.createDataFrame([(n, t, "") for n, t in enumerate(times)] + [(-1, None, "")], LINES_SCHEMA)
    found = gaps.silent_stretches(lines.repartition(5), 10)
    want = [(a, b, int((b - a).total_seconds())) for a, b in zip(times, times[1:]) if b - a > dt.timedelta(seconds=10)]
    assert sorted(map(tuple, found.collect())) == want
    assert gaps.silent_stretches(lines.limit(0), 10).count() == 0
