"""Streaming jobs equal their batch answers over several micro-batches and across a restart.

The source table is split, in line-id order, into several files.  The job
first runs over half of them (one file per micro-batch), stops, and is
started again on the same checkpoint after the rest have landed.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trendlens.operators import feed
from trendlens.plans import lines as line_plans
from trendlens.plans import streams
from trendlens.schemas import LINES_SCHEMA
from trendlens.streaming import jobs

PARTS = 4


def split_table(src: str, folder: str, parts: int = PARTS) -> list[str]:
    """Write the rows of ``src`` ordered by line_id as ``parts`` files; return their paths (not yet visible)."""
    table = pq.read_table(src).sort_by("line_id")
    staged = os.path.join(folder, "staged")
    os.makedirs(staged)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def land(paths: list[str], source: str) -> None:
    """Make staged files visible to the stream source (a rename is atomic)."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(source, os.path.basename(p)))


def rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def run_in_two_starts(spark, scratch, table_file, job):
    staged = split_table(table_file, scratch)
    source = os.path.join(scratch, "source")
    run_dir = os.path.join(scratch, "run")
    land(staged[: PARTS // 2], source)
    first = job(spark, None, run_dir=run_dir, source=source, max_files_per_trigger=1)
    first_rows = first.count()
    land(staged[PARTS // 2 :], source)
    final = job(spark, None, run_dir=run_dir, source=source, max_files_per_trigger=1)
    return first_rows, final


def test_leaderboard_continues_after_restart(spark, scratch, small_dir):
    first_rows, final = run_in_two_starts(
        spark, scratch, f"{small_dir}/feed_lines.parquet", streams.live_hashtag_leaderboard
    )
    expected = line_plans.raw_hashtag_counts(spark, small_dir)
    assert first_rows < expected.count()
    assert rows(final) == rows(expected)


def test_ingest_stream_exactly_once(spark, scratch, small_dir):
    _, final = run_in_two_starts(spark, scratch, f"{small_dir}/feed_events.parquet", streams.ingest_feed_stream)
    events = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    assert rows(final) == rows(feed.enrich_posts(events))
    quarantine = streams.ingest_quarantine(spark, os.path.join(scratch, "run"))
    assert rows(quarantine) == rows(feed.rejected(events))
    assert final.count() + quarantine.count() == events.count()


@pytest.mark.parametrize(
    "job,build",
    [
        (streams.stream_hashtag_counts_by_hour, jobs.stream_hashtag_counts_by_hour_query),
        (streams.stream_location_counts, jobs.stream_location_counts_query),
        (streams.stream_emoji_counts, jobs.stream_emoji_counts_query),
        (streams.stream_time_counts, jobs.stream_time_counts_query),
    ],
)
def test_running_counts_equal_batch(spark, scratch, small_dir, job, build):
    _, final = run_in_two_starts(spark, scratch, f"{small_dir}/feed_events.parquet", job)
    events = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    assert rows(final) == rows(build(events))


def test_dedupe_keeps_first_delivery_across_restart(spark, scratch, small_dir):
    _, final = run_in_two_starts(spark, scratch, f"{small_dir}/feed_events.parquet", streams.stream_dedupe_posts)
    events = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    acc = feed.accepted(events)
    first = acc.groupBy(F.col("id_str").alias("post_id")).agg(F.min("line_id").alias("line_id"))
    expected = first.join(acc.select("line_id", "received_at"), "line_id").select("post_id", "line_id", "received_at")
    assert rows(final) == rows(expected)
    assert final.count() == final.select("post_id").distinct().count()


def test_relay_writes_one_record_per_line(spark, scratch, small_dir):
    _, final = run_in_two_starts(
        spark, scratch, f"{small_dir}/feed_events.parquet", streams.relay_feed_to_text_lines
    )
    events = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    assert rows(final) == rows(feed.live_path_texts(events))


def test_windowed_counts_never_exceed_batch_counts(spark, scratch, small_dir):
    _, final = run_in_two_starts(
        spark, scratch, f"{small_dir}/feed_events.parquet", streams.windowed_hashtag_counts
    )
    events = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    posts = feed.enrich_posts(events).where(F.col("ts").isNotNull())
    batch = posts.select(F.window("ts", "1 hour").alias("w"), F.explode("hashtags").alias("hashtag")).groupBy(
        F.col("w.start").alias("window_start"), "hashtag"
    ).count()
    got = {(r.window_start, r.hashtag): r["count"] for r in final.collect()}
    exact = {(r.window_start, r.hashtag): r["count"] for r in batch.collect()}
    assert got, "some windows must be final once the watermark passes them"
    assert all(0 < n <= exact[k] for k, n in got.items())
    assert final.count() == final.select("window_start", "hashtag").distinct().count()


def test_streaming_jobs_require_a_checkpoint(spark, small_dir):
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(streams.stream_path(small_dir, "feed_lines"))
    with pytest.raises(ValueError):
        jobs.live_hashtag_leaderboard(lines, "/unused/sink", "")


def test_top_list_matches_batch_top(spark, scratch, small_dir):
    _, final = run_in_two_starts(spark, scratch, f"{small_dir}/feed_lines.parquet", streams.live_top_hashtags)
    from trendlens.operators import rankings

    expected = rankings.top_k(line_plans.raw_hashtag_counts(spark, small_dir), "word", 10)
    assert rows(final.select("word", "count", F.col("rank").cast("int"))) == rows(expected)


def test_stateful_jobs_run_on_the_rocksdb_state_store(spark, scratch, small_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        final = streams.live_hashtag_leaderboard(spark, small_dir, run_dir=os.path.join(scratch, "rocks"))
        deduped = streams.stream_dedupe_posts(spark, small_dir, run_dir=os.path.join(scratch, "rocks-dedupe"))
    finally:
        spark.conf.set(key, previous)
    assert rows(final) == rows(line_plans.raw_hashtag_counts(spark, small_dir))
    assert deduped.count() == deduped.select("post_id").distinct().count() > 0


def test_windowed_top_list_ranks_the_final_windows(spark, scratch, small_dir):
    from trendlens.operators import rankings

    _, counts = run_in_two_starts(spark, scratch, f"{small_dir}/feed_events.parquet", streams.windowed_hashtag_counts)
    top_dir = os.path.join(scratch, "top")
    os.makedirs(top_dir)
    _, top = run_in_two_starts(spark, top_dir, f"{small_dir}/feed_events.parquet", streams.stream_windowed_top_hashtags)
    expected = rankings.top_k_per_group(counts, "window_start", "hashtag", 10)
    assert top.count() > 0
    assert rows(top) == rows(expected)


def test_stream_start_leaves_the_session_setting_alone(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.stream_location_counts(spark, small_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def _forget_last_commit(checkpoint: str) -> int:
    """Remove the last commit record, as if the query died after writing its output."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")  # the local file system's checksum beside it
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


@pytest.mark.parametrize(
    "job",
    [
        streams.ingest_feed_stream,
        streams.stream_dedupe_posts,
        streams.stream_windowed_top_hashtags,
        streams.relay_feed_to_text_lines,
        streams.stream_location_counts,
    ],
)
def test_replayed_batch_writes_nothing_twice(spark, scratch, small_dir, job):
    staged = split_table(f"{small_dir}/feed_events.parquet", scratch)
    source, run_dir = os.path.join(scratch, "source"), os.path.join(scratch, "run")
    land(staged, source)
    first = rows(job(spark, None, run_dir=run_dir, source=source, max_files_per_trigger=1))
    last = _forget_last_commit(os.path.join(run_dir, "checkpoint"))
    assert last >= PARTS - 1
    replayed = rows(job(spark, None, run_dir=run_dir, source=source, max_files_per_trigger=1))
    assert replayed == first
    assert os.path.exists(os.path.join(run_dir, "checkpoint", "commits", str(last)))  # the batch ran again


def test_replayed_leaderboard_batch_keeps_counts(spark, scratch, small_dir):
    staged = split_table(f"{small_dir}/feed_lines.parquet", scratch)
    source, run_dir = os.path.join(scratch, "source"), os.path.join(scratch, "run")
    land(staged, source)
    streams.live_hashtag_leaderboard(spark, None, run_dir=run_dir, source=source, max_files_per_trigger=1)
    _forget_last_commit(os.path.join(run_dir, "checkpoint"))
    final = streams.live_hashtag_leaderboard(spark, None, run_dir=run_dir, source=source, max_files_per_trigger=1)
    assert rows(final) == rows(line_plans.raw_hashtag_counts(spark, small_dir))
