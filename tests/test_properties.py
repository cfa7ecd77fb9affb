"""Invariants that hold on any posts table and any feed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendlens.operators import counts, feed, filters, rankings, tokens
from trendlens.plans import backfill, posts as post_plans
from trendlens.schemas import LINES_SCHEMA, POSTS_SCHEMA


@pytest.fixture(scope="module")
def posts(spark, small_dir):
    return spark.read.schema(POSTS_SCHEMA).parquet(f"{small_dir}/posts.parquet")


def total(df, column="count"):
    return df.agg(F.sum(column)).first()[0] or 0


def test_word_counts_sum_to_token_count(posts):
    assert total(counts.word_counts(posts)) == tokens.explode_words(posts).count()


def test_location_and_time_counts_sum_to_rows(posts):
    n = posts.count()
    assert total(counts.location_counts(posts)) == n
    assert total(counts.time_counts(posts)) == n
    assert total(counts.dedupe_posts(posts), "copies") == n


def test_hours_sum_to_hashtag_counts(posts):
    by_hour = counts.hashtag_counts_by_hour(posts).groupBy("hashtag").agg(F.sum("count").alias("count"))
    plain = counts.hashtag_counts(posts)
    assert sorted(map(tuple, by_hour.collect())) == sorted(map(tuple, plain.collect()))
    by_hour_e = counts.emoji_counts_by_hour(posts).groupBy("emoji").agg(F.sum("count").alias("count"))
    assert sorted(map(tuple, by_hour_e.collect())) == sorted(map(tuple, counts.emoji_counts(posts).collect()))


def test_mean_is_total_over_distinct(posts):
    table = counts.hashtag_counts(posts)
    mean = counts.mean_count(table, "m").first().m
    assert mean == pytest.approx(total(table) / table.count())


def test_mean_of_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "word string, count bigint")
    assert counts.mean_count(empty, "m").collect()[0].m is None
    assert counts.combine_averages([]) is None


def test_normalized_counts_equal_counts_after_backfill(posts):
    after = counts.hashtag_counts(backfill.backfill_hashtags(posts))
    assert sorted(map(tuple, after.collect())) == sorted(
        map(tuple, counts.normalized_hashtag_counts(posts).collect())
    )
    assert total(after) == total(counts.hashtag_counts(posts))


def test_accepted_plus_rejected_equals_input(spark, small_dir):
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    labelled = feed.validate_events(lines)
    assert labelled.count() == lines.count()
    assert feed.enrich_posts(lines).count() + feed.rejected(lines).count() == lines.count()
    assert labelled.where(F.col("reject_reason").isNotNull()).count() == feed.rejected(lines).count()


def test_backfill_is_idempotent_and_refuses_its_input(spark, small_dir, scratch):
    src = f"{small_dir}/posts.parquet"
    once = backfill.run_backfill(spark, src, os.path.join(scratch, "once"))
    twice = backfill.run_backfill(spark, os.path.join(scratch, "once"), os.path.join(scratch, "twice"))
    assert once.count() == spark.read.parquet(src).count()
    assert backfill.rows_changed(once, twice).count() == 0
    with pytest.raises(ValueError):
        backfill.run_backfill(spark, src, src)


def test_backfill_cases(spark):
    # Made-up hashtag arrays: punctuation, underscore, CJK, empty and NULL.
    rows = [(["#Spark!", "#big_data"],), (["#日本"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "hashtags array<string>")
    for name in POSTS_SCHEMA.fieldNames():
        if name != "hashtags":
            df = df.withColumn(name, F.lit(None).cast(POSTS_SCHEMA[name].dataType))
    got = [r.hashtags for r in backfill.backfill_hashtags(df).collect()]
    assert got == [["#spark", "#bigdata"], ["#"], [], None]


@pytest.mark.parametrize("hour,padded", [(7, "07"), ("7", "07"), ("07", "07"), (0, "00"), ("23", "23")])
def test_hour_arguments(hour, padded):
    assert filters.pad_hour(hour) == padded


@pytest.mark.parametrize("hour", [24, -1, "24", "007", "x", "", 7.0, None, True])
def test_bad_hours_raise(spark, small_dir, hour):
    with pytest.raises(ValueError):
        post_plans.top_hashtags_for_hour(spark, small_dir, hour)
    with pytest.raises(ValueError):
        post_plans.posts_in_hour(spark, small_dir, hour)


def test_top_k_with_fewer_rows_than_k(spark):
    # Made-up counts with a tie and a NULL key.
    df = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 1)], "hashtag string, count bigint")
    got = [(r.hashtag, r["rank"]) for r in rankings.top_k(df, "hashtag", 10).orderBy("rank").collect()]
    assert got == [("a", 1), ("b", 2), (None, 3), ("c", 4)]


def test_global_rank_matches_sorted_order(spark):
    # Made-up frequency table spread over many partitions, with heavy ties.
    df = spark.range(0, 5000, numPartitions=13).select(
        F.format_string("k%05d", "id").alias("key"), (F.col("id") % 7).alias("count")
    )
    ranked = rankings.rank_counts(df, "key").collect()
    expected = sorted(((r.key, r["count"]) for r in df.collect()), key=lambda t: (-t[1], t[0]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.key, r["count"]) for r in by_rank] == expected
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))


def test_cooccurrence_equals_brute_force(spark, posts):
    from trendlens.operators import hashtags

    got = {(r.tag_a, r.tag_b): r.rows for r in hashtags.hashtag_cooccurrence(posts).collect()}
    expected: dict = {}
    import re

    for r in posts.select("hashtags").collect():
        tags = sorted({re.sub("[^a-z0-9# ]", "", t.lower()) for t in (r.hashtags or []) if t is not None})
        for i, a in enumerate(tags):
            for b in tags[i + 1 :]:
                expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_averages_of_a_store_without_a_report_have_no_row(spark, scratch):
    from trendlens.plans.report import read_averages

    assert read_averages(spark, os.path.join(scratch, "never-written")).count() == 0


def test_report_reruns_give_the_same_tables(spark, posts, scratch):
    from trendlens.plans.report import build_trend_report
    from trendlens.schemas import REPORT_SCHEMAS
    from trendlens.sources.sinks import read_result

    from collections import Counter

    def table(name, schema):
        return Counter(map(tuple, read_result(spark, scratch, name, schema).collect()))

    first = tuple(build_trend_report(posts, scratch).first())
    snapshot = {n: table(n, s) for n, s in REPORT_SCHEMAS.items()}
    second = tuple(build_trend_report(posts, scratch).first())
    assert first == second
    for name, schema in REPORT_SCHEMAS.items():
        assert table(name, schema) == snapshot[name], name


def test_leaderboards_read_from_a_stored_report_equal_fresh_ones(spark, posts, scratch):
    from trendlens.plans.report import build_trend_report, stored_activity_timeline, stored_top

    build_trend_report(posts, scratch)
    pairs = [
        ("words", counts.word_counts(posts), "word"),
        ("hashtags", counts.hashtag_counts(posts), "hashtag"),
        ("locations", counts.location_counts(posts), "location"),
        ("emojis", counts.emoji_counts(posts), "emoji"),
        ("important_words", counts.important_word_counts(posts), "word"),
    ]
    for table, fresh, key in pairs:
        stored = [tuple(r) for r in stored_top(spark, scratch, table).orderBy("rank").collect()]
        assert stored == [tuple(r) for r in rankings.top_k(fresh, key).orderBy("rank").collect()], table
    timeline = [tuple(r) for r in stored_activity_timeline(spark, scratch).orderBy("position").collect()]
    fresh_timeline = rankings.activity_timeline(counts.time_counts(posts)).orderBy("position").collect()
    assert timeline == [tuple(r) for r in fresh_timeline]


def test_dates_and_hours_are_utc_whatever_the_session_zone(spark, posts):
    from trendlens.operators import hashtags

    def snapshot():
        a = sorted(map(tuple, counts.posts_per_date_hour(posts).collect()))
        b = sorted(map(tuple, hashtags.hashtag_daily_counts(posts).select("date", "hashtag", "count").collect()))
        return a, b

    before = snapshot()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_global_rank_with_many_coalesced_partitions(spark):
    # Made-up frequency table ranked under 200 shuffle partitions, which
    # adaptive execution coalesces; both reads of the sort must agree.
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        df = spark.range(0, 20000, numPartitions=7).select(
            F.format_string("w%06d", "id").alias("word"), (F.col("id") % 13).alias("count")
        )
        ranked = sorted(rankings.rank_counts(df, "word").collect(), key=lambda r: r["rank"])
    finally:
        spark.conf.set(key, previous)
    expected = sorted(((r.word, r["count"]) for r in df.collect()), key=lambda t: (-t[1], t[0]))
    assert [(r.word, r["count"]) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, 20001))


def test_stored_hour_table_is_pruned_by_hour(spark, posts, scratch, capsys):
    from trendlens.plans.report import build_trend_report, stored_top_hashtags_for_hour

    build_trend_report(posts, scratch)
    stored = stored_top_hashtags_for_hour(spark, scratch, 7)
    fresh = rankings.top_hashtags_for_hour(counts.hashtag_counts_by_hour(posts), "07")
    assert [tuple(r) for r in stored.orderBy("rank").collect()] == [tuple(r) for r in fresh.orderBy("rank").collect()]
    capsys.readouterr()
    stored.explain()
    assert "PartitionFilters: [isnotnull(hour" in capsys.readouterr().out
