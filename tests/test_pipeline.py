"""The whole flow: ingest the raw feed, report on the ingested posts, read leaderboards back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendlens.operators import counts, rankings
from trendlens.plans import backfill
from trendlens.plans.ingest import ingest_feed
from trendlens.plans.report import build_trend_report, stored_top
from trendlens.schemas import INGESTED_POSTS_SCHEMA, LINES_SCHEMA, POSTS_SCHEMA, QUARANTINE_SCHEMA


def test_ingest_then_report(spark, small_dir, scratch):
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    posts_sink, quarantine_sink = os.path.join(scratch, "posts"), os.path.join(scratch, "quarantine")
    outcomes = ingest_feed(lines, posts_sink, quarantine_sink)
    assert sum(outcomes.values()) == lines.count()

    ingested = spark.read.schema(INGESTED_POSTS_SCHEMA).parquet(posts_sink)
    quarantined = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_sink)
    assert ingested.count() == outcomes[None]
    assert ingested.count() + quarantined.count() == lines.count()
    assert quarantined.where("reject_reason IS NULL OR value IS NULL").count() == 0

    # The ingested table reads as a posts table; its hashtags are already in stored form.
    posts = spark.read.schema(POSTS_SCHEMA).parquet(posts_sink)
    again = backfill.run_backfill(spark, posts_sink, os.path.join(scratch, "backfilled"))
    assert backfill.rows_changed(posts, again).count() == 0

    store = os.path.join(scratch, "report")
    averages = build_trend_report(posts, store).collect()
    assert len(averages) == 1 and averages[0].hashtags_avg is not None
    top = [tuple(r) for r in stored_top(spark, store, "hashtags").orderBy("rank").collect()]
    assert top == [tuple(r) for r in rankings.top_k(counts.hashtag_counts(posts), "hashtag").orderBy("rank").collect()]


def test_a_feed_that_breaks_off_leaves_both_outputs_alone(spark, small_dir, scratch):
    lines = spark.read.schema(LINES_SCHEMA).parquet(f"{small_dir}/feed_events.parquet")
    last = lines.agg(F.max("line_id")).first()[0]
    broken = F.when(F.col("line_id") == last, F.raise_error(F.lit("unreadable"))).otherwise(F.col("value"))
    sinks = [os.path.join(scratch, "posts"), os.path.join(scratch, "quarantine")]
    with pytest.raises(Exception, match="unreadable"):
        ingest_feed(lines.withColumn("value", broken), *sinks)
    assert not any(map(os.path.exists, sinks))
