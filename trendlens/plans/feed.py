"""Queries over the raw feed (``feed_events.parquet`` in ``data_dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import feed as ops
from trendlens.operators import filters, gaps, tokens
from trendlens.plans.ingest import ingest_feed
from trendlens.schemas import INGESTED_POSTS_SCHEMA
from trendlens.sources.tables import read_lines, table_path
from trendlens.workspace import new_run_dir

LIVE_LANGUAGES = ("en",)
LIVE_TERMS = ("#",)
LATE_THRESHOLD_SECONDS = 3600
GAP_SECONDS = 600


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed; file splits set the parallelism."""
    return read_lines(spark, table_path(data_dir, "feed_events"))


def parse_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of every feed line (NULL where the line is not a JSON object)."""
    return ops.parse_events(feed_events(spark, data_dir))


def validate_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, reject_reason): NULL for accepted lines, else the first failed test."""
    return ops.validate_events(feed_events(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reject_reason, lines): feed lines per validation outcome."""
    return (
        validate_feed_events(spark, data_dir)
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def flatten_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post fields of the accepted lines, place fields lifted."""
    return ops.flatten_posts(feed_events(spark, data_dir))


def derive_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, day, hour, minute, hour_and_minute, ts) of the accepted lines."""
    return ops.derive_time_parts(feed_events(spark, data_dir))


def coerce_engagement_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, four counters): leading integers of the accepted lines' counters."""
    return ops.coerce_counters(feed_events(spark, data_dir))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, hashtags): raw '#' tokens of the accepted lines."""
    return ops.extract_hashtags(feed_events(spark, data_dir))


def normalize_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, hashtags): stored-form hashtags of the accepted lines."""
    return ops.normalize_hashtags(feed_events(spark, data_dir))


def extract_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, emojis): emoji occurrences of the accepted lines."""
    return ops.extract_emojis(feed_events(spark, data_dir))


def resolve_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, text): the full text of every JSON-object line that has one."""
    return ops.resolve_full_text(feed_events(spark, data_dir))


def events_in_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, lon, lat): lines geotagged inside the default box."""
    parsed = ops.parse_feed(feed_events(spark, data_dir), ("lon", "lat")).select("line_id", "lon", "lat")
    return filters.filter_bounding_box(parsed)


def events_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id): lines whose text mentions '#'."""
    parsed = ops.parse_feed(feed_events(spark, data_dir), ops.RESOLVE_FIELDS).select(
        "line_id", ops.resolved_text().alias("text")
    )
    return filters.filter_keywords(parsed, LIVE_TERMS).select("line_id")


def events_in_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, lang): lines tagged English."""
    parsed = ops.parse_feed(feed_events(spark, data_dir), ("lang",)).select("line_id", "lang")
    return filters.filter_languages(parsed, LIVE_LANGUAGES)


def live_path_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count): raw hashtag tokens of English lines mentioning '#'."""
    texts = ops.live_path_texts(feed_events(spark, data_dir), LIVE_LANGUAGES, LIVE_TERMS)
    return tokens.explode_raw_hashtags(texts, key=None).groupBy("word").count()


def box_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, count): accepted posts per place inside the default box."""
    kept = ops.accepted(feed_events(spark, data_dir), ("full_name", "lon", "lat"))
    inside = filters.filter_bounding_box(kept)
    return inside.groupBy(F.col("full_name").alias("location")).count()


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, post_id, ts, received_at, delay_seconds): lines more than an hour late."""
    acc = ops.accepted(feed_events(spark, data_dir), ("id_str",)).select(
        "line_id", F.col("id_str").alias("post_id"), ops.time_part_columns()[-1], "received_at"
    )
    late = filters.late_arrivals(acc, LATE_THRESHOLD_SECONDS)
    return late.select("line_id", "post_id", "ts", "received_at", "delay_seconds")


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """(gap_start, gap_end, seconds): stretches of over ten minutes in which no line arrived."""
    return gaps.silent_stretches(feed_events(spark, data_dir), GAP_SECONDS)


def ingest_feed_events(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the feed into ``store`` (fresh by default): posts/ and quarantine/; return the posts."""
    target = store or new_run_dir(spark, "ingest")
    posts_sink, quarantine_sink = f"{target}/posts", f"{target}/quarantine"
    ingest_feed(feed_events(spark, data_dir), posts_sink, quarantine_sink)
    return spark.read.schema(INGESTED_POSTS_SCHEMA).parquet(posts_sink)
