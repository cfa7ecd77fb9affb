"""Streaming queries over a folder of tables, run until the source is drained.

Each function reads ``feed_events`` or ``feed_lines`` of ``data_dir`` as a
stream, runs its job with ``availableNow`` into a fresh folder under the
session's checkpoint root (or the given ``run_dir``), and returns the sink
read back, with an explicit schema, as a batch DataFrame.  Running it again
with the same ``run_dir`` after new files land continues from the checkpoint.
``source`` replaces the table with any folder of line files and
``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trendlens.operators.rankings import leaderboard_order
from trendlens.schemas import INGESTED_POSTS_SCHEMA, QUARANTINE_SCHEMA
from trendlens.sources.streams import read_line_stream
from trendlens.streaming import jobs
from trendlens.streaming.sinks import append_writer, read_snapshot, run_until_drained
from trendlens.workspace import new_run_dir

TOP_K = 10


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LEADERBOARD_SCHEMA = _schema(("word", StringType()), ("count", LongType()))
TOP_SCHEMA = _schema(("word", StringType()), ("count", LongType()), ("rank", IntegerType()))
HOUR_HASHTAG_SCHEMA = _schema(("hour", StringType()), ("hashtag", StringType()), ("count", LongType()))
LOCATION_SCHEMA = _schema(("location", StringType()), ("count", LongType()))
EMOJI_SCHEMA = _schema(("emoji", StringType()), ("count", LongType()))
TIME_SCHEMA = _schema(("hour", StringType()), ("minute", StringType()), ("count", LongType()))
REJECT_SCHEMA = _schema(("reject_reason", StringType()), ("lines", LongType()))
WINDOW_SCHEMA = _schema(
    ("window_start", TimestampType()),
    ("window_end", TimestampType()),
    ("hashtag", StringType()),
    ("count", LongType()),
)
WINDOW_TOP_SCHEMA = StructType(WINDOW_SCHEMA.fields + [StructField("rank", IntegerType(), True)])
ALERT_SCHEMA = StructType(jobs.HOURLY_SCHEMA.fields + [StructField("trailing_avg", DoubleType(), True)])
RELAY_SCHEMA = _schema(("line_id", LongType()), ("value", StringType()))


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly table ``name`` of ``data_dir``, whether it is one file or a folder.

    A stream source must be a folder or a glob; the braces make the path a
    glob without widening what it matches.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_line_stream(spark, source, max_files_per_trigger=max_files_per_trigger)


def _drain(spark, data_dir, table, name, run_dir, source, max_files_per_trigger, job) -> str:
    """Run ``job(stream, run)`` to the end of the source; return the run folder.

    A new query keeps its running state in as many partitions as the session
    has cores (the number is fixed for the life of its checkpoint); a query
    resumed from ``run_dir`` keeps the number it started with.
    """
    run = run_dir or new_run_dir(spark, name)
    stream = line_stream(spark, source or stream_path(data_dir, table), max_files_per_trigger)
    writer: DataStreamWriter = job(stream, run)
    run_until_drained(writer, spark, spark.sparkContext.defaultParallelism)
    return run


def _snapshot(spark, data_dir, table, name, run_dir, source, max_files_per_trigger, job, schema) -> DataFrame:
    run = _drain(spark, data_dir, table, name, run_dir, source, max_files_per_trigger, job)
    return read_snapshot(spark, f"{run}/sink", schema)


def live_hashtag_leaderboard(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None) -> DataFrame:
    """The running raw-hashtag leaderboard of the live text stream."""

    def job(lines, run):
        return jobs.live_hashtag_leaderboard(lines, f"{run}/sink", f"{run}/checkpoint")

    board = _snapshot(
        spark, data_dir, "feed_lines", "live-leaderboard", run_dir, source, max_files_per_trigger, job,
        LEADERBOARD_SCHEMA,
    )
    return board.orderBy(*leaderboard_order("word"))  # files are read back in any order


def live_top_hashtags(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None) -> DataFrame:
    """The current top ten raw hashtags of the live text stream."""

    def job(lines, run):
        return jobs.live_top_hashtags(lines, f"{run}/sink", f"{run}/checkpoint", TOP_K)

    return _snapshot(
        spark, data_dir, "feed_lines", "live-top", run_dir, source, max_files_per_trigger, job, TOP_SCHEMA
    )


def _running(spark, data_dir, run_dir, source, max_files_per_trigger, name, build, schema) -> DataFrame:
    def job(events, run):
        return jobs.running_counts(build(events), f"{run}/sink", f"{run}/checkpoint")

    return _snapshot(spark, data_dir, "feed_events", name, run_dir, source, max_files_per_trigger, job, schema)


def stream_hashtag_counts_by_hour(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Running normalized-hashtag counts per hour of day over the feed stream."""
    return _running(
        spark, data_dir, run_dir, source, max_files_per_trigger, "stream-hour-hashtags",
        jobs.stream_hashtag_counts_by_hour_query, HOUR_HASHTAG_SCHEMA,
    )


def stream_location_counts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Running accepted posts per place name over the feed stream."""
    return _running(
        spark, data_dir, run_dir, source, max_files_per_trigger, "stream-locations",
        jobs.stream_location_counts_query, LOCATION_SCHEMA,
    )


def stream_emoji_counts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Running emoji frequency over the feed stream."""
    return _running(
        spark, data_dir, run_dir, source, max_files_per_trigger, "stream-emojis",
        jobs.stream_emoji_counts_query, EMOJI_SCHEMA,
    )


def stream_time_counts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Running accepted posts per minute of the day over the feed stream."""
    return _running(
        spark, data_dir, run_dir, source, max_files_per_trigger, "stream-times",
        jobs.stream_time_counts_query, TIME_SCHEMA,
    )


def stream_reject_reason_counts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Running feed-quality counts: lines per validation outcome."""
    return _running(
        spark, data_dir, run_dir, source, max_files_per_trigger, "stream-reject-reasons",
        jobs.stream_reject_reason_counts_query, REJECT_SCHEMA,
    )


def ingest_feed_stream(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None) -> DataFrame:
    """Run the streaming ingest; return the appended posts (the quarantine is under the run folder)."""

    def job(events, run):
        return jobs.ingest_stream(events, f"{run}/posts", f"{run}/quarantine", f"{run}/checkpoint")

    run = _drain(spark, data_dir, "feed_events", "ingest-stream", run_dir, source, max_files_per_trigger, job)
    return jobs.read_epochs(spark, f"{run}/posts", INGESTED_POSTS_SCHEMA)


def ingest_quarantine(spark: SparkSession, run_dir: str) -> DataFrame:
    """Rejected lines written by :func:`ingest_feed_stream` into ``run_dir``."""
    return jobs.read_epochs(spark, f"{run_dir}/quarantine", QUARANTINE_SCHEMA)


def stream_dedupe_posts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None) -> DataFrame:
    """The first delivery of every post id of the accepted feed stream."""

    def job(events, run):
        return jobs.stream_dedupe_posts(events, f"{run}/sink", f"{run}/checkpoint")

    run = _drain(spark, data_dir, "feed_events", "stream-dedupe", run_dir, source, max_files_per_trigger, job)
    return jobs.read_first_deliveries(spark, f"{run}/sink")


def windowed_hashtag_counts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Hashtag counts per final event-time hour window of the feed stream."""

    def job(events, run):
        return append_writer(jobs.windowed_hashtag_counts_query(events), f"{run}/sink", f"{run}/checkpoint")

    run = _drain(spark, data_dir, "feed_events", "windowed-hashtags", run_dir, source, max_files_per_trigger, job)
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{run}/sink")


def stream_windowed_top_hashtags(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """The ten leading normalized tags of each final event-time hour window of the feed stream."""

    def job(events, run):
        return jobs.windowed_top_hashtags(events, f"{run}/sink", f"{run}/checkpoint", TOP_K)

    run = _drain(spark, data_dir, "feed_events", "windowed-top", run_dir, source, max_files_per_trigger, job)
    return jobs.read_epochs(spark, f"{run}/sink", WINDOW_TOP_SCHEMA)


def hashtag_velocity_alerts(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None) -> DataFrame:
    """(hour_start, hashtag, count, trailing_avg): complete hours in which a tag is used over
    three times as often as on average in the 24 hours before."""

    def job(events, run):
        return jobs.hashtag_velocity_alerts(events, f"{run}/sink", f"{run}/hours", f"{run}/checkpoint")

    run = _drain(spark, data_dir, "feed_events", "velocity-alerts", run_dir, source, max_files_per_trigger, job)
    return jobs.read_epochs(spark, f"{run}/sink", ALERT_SCHEMA)


def relay_feed_to_text_lines(spark, data_dir, run_dir=None, source=None, max_files_per_trigger=None):
    """Relay English feed lines mentioning '#' as one text record per post."""

    def job(events, run):
        return jobs.relay_feed_to_text_lines(events, f"{run}/sink", f"{run}/checkpoint")

    run = _drain(spark, data_dir, "feed_events", "relay", run_dir, source, max_files_per_trigger, job)
    return spark.read.schema(RELAY_SCHEMA).json(f"{run}/sink")
