"""The streaming jobs: leaderboards, running counts, ingest, de-duplication, relay.

Each ``*_query`` function builds the streaming DataFrame; each job function
wires it to its sink and returns the ``DataStreamWriter`` so the caller
chooses the trigger (continuous processing, ``availableNow`` for catch-up).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from trendlens.functions import text as T
from trendlens.functions import timeparts
from trendlens.operators import feed, rankings, tokens
from trendlens.sources.sinks import run_concurrently
from trendlens.streaming.sinks import append_writer, require_checkpoint, snapshot_writer

# Default lateness allowed before an event-time window is final.
WINDOW_LATENESS = "1 hour"
WINDOW_LENGTH = "1 hour"


# Live text stream --------------------------------------------------------------


def running_hashtag_counts(lines: DataFrame) -> DataFrame:
    """Counts of raw hashtag tokens since the query began: (word, count)."""
    return tokens.explode_raw_hashtags(lines.select("value"), key=None).groupBy("word").count()


def sorted_leaderboard(counts: DataFrame) -> DataFrame:
    return counts.orderBy(*rankings.leaderboard_order("word"))


def live_hashtag_leaderboard(lines: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Publish the whole sorted leaderboard to ``sink`` after each micro-batch."""
    return snapshot_writer(running_hashtag_counts(lines), sink, checkpoint, sorted_leaderboard)


def live_top_hashtags(lines: DataFrame, sink: str, checkpoint: str, k: int = 10) -> DataStreamWriter:
    """Publish the current top ``k`` raw hashtags (word, count, rank) after each micro-batch."""
    return snapshot_writer(
        running_hashtag_counts(lines), sink, checkpoint, lambda df: rankings.top_k(df, "word", k)
    )


# Running counts over the raw feed ---------------------------------------------
# Each query extracts only the fields it counts; hour and minute come from
# created_at, which validation reads anyway.


def stream_hashtag_counts_by_hour_query(feed_lines: DataFrame) -> DataFrame:
    acc = feed.accepted(feed_lines, ("text",))
    tags = acc.select(
        timeparts.hour(F.col("created_at")).alias("hour"),
        F.explode(T.raw_hashtags("text")).alias("hashtag"),
    )
    normalized = tags.select("hour", T.normalize_hashtag("hashtag").alias("hashtag"))
    return normalized.groupBy("hour", "hashtag").count()


def stream_location_counts_query(feed_lines: DataFrame) -> DataFrame:
    return feed.accepted(feed_lines, ("full_name",)).groupBy(F.col("full_name").alias("location")).count()


def stream_emoji_counts_query(feed_lines: DataFrame) -> DataFrame:
    acc = feed.accepted(feed_lines, ("text",))
    return acc.select(F.explode(T.emojis("text")).alias("emoji")).groupBy("emoji").count()


def stream_time_counts_query(feed_lines: DataFrame) -> DataFrame:
    c = F.col("created_at")
    acc = feed.accepted(feed_lines, ())
    return acc.groupBy(timeparts.hour(c).alias("hour"), timeparts.minute(c).alias("minute")).count()


def stream_reject_reason_counts_query(feed_lines: DataFrame) -> DataFrame:
    """Running (reject_reason, lines) over the feed stream; NULL stands for accepted lines."""
    return feed.validate_events(feed_lines).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def running_counts(query: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Publish the complete table of a running aggregate after each micro-batch."""
    return snapshot_writer(query, sink, checkpoint)


# Ingest -------------------------------------------------------------------------


def ingest_stream(
    feed_lines: DataFrame, posts_sink: str, quarantine_sink: str, checkpoint: str, fmt: str = "parquet"
) -> DataStreamWriter:
    """Validate, enrich and append a feed stream: posts and rejected lines, exactly once.

    One query parses each line once.  Each micro-batch is labelled, persisted,
    and written as ``epoch-<id>`` folders under both sinks; a replayed batch
    rewrites its own folders with the same rows, so after a restart no line
    is lost or written twice.  The job keeps no state across lines: repeated
    deliveries and late lines are appended like any other.  Read the sinks
    with :func:`read_epochs`.
    """
    require_checkpoint(checkpoint)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        folder = f"epoch-{epoch_id:012d}"
        labelled = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            posts = feed.enrich_accepted(labelled)
            quarantine = labelled.where(F.col("reject_reason").isNotNull()).select(
                "line_id", "value", "reject_reason"
            )
            run_concurrently(
                lambda: posts.write.format(fmt).mode("overwrite").save(f"{posts_sink.rstrip('/')}/{folder}"),
                lambda: quarantine.write.format(fmt).mode("overwrite").save(
                    f"{quarantine_sink.rstrip('/')}/{folder}"
                ),
            )
        finally:
            labelled.unpersist()

    labelled_stream = feed.label_feed(feed_lines, feed.POST_FIELDS)
    return labelled_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)


def read_epochs(spark, sink: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Rows written by a per-micro-batch sink (``sink/epoch-*``), read with ``schema``."""
    return spark.read.format(fmt).schema(schema).load(f"{sink.rstrip('/')}/epoch-*")


# De-duplication -----------------------------------------------------------------

FIRST_DELIVERY_SCHEMA = StructType(
    [
        StructField("post_id", StringType()),
        StructField("line_id", LongType()),
        StructField("received_at", TimestampType()),
    ]
)


def first_delivery_state(feed_lines: DataFrame) -> DataFrame:
    """Running per-post state of the accepted feed stream, for update-mode output.

    ``first`` is the (line_id, received_at) of the post's smallest line id;
    ``_first_batch`` and ``_last_batch`` are the earliest and latest
    micro-batch times the post was seen in (``current_timestamp`` is the
    batch time in a streaming query, logged with the offsets, so a replayed
    batch sees the same value).  A post whose first and last batch times are
    equal was seen for the first time in the batch being written.
    """
    deliveries = feed.accepted(feed_lines, ("id_str",)).select(
        F.col("id_str").alias("post_id"), "line_id", "received_at", F.current_timestamp().alias("_batch")
    )
    return deliveries.groupBy("post_id").agg(
        F.min(F.struct("line_id", "received_at")).alias("first"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    )


def new_first_deliveries(updated: DataFrame) -> DataFrame:
    """The (post_id, line_id, received_at) rows of posts first seen in this micro-batch."""
    return updated.where(F.col("_first_batch") == F.col("_last_batch")).select(
        "post_id", F.col("first.line_id").alias("line_id"), F.col("first.received_at").alias("received_at")
    )


def stream_dedupe_posts(
    feed_lines: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet"
) -> DataStreamWriter:
    """Append each post id once, with its first delivery, to ``sink``.

    The seen post ids live in the checkpointed state store (no timeout, so a
    copy arriving much later is still recognised).  Each micro-batch writes
    its new rows to its own folder ``sink/epoch-<id>``; a replayed batch
    rewrites that folder with the same rows, so the output is exactly-once.
    Read the result with :func:`read_first_deliveries`.
    """
    require_checkpoint(checkpoint)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        target = f"{sink.rstrip('/')}/epoch-{epoch_id:012d}"
        new_first_deliveries(batch).write.format(fmt).mode("overwrite").save(target)

    return (
        first_delivery_state(feed_lines)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )


def read_first_deliveries(spark, sink: str, fmt: str = "parquet") -> DataFrame:
    return read_epochs(spark, sink, FIRST_DELIVERY_SCHEMA, fmt)


# Event-time windows ---------------------------------------------------------------


def windowed_hashtag_counts_query(
    feed_lines: DataFrame, length: str = WINDOW_LENGTH, lateness: str = WINDOW_LATENESS
) -> DataFrame:
    """(window_start, window_end, hashtag, count) per event-time window of the post time.

    Lines whose post time is older than the watermark (latest post time seen
    minus ``lateness``) are dropped; a window is emitted once, when the
    watermark passes its end.
    """
    acc = feed.accepted(feed_lines, ("text",)).withColumn("ts", timeparts.instant(F.col("created_at")))
    tags = (
        acc.where(F.col("ts").isNotNull())
        .select("ts", F.explode(T.normalize_hashtag_array(T.raw_hashtags("text"))).alias("hashtag"))
        .withWatermark("ts", lateness)
    )
    counted = tags.groupBy(F.window("ts", length).alias("w"), "hashtag").count()
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "count"
    )


def windowed_top_hashtags(
    feed_lines: DataFrame,
    sink: str,
    checkpoint: str,
    k: int = 10,
    length: str = WINDOW_LENGTH,
    lateness: str = WINDOW_LATENESS,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append the top ``k`` normalized tags of every event-time window once it is final.

    In append mode a window's counts are emitted exactly once, all in the
    micro-batch where the watermark passes its end, so ranking inside that
    batch is exact.  Each batch writes ``sink/epoch-<id>``; a replay rewrites
    the same folder.  Rows: (window_start, window_end, hashtag, count, rank).
    """
    require_checkpoint(checkpoint)
    counted = windowed_hashtag_counts_query(feed_lines, length, lateness)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        top = rankings.top_k_per_group(batch, "window_start", "hashtag", k)
        top.write.format(fmt).mode("overwrite").save(f"{sink.rstrip('/')}/epoch-{epoch_id:012d}")

    return counted.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)


# Alerts -----------------------------------------------------------------------------

HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampType()),
        StructField("hashtag", StringType()),
        StructField("count", LongType()),
    ]
)


def hourly_hashtag_counts_query(feed_lines: DataFrame) -> DataFrame:
    """(hour_start, hashtag, count) by the hour in which lines arrived, once the hour is complete.

    Any line of a later hour completes it, accepted or not: the watermark is
    set before lines are rejected, and follows ``received_at`` without delay.
    """
    acc = feed.accepted(feed_lines.withWatermark("received_at", "0 seconds"), ("text",))
    tags = acc.select("received_at", F.explode(T.normalize_hashtag_array(T.raw_hashtags("text"))).alias("hashtag"))
    counted = tags.groupBy(F.window("received_at", "1 hour").alias("w"), "hashtag").count()
    return counted.select(F.col("w.start").alias("hour_start"), "hashtag", "count")


def velocity_alerts(hourly: DataFrame, multiple: float = 3, trailing: int = 24, minimum: int = 3) -> DataFrame:
    """Rows of ``hourly`` whose count is over ``multiple`` times the mean of the hours before.

    The mean is over the ``trailing`` clock hours before; hours without the tag count 0.
    """
    second = F.unix_seconds("hour_start")
    before = Window.partitionBy("hashtag").orderBy(second).rangeBetween(-trailing * 3600, -3600)
    total = F.coalesce(F.sum("count").over(before), F.lit(0))
    return (
        hourly.withColumn("total", total)
        .where((F.col("count") >= minimum) & (F.col("count") * trailing > F.col("total") * multiple))
        .select("hour_start", "hashtag", "count", (F.col("total") / trailing).alias("trailing_avg"))
    )


def hashtag_velocity_alerts(
    feed_lines: DataFrame,
    sink: str,
    history: str,
    checkpoint: str,
    multiple: float = 3,
    trailing: int = 24,
    minimum: int = 3,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append an alert for each complete hour in which a hashtag's count jumps.

    A micro-batch holds the hours that it completes.  It stores their counts
    as ``history/epoch-<id>`` and compares them with the stored hours before,
    of which only the trailing ones are read.  Alerts go to
    ``sink/epoch-<id>``.  A replayed batch holds the same hours and writes
    both folders again, so each alert comes once, also across a restart.
    """
    require_checkpoint(checkpoint)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark, folder = batch.sparkSession, f"epoch-{epoch_id:012d}"
        batch.write.format(fmt).mode("overwrite").save(f"{history.rstrip('/')}/{folder}")
        new = spark.read.format(fmt).schema(HOURLY_SCHEMA).load(f"{history.rstrip('/')}/{folder}")
        first = new.agg(F.min("hour_start")).first()[0]
        alerts = velocity_alerts(new, multiple, trailing, minimum)
        if first is not None:
            earliest = F.lit(first) - F.expr(f"interval {trailing} hours")
            known = read_epochs(spark, history, HOURLY_SCHEMA, fmt)
            near = known.where((F.col("hour_start") >= earliest) & (F.col("hour_start") < F.lit(first))).union(new)
            alerts = velocity_alerts(near, multiple, trailing, minimum).where(F.col("hour_start") >= F.lit(first))
        alerts.write.format(fmt).mode("overwrite").save(f"{sink.rstrip('/')}/{folder}")

    return (
        hourly_hashtag_counts_query(feed_lines)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )


# Relay ------------------------------------------------------------------------------


def relay_feed_to_text_lines(feed_lines: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Write one JSON-lines record per relayed post to ``sink`` (never joining texts)."""
    return append_writer(feed.live_path_texts(feed_lines), sink, checkpoint, fmt="json")

