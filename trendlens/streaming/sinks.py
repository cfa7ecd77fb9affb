"""Stream sinks and the helpers that start and drain queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

PUBLISHED = "_PUBLISHED"  # the empty file that makes a snapshot visible; readers of tables skip it
SNAPSHOTS_KEPT = 3


def require_checkpoint(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint location")
    return checkpoint


def _folder(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _snapshots(spark: SparkSession, sink: str) -> list[str]:
    """Names of the snapshots in ``sink``, unfinished ones included, the latest last."""
    files, folder = _folder(spark, sink)
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(name for name in names if name.startswith("snapshot-"))


def publish_snapshot(df: DataFrame, sink: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a folder of its own in ``sink``, then make it the current snapshot.

    One empty file, created last, makes it current, so readers see either the
    snapshot before or this one.  Returns the new folder.
    """
    spark = df.sparkSession
    earlier = _snapshots(spark, sink)
    number = int(earlier[-1].removeprefix("snapshot-")) + 1 if earlier else 0
    target = f"{sink.rstrip('/')}/snapshot-{number:012d}"
    df.write.format(fmt).save(target)
    files, mark = _folder(spark, f"{target}/{PUBLISHED}")
    files.createNewFile(mark)
    return target


def read_snapshot(spark: SparkSession, sink: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The current snapshot in ``sink``; no rows if none has been published."""
    for name in reversed(_snapshots(spark, sink)):
        target = f"{sink.rstrip('/')}/{name}"
        files, mark = _folder(spark, f"{target}/{PUBLISHED}")
        if files.exists(mark):
            return spark.read.format(fmt).schema(schema).load(target)
    return spark.createDataFrame([], schema)


def snapshot_writer(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> DataStreamWriter:
    """Complete-mode writer that publishes ``shape(current result)`` in ``sink`` per micro-batch.

    :func:`read_snapshot` reads the current one.  A reader may go on with the
    snapshot it opened until three newer ones are there; then the query
    removes it.  It removes only what it wrote since it started, so each
    restart leaves the last three of the run before.  Replaying a micro-batch
    after a failure publishes the same result again.
    """
    require_checkpoint(checkpoint)
    written: list[str] = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        written.append(publish_snapshot(shape(batch), sink, fmt))
        while len(written) > SNAPSHOTS_KEPT:
            files, oldest = _folder(batch.sparkSession, written.pop(0))
            files.delete(oldest, True)

    writer = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return writer.queryName(query_name) if query_name else writer


def append_writer(
    stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet", query_name: str | None = None
) -> DataStreamWriter:
    """Append-mode file sink; exactly-once through the sink's metadata log."""
    require_checkpoint(checkpoint)
    writer = (
        stream.writeStream.outputMode("append")
        .format(fmt)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return writer.queryName(query_name) if query_name else writer


def start_with_state_partitions(writer: DataStreamWriter, spark, partitions: int | None) -> StreamingQuery:
    """Start ``writer``; a new query gets ``partitions`` state (shuffle) partitions.

    A streaming query copies the session when it starts and keeps the shuffle
    partition count of its first run for its whole life (a restarted query
    reads it back from its checkpoint), so the setting is changed only around
    ``start()`` and restored at once.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_until_drained(writer: DataStreamWriter, spark=None, state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source yields, then stop."""
    query = start_with_state_partitions(writer.trigger(availableNow=True), spark, state_partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def write_snapshots(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> DataStreamWriter:
    """Publish the latest complete result of ``df`` in ``sink`` after each micro-batch."""
    return snapshot_writer(df, sink, checkpoint, fmt=fmt)
