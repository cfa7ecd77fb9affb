"""Fold new posts into a stored trend report without counting the old ones again.

The report's tables are sums over posts, so the tables of the new posts are
added to the stored ones.  A record of the feed lines already counted makes a
repeated run harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import counts
from trendlens.plans import report
from trendlens.schemas import COUNTED_LINES_SCHEMA, REPORT_SCHEMAS
from trendlens.sources.sinks import overwrite_result, read_result, same_path
from trendlens.workspace import new_run_dir

COUNTED_LINES = "counted_lines"
KINDS = {
    "words": "word",
    "important_words": "important_word",
    "emojis": "emoji",
    "hashtags": "hashtag",
    "locations": "location",
}


def counted_lines(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """(line_id): the feed lines that updates of this report have counted; none if there were none."""
    try:
        lines = read_result(spark, store, COUNTED_LINES, COUNTED_LINES_SCHEMA, fmt)
        lines.schema  # resolves the path now, so a missing table is seen here
        return lines
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], COUNTED_LINES_SCHEMA)


def update_trend_report(batch: DataFrame, store: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Write the report in ``store`` plus the posts of ``batch`` to ``target``; list what changed.

    ``batch`` holds ingested posts with their ``line_id``; lines that the
    report has counted before are left out.  All eight tables in ``target``
    equal those of a report on old and new posts together.  Returned are
    (kind, item, old_count, new_count), one row per count that grew.
    """
    if same_path(store, target):
        raise ValueError("an updated report must go to a new location, not over the one it reads")
    spark = batch.sparkSession
    known = counted_lines(spark, store, fmt)
    columns = ["line_id", "text", "emojis", "hashtags", "location", "hour", "minute"]
    staged = f"{new_run_dir(spark, 'report-batch')}/posts"  # parsed once, counted by several tables
    batch.select(*columns).join(known, "line_id", "left_anti").write.parquet(staged)
    new = spark.read.parquet(staged)
    added = report.report_tables(new)

    def stored(name: str) -> DataFrame:
        return read_result(spark, store, name, REPORT_SCHEMAS[name], fmt)

    merged = {}
    for name, table in added.items():
        columns = REPORT_SCHEMAS[name].fieldNames()
        both = stored(name).select(*columns).union(table.select(*columns))
        merged[name] = both.groupBy(*columns[:-1]).agg(F.sum("count").alias("count"))
    report.write_tables(target, merged, fmt)
    overwrite_result(known.union(new.select("line_id").distinct()), target, COUNTED_LINES, fmt)
    means = {name: read_result(spark, target, name, REPORT_SCHEMAS[name], fmt) for name in report.FREQUENCY_TABLES}
    overwrite_result(report.average_counts(means).coalesce(1), target, "average_counts", fmt)

    changes = []
    for name, kind in KINDS.items():
        key = report.FREQUENCY_TABLES[name][0]
        old = stored(name).select(F.col(key).alias("old_item"), F.col("count").alias("old_count"))
        grown = added[name].select(F.col(key).alias("item"), F.col("count").alias("more"))
        old_count = F.coalesce("old_count", F.lit(0))
        changes.append(
            grown.join(old, F.col("item").eqNullSafe(F.col("old_item")), "left").select(
                F.lit(kind).alias("kind"), "item", old_count.alias("old_count"), (old_count + F.col("more")).alias("new_count")
            )
        )
    return counts.union_tables(changes)
