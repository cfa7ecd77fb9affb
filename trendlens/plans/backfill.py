"""Backfill: bring every stored hashtag to the current normalized form.

The job reads one location and writes another.  Overwriting a Parquet folder
while reading it fails half-way and leaves the folder empty, so an output
path equal to the input is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.schemas import POSTS_SCHEMA
from trendlens.sources.sinks import same_path
from trendlens.sources.tables import read_posts


def backfill_hashtags(posts: DataFrame) -> DataFrame:
    """Posts with each hashtag element normalized; NULL and empty arrays unchanged.

    Order, repeats and array length are kept, and the result is a fixed
    point: running it again changes nothing.
    """
    return posts.withColumn("hashtags", T.normalize_hashtag_array("hashtags")).select(
        *POSTS_SCHEMA.fieldNames()
    )


def run_backfill(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Backfill the posts at ``source`` into a new table at ``target`` and return it."""
    if same_path(source, target):
        raise ValueError("backfill must write to a new location, not over the table it reads")
    backfill_hashtags(read_posts(spark, source, fmt)).write.format(fmt).mode("errorifexists").save(target)
    return read_posts(spark, target, fmt)


def rows_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that differ from ``before`` as a multiset (empty when idempotent)."""
    return after.exceptAll(before).select(F.lit(1).alias("changed"))
