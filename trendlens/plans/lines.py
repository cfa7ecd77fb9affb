"""Queries over the archived live text stream (``feed_lines.parquet`` in ``data_dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import tokens
from trendlens.sources.tables import read_lines, table_path


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived live text stream of ``data_dir``."""
    return read_lines(spark, table_path(data_dir, "feed_lines"))


def explode_raw_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, word): one row per raw hashtag token of each archived line."""
    return tokens.explode_raw_hashtags(feed_lines(spark, data_dir))


def raw_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch recount of the live leaderboard: (word, count) over every archived line."""
    return tokens.explode_raw_hashtags(feed_lines(spark, data_dir), key=None).groupBy("word").count()
