"""The batch trend report: every frequency table of the posts, stored.

Each column of the posts that the report counts is read once: texts, emojis,
hashtags, locations and times are separate columns in Parquet, each with its
own scan.  What else the report holds (important words, hashtags over all
hours, the five means) is computed from the stored tables, which are small and
already aggregated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.stopwords import DEFAULT_STOP_WORDS
from trendlens.operators import counts, rankings
from trendlens.schemas import REPORT_SCHEMAS
from trendlens.sources.sinks import overwrite_result, read_result, run_concurrently
from trendlens.workspace import kept_dir

# Result table -> (key column, alias of its mean in average_counts).
FREQUENCY_TABLES = {
    "words": ("word", "word_avg"),
    "emojis": ("emoji", "emoji_avg"),
    "locations": ("location", "location_avg"),
    "hashtags": ("hashtag", "hashtags_avg"),
    "important_words": ("word", "important_words_avg"),
}


def report_tables(posts: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> dict[str, DataFrame]:
    """The seven aggregate tables of the report, by stored name (not yet written)."""
    return {
        "words": counts.word_counts(posts),
        "important_words": counts.important_word_counts(posts, stop_words),
        "emojis": counts.emoji_counts(posts),
        "hashtags": counts.hashtag_counts(posts),
        "locations": counts.location_counts(posts),
        "hour_hashtags": counts.hashtag_counts_by_hour(posts),
        "times": counts.time_counts(posts),
    }


def average_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """The one-row table of mean counts of the five frequency tables."""
    return counts.combine_averages([(tables[name], alias) for name, (_, alias) in FREQUENCY_TABLES.items()])


# Result tables stored one folder per value of a column, for pruned reads.
PARTITIONED_BY = {"hour_hashtags": ("hour",)}


def write_tables(store: str, tables: dict[str, DataFrame], fmt: str) -> None:
    """Replace several result tables at once, each write its own concurrent Spark job."""

    def writer(name: str):
        df = tables[name].select(*REPORT_SCHEMAS[name].fieldNames())
        return lambda: overwrite_result(df, store, name, fmt, PARTITIONED_BY.get(name, ()))

    run_concurrently(*[writer(name) for name in tables])


def build_trend_report(
    posts: DataFrame, store: str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS, fmt: str = "parquet"
) -> DataFrame:
    """Compute, store (replacing) and return the report; the result is the stored mean row.

    Important words are counted from the stored words, and hashtags from the
    stored table per hour, so the posts' texts and hashtags are split once.
    Tables that don't depend on each other are written as concurrent jobs.
    """
    spark = posts.sparkSession
    tables = report_tables(posts, stop_words)
    write_tables(store, {name: tables[name] for name in tables if name not in ("hashtags", "important_words")}, fmt)
    by_hour = read_result(spark, store, "hour_hashtags", REPORT_SCHEMAS["hour_hashtags"], fmt)
    words = read_result(spark, store, "words", REPORT_SCHEMAS["words"], fmt)
    derived = {
        "hashtags": by_hour.groupBy("hashtag").agg(F.sum("count").alias("count")),
        "important_words": counts.important_words_of(words, stop_words),
    }
    write_tables(store, derived, fmt)
    stored = {name: read_result(spark, store, name, REPORT_SCHEMAS[name], fmt) for name in FREQUENCY_TABLES}
    overwrite_result(average_counts(stored).coalesce(1), store, "average_counts", fmt)
    return read_averages(spark, store, fmt)


def stored_table(spark: SparkSession, store: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """Table ``name`` of the last report run; None if the report never ran there."""
    try:
        stored = read_result(spark, store, name, REPORT_SCHEMAS[name], fmt)
        stored.schema  # resolves the path now, so a missing table is seen here
        return stored
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None


def last_report(spark: SparkSession, data_dir: str) -> str:
    """Where the last report on the posts of ``data_dir`` is kept."""
    return kept_dir(spark, "trend-reports", data_dir)


def has_run(spark: SparkSession, store: str, fmt: str = "parquet") -> bool:
    """Whether ``store`` holds a whole report; the table of means is written last."""
    return stored_table(spark, store, "average_counts", fmt) is not None


def read_averages(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """The stored mean-count row of the last report run; no row if the report never ran there."""
    stored = stored_table(spark, store, "average_counts", fmt)
    return spark.createDataFrame([], REPORT_SCHEMAS["average_counts"]) if stored is None else stored


def stored_top(spark: SparkSession, store: str, table: str, k: int = 10, fmt: str = "parquet") -> DataFrame:
    """Top ``k`` rows of a stored frequency table (words, hashtags, ...) with ``rank``."""
    key = FREQUENCY_TABLES[table][0]
    return rankings.top_k(read_result(spark, store, table, REPORT_SCHEMAS[table], fmt), key, k)


def stored_top_hashtags_for_hour(
    spark: SparkSession, store: str, hour: int | str, k: int = 10, fmt: str = "parquet"
) -> DataFrame:
    """Top ``k`` hashtags of one hour from the stored per-hour table (reads one hour folder)."""
    table = read_result(spark, store, "hour_hashtags", REPORT_SCHEMAS["hour_hashtags"], fmt)
    return rankings.top_hashtags_for_hour(table, hour, k)


def stored_boards(spark: SparkSession, store: str, k: int = 10, fmt: str = "parquet") -> DataFrame:
    """(board, rank, item, count): the five top lists and the activity timeline of a stored report."""
    tops = [
        stored_top(spark, store, name, k, fmt).select(
            F.lit(name).alias("board"), "rank", F.col(key).alias("item"), "count"
        )
        for name, (key, _) in FREQUENCY_TABLES.items()
    ]
    minute = F.concat("hour", F.lit(":"), "minute")  # NULL if either part is
    times = stored_activity_timeline(spark, store, fmt).select(
        F.lit("times").alias("board"), F.col("position").alias("rank"), minute.alias("item"), "count"
    )
    return counts.union_tables([*tops, times])


def stored_activity_timeline(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """The stored ``times`` table in clock order with ``position``."""
    return rankings.activity_timeline(read_result(spark, store, "times", REPORT_SCHEMAS["times"], fmt))
