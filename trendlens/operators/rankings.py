"""Leaderboards: ordered frequency tables and top-k lists.

Ties are broken by key ascending (code-point order, NULL last), so every
ranking is fully determined.  A top-k list is ``orderBy(...).limit(k)``, which
Spark plans as ``TakeOrderedAndProject``: each task keeps its own k best rows
and only those are merged, so no full sort of the table happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.filters import pad_hour
from trendlens.workspace import checkpoint_root


def leaderboard_order(key: str, count: str = "count") -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order`` without funnelling them into one task.

    The rows are range-partitioned and sorted by ``order``; within a sorted
    partition, ``monotonically_increasing_id`` counts rows in order, and the
    partition sizes give each partition its offset through a broadcast join.
    The broadcast side has exactly one row per partition of the sort, so its
    size is bounded by the partition count, not by the data.  The numbered
    rows are stored in the checkpoint folder first: a second sort may draw
    other partition borders, so numbers and sizes must come from the same one.
    """
    checkpoint_root(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint()
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )


def rank_counts(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """The whole frequency table with ``rank``: 1-based position by count desc, key asc.

    Keys are unique in a frequency table, so the order is total.
    """
    return global_rank(counts, leaderboard_order(key, count))


def top_k(counts: DataFrame, key: str, k: int = 10, count: str = "count") -> DataFrame:
    """The first ``k`` rows by count desc, key asc, with ``rank`` 1..k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    order = leaderboard_order(key, count)
    head = counts.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int, count: str = "count") -> DataFrame:
    """The first ``k`` rows of each group by count desc, key asc, with ``rank``.

    Spark inserts a per-task group limit before the shuffle, so each group
    ships at most k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*leaderboard_order(key, count))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_hashtags_for_hour(hour_counts: DataFrame, hour: int | str, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of one hour (any of 7, '7', '07'): (hour, hashtag, count, rank)."""
    h = pad_hour(hour)
    rows = hour_counts.where(F.col("hour") == h).select("hour", "hashtag", "count")
    return top_k(rows, "hashtag", k)


def top_hashtags_per_hour(hour_counts: DataFrame, k: int = 20) -> DataFrame:
    """Every hour's top ``k`` hashtags: (hour, hashtag, count, rank)."""
    return top_k_per_group(hour_counts.select("hour", "hashtag", "count"), "hour", "hashtag", k)


def activity_timeline(times: DataFrame) -> DataFrame:
    """All (hour, minute) counts in clock order with ``position`` (NULL hour or minute last).

    (hour, minute) is unique in the table, so the order is total and the
    numbering is distributed like any whole-table ranking.
    """
    order = [F.col("hour").asc_nulls_last(), F.col("minute").asc_nulls_last()]
    return global_rank(times, order, rank="position")


def top_words(word_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of a (word, count) table, with ``rank``."""
    return top_k(word_counts, "word", k)


def top_important_words(important_word_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent important words, with ``rank``."""
    return top_k(important_word_counts, "word", k)


def top_hashtags(hashtag_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of a (hashtag, count) table, with ``rank``."""
    return top_k(hashtag_counts, "hashtag", k)


def top_locations(location_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest locations (the NULL location competes like any other), with ``rank``."""
    return top_k(location_counts, "location", k)


def top_emojis(emoji_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent emoji, with ``rank``."""
    return top_k(emoji_counts, "emoji", k)
