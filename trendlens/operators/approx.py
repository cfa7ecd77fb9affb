"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each estimate is a mergeable sketch built per task and merged after the
shuffle, so memory per group stays fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators import rankings, tokens
from trendlens.operators.users import with_account

COUNTERS = ("retweet_count", "reply_count", "quote_count", "favorite_count")

# Theta sketch size (log2 of nominal entries): exact below 16,384 distinct
# values per group, about 0.8 % relative standard error above, so a 5 %
# bound is more than six deviations.  Memory per group is fixed (~128 KiB).
THETA_LG_NOM_ENTRIES = 14
# Items tracked by the frequent-items sketch of approx_top_hashtags.
TOP_K_TRACKED = 10_000
# Accuracy of percentile_approx: rank error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated distinct non-NULL values of ``column`` from a mergeable Theta sketch."""
    sketch = F.theta_sketch_agg(F.col(column), lg_nom_entries)
    return F.theta_sketch_estimate(sketch).cast("bigint")


def approx_distinct_hashtags_per_hour(
    posts: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES
) -> DataFrame:
    """(hour, hashtags): estimated distinct normalized tags per stored hour."""
    return (
        tokens.explode_hashtags(posts, "hour", normalized=True)
        .groupBy("hour")
        .agg(approx_distinct("hashtag", lg_nom_entries).alias("hashtags"))
    )


def approx_distinct_users_per_location(
    posts: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES
) -> DataFrame:
    """(location, users): estimated distinct account ids per non-NULL location."""
    return (
        with_account(posts.select("location", "user_json"))
        .where(F.col("location").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("location")
        .agg(approx_distinct("user_id", lg_nom_entries).alias("users"))
    )


def approx_top_hashtags(posts: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """(hashtag, est_count, rank): the leading normalized tags from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``tracked`` counters per task and merges
    them, so memory is fixed regardless of vocabulary size.
    """
    tags = tokens.explode_hashtags(posts, normalized=True)
    top = tags.agg(F.expr(f"approx_top_k(hashtag, {int(k)}, {int(tracked)})").alias("top"))
    rows = top.select(F.inline("top")).select(
        F.col("item").alias("hashtag"), F.col("count").cast("bigint").alias("est_count")
    )
    return rankings.top_k(rows, "hashtag", k, count="est_count")


def approx_counter_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(counter, p50, p90, p99): estimated quantiles of each engagement counter.

    One pass computes all four counters; the one-row result is then unpivoted.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    one = posts.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c in COUNTERS])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("q")) for c in COUNTERS])
    )
    return one.select(stacked.alias("s")).select(
        F.col("s.counter").alias("counter"),
        *[F.col("s.q").getItem(i).cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )
