"""Analytics over normalized hashtags.

Older posts keep hashtags as typed and newer ones in the stored form, so these
operators normalize every element first (lower-case, keep a-z, 0-9, '#' and
space) to merge the spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import json as J
from trendlens.functions import text as T
from trendlens.functions.timeparts import utc_date
from trendlens.operators import rankings, tokens

COUNTERS = ("retweet_count", "reply_count", "quote_count", "favorite_count")


def hashtag_counts_by_weekday(posts: DataFrame) -> DataFrame:
    """(day, hashtag, count) over normalized hashtags and the stored weekday."""
    return tokens.explode_hashtags(posts, "day", normalized=True).groupBy("day", "hashtag").count()


def hashtag_counts_by_weekday_hour(posts: DataFrame) -> DataFrame:
    """(day, hour, hashtag, count): normalized-tag frequency per stored weekday and hour."""
    exploded = tokens.explode_hashtags(posts, "day", "hour", normalized=True)
    return exploded.groupBy("day", "hour", "hashtag").count()


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """(date, hashtag, count, posts): occurrences and distinct post ids per UTC day."""
    exploded = tokens.explode_hashtags(
        posts.where(F.col("ts").isNotNull()).select(utc_date(F.col("ts")).alias("date"), "post_id", "hashtags"),
        "date",
        "post_id",
        normalized=True,
    )
    return exploded.groupBy("date", "hashtag").agg(
        F.count(F.lit(1)).alias("count"), F.countDistinct("post_id").alias("posts")
    )


def hashtag_day_over_day(daily: DataFrame) -> DataFrame:
    """(date, hashtag, count, prev_count, change) from a daily count table.

    The previous day is the calendar day before; a missing day counts 0.  The
    join key (date, hashtag) is unique on both sides, so a hot tag is one row
    per day and cannot skew it.
    """
    today = daily.select("date", "hashtag", "count").where(F.col("count") > 0)
    before = daily.select(
        F.date_add("date", 1).alias("date"), "hashtag", F.col("count").alias("prev_count")
    )
    joined = today.join(before, ["date", "hashtag"], "left")
    prev = F.coalesce(F.col("prev_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "date", "hashtag", "count", prev.alias("prev_count"), (F.col("count") - prev).alias("change")
    )


def trending_hashtags(daily: DataFrame, k: int = 10, baseline_days: int = 7, min_count: int = 3) -> DataFrame:
    """(date, hashtag, count, baseline, lift, rank): each day's rising tags.

    ``baseline`` is the tag's mean daily count over the ``baseline_days``
    calendar days before ``date`` (a day without the tag counts 0); ``lift``
    is ``(count + 1) / (baseline + 1)``.  Tags used fewer than ``min_count``
    times that day are left out; each day keeps its ``k`` highest lifts
    (ties: higher count, then tag ascending).  The baseline window is keyed
    by tag and spans days, so it holds one row per day however hot the tag.
    """
    day = F.unix_date("date")
    history = Window.partitionBy("hashtag").orderBy(day).rangeBetween(-baseline_days, -1)
    baseline = F.coalesce(F.sum("count").over(history), F.lit(0)) / baseline_days
    scored = (
        daily.select("date", "hashtag", "count", baseline.alias("baseline"))
        .withColumn("lift", (F.col("count") + 1) / (F.col("baseline") + 1))
        .where(F.col("count") >= min_count)
    )
    order = [F.col("lift").desc(), F.col("count").desc(), F.col("hashtag").asc_nulls_last()]
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def hashtag_hourly_spikes(
    posts: DataFrame, factor: float = 3.0, min_count: int = 5, trailing_hours: int = 24
) -> DataFrame:
    """(hour_start, hashtag, count, trailing_mean, ratio): hours in which a tag suddenly jumps.

    Counts normalized tags per UTC hour of ``ts``.  ``trailing_mean`` is the
    tag's mean count over the ``trailing_hours`` hours before (an hour without
    the tag counts 0) and ``ratio`` is ``count / (trailing_mean + 1)``; an hour
    is a spike when the tag was used at least ``min_count`` times and the
    ratio reaches ``factor``.  The trailing window is keyed by tag and spans
    hours, so it holds one row per hour however hot the tag.
    """
    hour_number = F.floor(F.unix_seconds("ts") / 3600)
    hourly = (
        tokens.explode_hashtags(
            posts.where(F.col("ts").isNotNull()).select(hour_number.alias("hour_number"), "hashtags"),
            "hour_number",
            normalized=True,
        )
        .groupBy("hour_number", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    history = Window.partitionBy("hashtag").orderBy("hour_number").rangeBetween(-trailing_hours, -1)
    trailing = F.coalesce(F.sum("count").over(history), F.lit(0)) / trailing_hours
    scored = hourly.select(
        F.timestamp_seconds(F.col("hour_number") * 3600).alias("hour_start"),
        "hashtag",
        "count",
        trailing.alias("trailing_mean"),
    ).withColumn("ratio", F.col("count") / (F.col("trailing_mean") + 1))
    return scored.where((F.col("count") >= min_count) & (F.col("ratio") >= factor))


def hashtag_first_last_seen(posts: DataFrame) -> DataFrame:
    """(hashtag, first_ts, last_ts, rows) over posts rows holding each normalized tag."""
    return (
        tokens.explode_distinct_hashtags(posts, "ts")
        .groupBy("hashtag")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    )


def top_hashtags_per_location(posts: DataFrame, k: int = 5) -> DataFrame:
    """(location, hashtag, count, rank): the top ``k`` normalized tags of each location."""
    counts = (
        tokens.explode_hashtags(posts.where(F.col("location").isNotNull()), "location", normalized=True)
        .groupBy("location", "hashtag")
        .count()
    )
    return rankings.top_k_per_group(counts, "location", "hashtag", k)


def local_hashtag_lift(posts: DataFrame, k: int = 10, min_count: int = 5) -> DataFrame:
    """(location, hashtag, count, lift, rank): each place's most over-represented tags.

    Over posts with a location, ``lift`` is the tag's share of the place's tag
    uses divided by its share of all tag uses; tags used fewer than
    ``min_count`` times in the place are left out, and each place keeps its
    ``k`` highest lifts (ties: higher count, then tag ascending).  The grand
    total is an uncorrelated scalar subquery, computed once; the place and tag
    totals are grouped tables joined back on their keys (one row per key).
    """
    located = posts.where(F.col("location").isNotNull())
    per_pair = (
        tokens.explode_hashtags(located, "location", normalized=True)
        .groupBy("location", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    place_totals = per_pair.groupBy("location").agg(F.sum("count").alias("place_total"))
    tag_totals = per_pair.groupBy("hashtag").agg(F.sum("count").alias("tag_total"))
    grand_total = per_pair.agg(F.sum("count")).scalar()
    lift = (F.col("count") / F.col("place_total")) / (F.col("tag_total") / grand_total)
    scored = (
        per_pair.where(F.col("count") >= min_count)
        .join(place_totals, "location")
        .join(tag_totals, "hashtag")
        .select("location", "hashtag", "count", lift.alias("lift"))
    )
    order = [F.col("lift").desc(), F.col("count").desc(), F.col("hashtag").asc_nulls_last()]
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("location").orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def hashtag_engagement(posts: DataFrame) -> DataFrame:
    """(hashtag, rows, retweets, replies, quotes, favorites) per normalized tag.

    A row counts once per tag even when the tag repeats in it.
    """
    exploded = tokens.explode_distinct_hashtags(posts, *COUNTERS)
    names = ("retweets", "replies", "quotes", "favorites")
    return exploded.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for c, n in zip(COUNTERS, names)],
    )


def distinct_users_per_hashtag(posts: DataFrame) -> DataFrame:
    """(hashtag, users, rows): distinct account ids and posts rows per normalized tag."""
    with_user = posts.withColumn("user_id", J.account_id("user_json"))
    exploded = tokens.explode_distinct_hashtags(with_user, "user_id")
    return exploded.groupBy("hashtag").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def hashtag_sets(posts: DataFrame) -> DataFrame:
    """(tags, rows): each distinct sorted set of normalized tags with its posts-row count.

    Sets of fewer than two tags are dropped.  Identical sets collapse here,
    before any pair is formed, so a tag set shared by millions of posts forms
    its pairs once.
    """
    normalized = F.filter(T.normalize_hashtag_array("hashtags"), lambda t: t.isNotNull())
    tags = F.array_sort(F.array_distinct(normalized))
    return (
        posts.select(tags.alias("tags"))
        .where(F.size("tags") >= 2)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hashtag_emoji_pairs(posts: DataFrame, k: int = 3) -> DataFrame:
    """(hashtag, emoji, rows, rank): for each normalized tag, the ``k`` emoji in most of its rows.

    ``rows`` counts posts rows holding both the tag and the stored emoji (each
    once per row).  Identical (tag set, emoji set) combinations are grouped
    before pairs are formed; a row forms |tags| x |emoji| pairs, bounded by
    its text.  Ties: emoji ascending by code point.
    """
    normalized = F.filter(T.normalize_hashtag_array("hashtags"), lambda t: t.isNotNull())
    combos = (
        posts.select(
            F.array_distinct(normalized).alias("tags"),
            F.array_distinct(F.filter("emojis", lambda e: e.isNotNull())).alias("emo"),
        )
        .where((F.size("tags") > 0) & (F.size("emo") > 0))
        .groupBy("tags", "emo")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform("tags", lambda t: F.transform("emo", lambda e: F.struct(t.alias("hashtag"), e.alias("emoji"))))
    )
    counted = combos.select(F.inline(pairs), "n").groupBy("hashtag", "emoji").agg(F.sum("n").alias("rows"))
    return rankings.top_k_per_group(counted, "hashtag", "emoji", k, count="rows")


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """(tag_a, tag_b, rows): posts rows holding both tags, tag_a < tag_b by code point.

    Pairs come from each distinct tag set (see :func:`hashtag_sets`), weighted
    by how many rows carry that set; a set of n tags forms n(n-1)/2 pairs,
    bounded by the length of one post's text.
    """
    sets = hashtag_sets(posts)
    n = F.size("tags")
    # For position i, pair tags[i] with every later tag.
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice("tags", i + 1, n - i),
                lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        sets.select(F.inline(pairs), "rows")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("rows").alias("rows"))
    )
