"""Frequency tables and other grouped counts.

All counts are occurrence counts (not distinct posts) unless the name says
otherwise.  Every aggregate is a plain ``groupBy``: Spark plans a partial
aggregate before the shuffle, so a hot key (one place holding a tenth of all
rows, one tag in every sixth post) is pre-counted inside each task and
crosses the network as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.stopwords import DEFAULT_STOP_WORDS
from trendlens.functions.text import mentions
from trendlens.functions.timeparts import utc_date, utc_hour
from trendlens.operators import tokens
from trendlens.operators.filters import pad_hour

COUNTERS = ("retweet_count", "reply_count", "quote_count", "favorite_count")


def word_counts(posts: DataFrame) -> DataFrame:
    """Case-sensitive frequency of space-separated tokens: (word, count)."""
    return tokens.explode_words(posts.select("text"), key=None).groupBy("word").count()


def important_word_counts(posts: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Frequency of lower-cased tokens that are neither stop words nor noise: (word, count)."""
    toks = tokens.important_tokens(posts.select("text"), stop_words, key=None)
    return toks.groupBy(F.col("token").alias("word")).count()


def important_words_of(words: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """:func:`important_word_counts` of the posts whose :func:`word_counts` are ``words``.

    Spaces end a token in both tables, so each important word lies within one
    word, and the texts need not be read again.
    """
    texts = words.select(F.col("word").alias("text"), "count")
    toks = tokens.important_tokens(texts, stop_words, key="count")
    return toks.groupBy(F.col("token").alias("word")).agg(F.sum("count").alias("count"))


def emoji_counts(posts: DataFrame) -> DataFrame:
    """Frequency of stored ``emojis`` elements: (emoji, count)."""
    return posts.select(F.explode("emojis").alias("emoji")).groupBy("emoji").count()


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Frequency of stored ``hashtags`` elements, as stored: (hashtag, count)."""
    return tokens.explode_hashtags(posts).groupBy("hashtag").count()


def normalized_hashtag_counts(posts: DataFrame) -> DataFrame:
    """Frequency of stored hashtags brought to the normalized form: (hashtag, count)."""
    return tokens.explode_hashtags(posts, normalized=True).groupBy("hashtag").count()


def mention_counts(posts: DataFrame) -> DataFrame:
    """Frequency of @mentions in post texts, handles lower-cased: (mention, count)."""
    return posts.select(F.explode(mentions("text")).alias("mention")).groupBy("mention").count()


def location_counts(posts: DataFrame) -> DataFrame:
    """Posts per location, NULL as its own group: (location, count)."""
    return posts.groupBy("location").count()


def place_type_counts(posts: DataFrame) -> DataFrame:
    """Posts per place type, NULL as its own group: (place_type, count)."""
    return posts.groupBy("place_type").count()


def country_counts(posts: DataFrame) -> DataFrame:
    """Posts and distinct non-NULL locations per country: (country, posts, locations)."""
    return posts.groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("location").alias("locations")
    )


def hashtag_counts_by_hour(posts: DataFrame, hours: Sequence[int | str] | None = None) -> DataFrame:
    """Stored-hashtag frequency per stored hour string: (hour, hashtag, count).

    One grouped aggregate covers every hour.  ``hours`` restricts the result
    to the given hours (each zero-padded); the filter reaches the Parquet scan.
    """
    src = posts
    if hours is not None:
        src = src.where(F.col("hour").isin([pad_hour(h) for h in hours]))
    return tokens.explode_hashtags(src, "hour").groupBy("hour", "hashtag").count()


def emoji_counts_by_hour(posts: DataFrame) -> DataFrame:
    """Stored-emoji frequency per stored hour string: (hour, emoji, count)."""
    return posts.select("hour", F.explode("emojis").alias("emoji")).groupBy("hour", "emoji").count()


def time_counts(posts: DataFrame) -> DataFrame:
    """Posts per stored (hour, minute): (hour, minute, count)."""
    return posts.groupBy("hour", "minute").count()


def posts_per_date_hour(posts: DataFrame) -> DataFrame:
    """Rows and distinct post ids per UTC date and hour of ``ts``: (date, hour, rows, posts)."""
    return (
        posts.where(F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("date"), utc_hour(F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("post_id").alias("posts"))
    )


def mean_count(counts: DataFrame, alias: str) -> DataFrame:
    """One row: the mean of ``count`` over a frequency table (NULL when empty)."""
    return counts.agg(F.avg("count").alias(alias))


def combine_averages(named_counts: Sequence[tuple[DataFrame, str]]) -> DataFrame | None:
    """One row holding the mean count of each (frequency table, alias); ``None`` for an empty list.

    The tables are stacked with a tag naming their alias and reduced by one
    global aggregate (a per-task partial average, then one merge), so no
    join is needed to put the means side by side.  A mean is NULL when its
    table is empty.
    """
    if not named_counts:
        return None
    stacked = union_tables(
        [df.select(F.lit(alias).alias("_table"), F.col("count")) for df, alias in named_counts]
    )
    return stacked.agg(
        *[F.avg(F.when(F.col("_table") == alias, F.col("count"))).alias(alias) for _, alias in named_counts]
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """N-way union by position, duplicates kept.  An empty list is an error."""
    if not dfs:
        raise ValueError("union_tables needs at least one DataFrame")
    return reduce(DataFrame.union, dfs)


def frequency_tables_union(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack (kind, frequency table) pairs into one (kind, item, count) table."""
    return union_tables(
        [
            df.select(F.lit(kind).alias("kind"), F.col(df.columns[0]).alias("item"), F.col("count"))
            for kind, df in tables
        ]
    )


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id with its number of copies and the highest counters seen."""
    return posts.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in COUNTERS]
    )
