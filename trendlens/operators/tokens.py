"""Token streams: one row in, many rows out.

Each stream is an ``explode`` of a built-in split followed by plain filters, so
the filters run inside whole-stage code generation on the exploded rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.functions.stopwords import DEFAULT_STOP_WORDS


def _keys(key: str | None) -> list[str]:
    return [key] if key else []


def explode_words(posts: DataFrame, key: str | None = "post_id") -> DataFrame:
    """One row (key, word) per non-empty space-separated token of ``text``."""
    return (
        posts.select(*_keys(key), F.explode(T.space_split("text")).alias("word"))
        .where(F.col("word") != "")
    )


def explode_lowercase_tokens(posts: DataFrame, key: str | None = "post_id") -> DataFrame:
    """One row (key, token) per non-empty, lower-cased, ASCII-white-space-separated piece."""
    return (
        posts.select(*_keys(key), F.explode(T.ascii_whitespace_split_lower("text")).alias("token"))
        .where(F.col("token") != "")
    )


def remove_stop_words(
    tokens: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS, column: str = "token"
) -> DataFrame:
    """Drop rows whose token exactly equals a stop word (an ``InSet`` hash probe)."""
    return tokens.where(~F.col(column).isin(list(stop_words)))


def drop_noise_tokens(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Drop empty tokens and tokens holding '#', '@', '&' or '-'."""
    c = F.col(column)
    return tokens.where((c != "") & ~T.is_noise_token(c))


def important_tokens(
    posts: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS, key: str | None = "post_id"
) -> DataFrame:
    """Lower-cased tokens that are neither stop words nor noise."""
    return drop_noise_tokens(remove_stop_words(explode_lowercase_tokens(posts, key), stop_words))


def explode_raw_hashtags(
    lines: DataFrame, key: str | None = "line_id", column: str = "value"
) -> DataFrame:
    """One row (key, word) per raw hashtag token of a live-stream line.

    Lines split on space, CR and LF; a token counts when it starts with '#'
    and has at least one more character.  Case and punctuation are kept.
    """
    return (
        lines.select(*_keys(key), F.explode(T.line_split(column)).alias("word"))
        .where(T.is_raw_hashtag("word"))
    )


def explode_hashtags(posts: DataFrame, *keys: str, normalized: bool = False) -> DataFrame:
    """One row per element of the stored ``hashtags`` array, with the given key columns.

    With ``normalized`` each element is brought to the stored form first, after
    the explode, so the expression runs inside code generation.
    """
    exploded = posts.select(*keys, F.explode("hashtags").alias("hashtag"))
    if normalized:
        exploded = exploded.withColumn("hashtag", T.normalize_hashtag("hashtag"))
    return exploded


def explode_distinct_hashtags(posts: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct normalized hashtag of each posts row."""
    tags = F.array_distinct(T.normalize_hashtag_array("hashtags"))
    return posts.select(*keys, F.explode(tags).alias("hashtag"))
