"""Row filters over feed lines and posts.

Filters are plain predicates on columns, so on a Parquet table Catalyst pushes
the comparable ones (hour, language) into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The contiguous-US box the feed subscription asks for: west, south, east, north.
US_BOUNDING_BOX = (-124.848974, 24.396308, -66.885444, 49.384358)


def pad_hour(hour: int | str) -> str:
    """Normalize an hour-of-day argument to two digits.

    Accepts an integer 0-23 or its decimal string with or without a leading
    zero (7, '7' and '07' all give '07').  Anything else raises ValueError.
    """
    if isinstance(hour, bool):
        raise ValueError(f"hour must be 0-23, got {hour!r}")
    if isinstance(hour, int):
        value = hour
    elif isinstance(hour, str) and hour.isascii() and hour.isdigit() and 1 <= len(hour) <= 2:
        value = int(hour)
    else:
        raise ValueError(f"hour must be 0-23, got {hour!r}")
    if not 0 <= value <= 23:
        raise ValueError(f"hour must be 0-23, got {hour!r}")
    return f"{value:02d}"


def filter_bounding_box(
    df: DataFrame,
    west: float = US_BOUNDING_BOX[0],
    south: float = US_BOUNDING_BOX[1],
    east: float = US_BOUNDING_BOX[2],
    north: float = US_BOUNDING_BOX[3],
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Rows whose point lies inside the box, bounds inclusive; NULL never matches."""
    return df.where(F.col(lon).between(west, east) & F.col(lat).between(south, north))


def filter_keywords(df: DataFrame, terms: Iterable[str] = ("#",), text: str = "text") -> DataFrame:
    """Rows whose text, lower-cased, contains any lower-cased term; NULL never matches."""
    low = F.lower(F.col(text))
    conds = [low.contains(t.lower()) for t in terms]
    if not conds:
        return df.where(F.lit(False))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_languages(df: DataFrame, languages: Iterable[str] = ("en",), lang: str = "lang") -> DataFrame:
    """Rows whose language code is listed (exact, case-sensitive)."""
    return df.where(F.col(lang).isin(list(languages)))


def filter_has_hashtags(posts: DataFrame) -> DataFrame:
    """Posts whose hashtag array is non-NULL and non-empty."""
    return posts.where(F.size("hashtags") > 0)


def filter_hour(posts: DataFrame, hour: int | str) -> DataFrame:
    """Posts of one hour of the day (stored hour string), pooled over all dates."""
    return posts.where(F.col("hour") == pad_hour(hour))


def late_arrivals(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Rows that arrived more than ``threshold_seconds`` after their post time.

    ``events`` needs ``received_at`` and ``ts``; ``delay_seconds`` is the delay
    in whole seconds, rounded down.
    """
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return events.where(F.col("ts").isNotNull() & (delay_us > threshold_seconds * 1_000_000)).withColumn(
        "delay_seconds", F.floor(delay_us / 1_000_000).cast("bigint")
    )
