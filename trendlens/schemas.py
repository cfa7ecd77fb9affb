"""Schemas of the stored tables, the raw feed and the result tables.

Tables are always read with an explicit schema: no inference pass over the
files, and a stable result even when a folder mixes files of several writers.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One delivered line of the raw feed, or of the live text stream.
LINES_SCHEMA = _s(("line_id", LongType()), ("received_at", TimestampType()), ("value", StringType()))

# The stored post collection.
POSTS_SCHEMA = _s(
    ("post_id", StringType()),
    ("ts", TimestampType()),
    ("text", StringType()),
    ("created_at", StringType()),
    ("country", StringType()),
    ("location", StringType()),
    ("place_type", StringType()),
    ("emojis", ArrayType(StringType())),
    ("hashtags", ArrayType(StringType())),
    ("hour", StringType()),
    ("minute", StringType()),
    ("hour_and_minute", StringType()),
    ("day", StringType()),
    ("retweet_count", LongType()),
    ("reply_count", LongType()),
    ("quote_count", LongType()),
    ("favorite_count", LongType()),
    ("user_json", StringType()),
)

# Posts produced by ingest carry the feed line they came from.
INGESTED_POSTS_SCHEMA = StructType([StructField("line_id", LongType(), True)] + POSTS_SCHEMA.fields)

# Rejected feed lines.
QUARANTINE_SCHEMA = _s(("line_id", LongType()), ("value", StringType()), ("reject_reason", StringType()))

# Typed columns of a raw feed line.
PARSED_EVENT_SCHEMA = _s(
    ("line_id", LongType()),
    ("id_str", StringType()),
    ("text", StringType()),
    ("created_at", StringType()),
    ("user", StringType()),
    ("country", StringType()),
    ("full_name", StringType()),
    ("place_type", StringType()),
    ("full_text", StringType()),
    ("retweet_count", StringType()),
    ("reply_count", StringType()),
    ("quote_count", StringType()),
    ("favorite_count", StringType()),
    ("lang", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)


# Feed lines that a report has counted.
COUNTED_LINES_SCHEMA = _s(("line_id", LongType()))


def frequency_schema(key: str) -> StructType:
    return _s((key, StringType()), ("count", LongType()))


# Result tables of the batch report, by table name.
REPORT_SCHEMAS = {
    "words": frequency_schema("word"),
    "important_words": frequency_schema("word"),
    "emojis": frequency_schema("emoji"),
    "hashtags": frequency_schema("hashtag"),
    "locations": frequency_schema("location"),
    "hour_hashtags": _s(("hour", StringType()), ("hashtag", StringType()), ("count", LongType())),
    "times": _s(("hour", StringType()), ("minute", StringType()), ("count", LongType())),
    "average_counts": _s(
        ("word_avg", DoubleType()),
        ("emoji_avg", DoubleType()),
        ("location_avg", DoubleType()),
        ("hashtags_avg", DoubleType()),
        ("important_words_avg", DoubleType()),
    ),
}
