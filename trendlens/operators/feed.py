"""From raw feed lines to post rows: parse, validate, flatten and enrich.

Each line's JSON is parsed once into a VARIANT; the fields a query needs, and
the JSON type tests of the post shape check, read from that variant (the user
object and numbers that aren't whole are taken from the line itself, as they
are written there).  The chain is a narrow projection (no shuffle), so it
runs the same on a batch table and on a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions import json as J
from trendlens.functions import text as T
from trendlens.functions import timeparts
from trendlens.functions.counters import lenient_integer
from trendlens.operators import filters

COUNTERS = ("retweet_count", "reply_count", "quote_count", "favorite_count")

# Reject reasons, in the order they are tested (first match wins).
MALFORMED_JSON = "malformed_json"
NOT_A_POST = "not_a_post"
MISSING_PLACE = "missing_place"
BAD_CREATED_AT = "bad_created_at"
REJECT_REASONS = (MALFORMED_JSON, NOT_A_POST, MISSING_PLACE, BAD_CREATED_AT)

_DOC = "_doc"

PARSED_COLUMNS = (
    "line_id",
    "id_str",
    "text",
    "created_at",
    "user",
    "country",
    "full_name",
    "place_type",
    "full_text",
    *COUNTERS,
    "lang",
    "lon",
    "lat",
)
# Fields the post shape check reads.
VALIDATION_FIELDS = (
    "_is_object",
    "_id_str_ok",
    "_text_ok",
    "_user_ok",
    "_place_ok",
    "_created_at_ok",
    "created_at",
)
# Fields a post row is built from.
POST_FIELDS = ("id_str", "text", "created_at", "user", "country", "full_name", "place_type", *COUNTERS)
# Fields the full-text choice reads.
RESOLVE_FIELDS = ("_full_text_ok", "full_text", "_text_ok", "text")


def _field_columns(obj: Column, value: Column) -> dict[str, Column]:
    """Every extractable field of a parsed feed document, by output name."""
    user = J.field(obj, "$.user")
    user_is_container = J.is_container(user)
    return {
        "_is_object": obj.isNotNull(),
        "id_str": J.as_written(obj, value, "$.id_str"),
        "text": J.as_written(obj, value, "$.text"),
        "created_at": J.as_written(obj, value, "$.created_at"),
        # An object or array is copied from the line in its own key order,
        # compacted; a scalar is written as JSON (a string keeps its quotes).
        # Of repeated members from_json takes the last, as the variant does.
        "user": F.when(user_is_container, F.from_json(value, "user string").getField("user")).otherwise(J.as_json_text(user)),
        "_user_ok": user_is_container,
        "country": J.as_written(obj, value, "$.place.country"),
        "full_name": J.as_written(obj, value, "$.place.full_name"),
        "place_type": J.as_written(obj, value, "$.place.place_type"),
        "full_text": J.as_text(obj, "$.extended_tweet.full_text"),
        **{c: J.as_written(obj, value, f"$.{c}") for c in COUNTERS},
        "lang": J.as_written(obj, value, "$.lang"),
        "lon": J.as_double_if_numeric(obj, "$.lon"),
        "lat": J.as_double_if_numeric(obj, "$.lat"),
        "_id_str_ok": J.is_string(J.field(obj, "$.id_str")),
        "_text_ok": J.is_string(J.field(obj, "$.text")),
        "_place_ok": ~J.is_null_or_absent(J.field(obj, "$.place")),
        "_created_at_ok": J.is_string(J.field(obj, "$.created_at")),
        "_deleted_id": F.when(
            J.is_string(J.field(obj, "$.delete.status.id_str")), J.as_text(obj, "$.delete.status.id_str")
        ),
        "_full_text_ok": J.is_string(J.field(obj, "$.extended_tweet.full_text")),
    }


def parse_feed(lines: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Typed columns of every feed line, plus the JSON type flags validation needs.

    Keeps ``line_id``, ``received_at`` and ``value``.  ``fields`` limits the
    extraction to the named fields (all when None), so a query that reads
    two fields does not pay for twenty.  A line whose value is not a JSON
    object gets NULL in every parsed column; nothing raises.
    """
    value = F.col("value")
    lines.sparkSession.conf.set(J.REPEATED_KEYS, "true")
    with_pair = lines.select("line_id", "received_at", "value", J.parse_object(value).alias("_pair"))
    doc = J.only_element(F.col("_pair"), value).alias(_DOC)
    with_doc = with_pair.select("line_id", "received_at", "value", F.inline(F.array(F.struct(doc))))
    columns = _field_columns(F.col(_DOC), value)
    wanted = set(columns) if fields is None else {"_is_object", *fields}
    # The generator keeps later filters on these columns above the parse:
    # Catalyst cannot push a predicate on a generator's output below it, so
    # the document is parsed once per line instead of once per use.
    parsed = F.struct(*[c.alias(n) for n, c in columns.items() if n in wanted])
    return with_doc.select("line_id", "received_at", "value", F.inline(F.array(parsed)))


def parse_events(lines: DataFrame) -> DataFrame:
    """Raw feed lines as typed columns under one fixed schema (see PARSED_EVENT_SCHEMA).

    Scalar fields hold a string's content or a number's literal text as written.
    """
    return parse_feed(lines, [c for c in PARSED_COLUMNS if c != "line_id"]).select(*PARSED_COLUMNS)


def reject_reason() -> Column:
    """First failed shape test of a parsed line, or NULL when the line is a post."""
    short_created_at = F.size(timeparts.created_at_fields(F.col("created_at"))) < 4
    return (
        F.when(~F.col("_is_object"), F.lit(MALFORMED_JSON))
        .when(~(F.col("_user_ok") & F.col("_id_str_ok") & F.col("_text_ok")), F.lit(NOT_A_POST))
        .when(~F.col("_place_ok"), F.lit(MISSING_PLACE))
        .when(~F.col("_created_at_ok") | short_created_at, F.lit(BAD_CREATED_AT))
    )


def label_feed(lines: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Parsed feed lines with a ``reject_reason`` column (NULL = accepted).

    ``fields`` names the parsed fields to keep beyond those validation reads.
    """
    wanted = None if fields is None else {*VALIDATION_FIELDS, *fields}
    return parse_feed(lines, wanted).withColumn("reject_reason", reject_reason())


def validate_events(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``reject_reason`` of every feed line."""
    return label_feed(lines, ()).select("line_id", "reject_reason")


def accepted(lines: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Parsed lines that pass the post shape check (helper columns kept)."""
    return label_feed(lines, fields).where(F.col("reject_reason").isNull())


def rejected(lines: DataFrame) -> DataFrame:
    """Quarantine rows: ``line_id``, ``value`` and ``reject_reason`` of failing lines."""
    return (
        label_feed(lines, ())
        .where(F.col("reject_reason").isNotNull())
        .select("line_id", "value", "reject_reason")
    )


def deleted_post_ids(lines: DataFrame) -> DataFrame:
    """(post_id): every post that a delete notice in the feed names, once."""
    named = parse_feed(lines, ("_deleted_id",)).select(F.col("_deleted_id").alias("post_id"))
    return named.where(F.col("post_id").isNotNull()).distinct()


def resolved_text() -> Column:
    """``extended_tweet.full_text`` when it is a JSON string, else ``text`` when it is one."""
    return F.when(F.col("_full_text_ok"), F.col("full_text")).when(F.col("_text_ok"), F.col("text"))


def resolve_full_text(lines: DataFrame) -> DataFrame:
    """``line_id`` and the full text of every JSON-object line that has a text."""
    return (
        parse_feed(lines, RESOLVE_FIELDS)
        .select("line_id", resolved_text().alias("text"))
        .where(F.col("text").isNotNull())
    )


def flatten_columns() -> list[Column]:
    return [
        F.col("id_str").alias("post_id"),
        F.col("text"),
        F.col("created_at"),
        F.col("country"),
        F.col("full_name").alias("location"),
        F.col("place_type"),
        F.col("user").alias("user_json"),
    ]


def flatten_posts(lines: DataFrame) -> DataFrame:
    """Accepted lines with post fields renamed and the place fields lifted."""
    return accepted(lines, POST_FIELDS).select("line_id", *flatten_columns())


def time_part_columns() -> list[Column]:
    c = F.col("created_at")
    h, m = timeparts.hour(c), timeparts.minute(c)
    return [
        timeparts.weekday(c).alias("day"),
        h.alias("hour"),
        m.alias("minute"),
        F.when(m.isNotNull(), F.concat(h, F.lit(":"), m)).alias("hour_and_minute"),
        timeparts.instant(c).alias("ts"),
    ]


def derive_time_parts(lines: DataFrame) -> DataFrame:
    """Weekday, hour, minute, ``HH:mm`` and the instant of every accepted line."""
    return accepted(lines, ()).select("line_id", *time_part_columns())


def counter_columns() -> list[Column]:
    return [lenient_integer(F.col(c)).alias(c) for c in COUNTERS]


def coerce_counters(lines: DataFrame) -> DataFrame:
    """The four engagement counters of every accepted line as BIGINT."""
    return accepted(lines, COUNTERS).select("line_id", *counter_columns())


def extract_hashtags(lines: DataFrame) -> DataFrame:
    """Raw '#'-tokens of every accepted line's short text."""
    return accepted(lines, ("text",)).select("line_id", T.raw_hashtags("text").alias("hashtags"))


def normalize_hashtags(lines: DataFrame) -> DataFrame:
    """Stored-form hashtags of every accepted line."""
    return accepted(lines, ("text",)).select(
        "line_id", T.normalize_hashtag_array(T.raw_hashtags("text")).alias("hashtags")
    )


def extract_emojis(lines: DataFrame) -> DataFrame:
    """Every emoji occurrence of every accepted line's short text."""
    return accepted(lines, ("text",)).select("line_id", T.emojis("text").alias("emojis"))


def enriched_columns() -> list[Column]:
    """Post columns of an accepted, parsed line, in stored order (after ``line_id``)."""
    day, hour, minute, hhmm, ts = time_part_columns()
    flat = flatten_columns()
    post_id, text, created_at, country, location, place_type, user_json = flat
    rt, rp, qt, fv = counter_columns()
    return [
        post_id,
        ts,
        text,
        created_at,
        country,
        location,
        place_type,
        T.emojis("text").alias("emojis"),
        T.normalize_hashtag_array(T.raw_hashtags("text")).alias("hashtags"),
        hour,
        minute,
        hhmm,
        day,
        rt,
        rp,
        qt,
        fv,
        user_json,
    ]


def enrich_accepted(labelled: DataFrame) -> DataFrame:
    """Post rows of the accepted lines of a :func:`label_feed` result."""
    return labelled.where(F.col("reject_reason").isNull()).select("line_id", *enriched_columns())


def enrich_labelled(labelled: DataFrame) -> DataFrame:
    """Every line of a :func:`label_feed` result: post columns, ``value`` and ``reject_reason``.

    Accepted lines have the post columns only, rejected ones the raw value;
    what their post columns hold has no meaning.
    """
    rejected_value = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    return labelled.select("line_id", *enriched_columns(), rejected_value, "reject_reason")


def enrich_posts(lines: DataFrame) -> DataFrame:
    """Raw feed lines -> post rows ready to append to the posts table.

    One row per accepted line, keyed by ``line_id``; repeated deliveries are
    kept.  The same function serves batch tables and streams.
    """
    return enrich_accepted(label_feed(lines, POST_FIELDS))


def live_path_texts(lines: DataFrame, languages=("en",), terms=("#",)) -> DataFrame:
    """(line_id, value): lines in a listed language mentioning a term, with their full text.

    This is the live path's selection: not validated as posts, repeated
    deliveries kept, one record per line.
    """
    parsed = parse_feed(lines, (*RESOLVE_FIELDS, "lang")).select(
        "line_id", "lang", resolved_text().alias("value")
    )
    kept = filters.filter_keywords(filters.filter_languages(parsed, languages), terms, text="value")
    return kept.where(F.col("value").isNotNull()).select("line_id", "value")
