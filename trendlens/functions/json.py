"""Typed access to JSON documents through Spark's VARIANT type.

A feed line is parsed once with ``try_parse_json``; fields are then read from
the binary variant without re-parsing.  ``schema_of_variant`` gives the JSON
type of a field, which the post shape check needs (a numeric ``id_str`` must
fail even though it reads fine as a string).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated keys are valid JSON; the last one counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
NUMERIC_TYPE = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing else, else NULL.

    The parser stops after the first value, so the text is read as the first
    of two array elements, the other being its own hash: anything behind the
    object breaks the array or moves the hash.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    # Only text that opens with '{' can be an object; everything else is not parsed.
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), pair)


def only_element(pair: Column, text: Column) -> Column:
    """The object of a :func:`parse_object` result; NULL if the text held more."""
    alone = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(alone, field(pair, "$[0]"))


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, OBJECT<...>, VOID for null, ..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_container(value: Column) -> Column:
    """True for a JSON object or array."""
    t = json_type(value)
    return F.coalesce(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(False))


def is_null_or_absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def as_text(doc: Column, path: str) -> Column:
    """A string's content, a number's or boolean's literal, or an object's JSON text.

    Absent fields and JSON null give NULL.
    """
    return F.try_variant_get(doc, path, "string")


def as_written(doc: Column, text: Column, path: str) -> Column:
    """The scalar at ``path`` (``$.a.b``) as text, a number exactly as the JSON text writes it.

    A variant keeps whole numbers only; the written form of any other is the
    last literal in ``text`` that has the same name and value.
    """
    value = field(doc, path)
    plain = as_text(doc, path)
    name = path.rpartition(".")[2]
    number = F.try_variant_get(value, "$", "double")
    literals = F.regexp_extract_all(
        text, F.lit(rf'(?<!\\)"{name}"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9.eE+-]*)'), 1
    )
    same = F.filter(literals, lambda literal: literal.try_cast("double") == number)
    written = F.coalesce(F.try_element_at(same, F.lit(-1)), plain)
    return F.when(json_type(value).rlike("^(FLOAT|DOUBLE|DECIMAL)"), written).otherwise(plain)


def as_json_text(value: Column) -> Column:
    """The JSON text of a variant; NULL for absent or JSON null."""
    return F.when(~is_null_or_absent(value), F.to_json(value))


def as_double_if_numeric(doc: Column, path: str) -> Column:
    """The number at ``path`` as DOUBLE; NULL unless the JSON value is a number."""
    v = field(doc, path)
    return F.when(json_type(v).rlike(NUMERIC_TYPE), F.try_variant_get(v, "$", "double"))


def account_id(user_json: Column | str) -> Column:
    """Integer ``id`` member of a user object given as JSON text, else NULL."""
    c = F.col(user_json) if isinstance(user_json, str) else user_json
    return F.from_json(c, "id BIGINT", {"mode": "PERMISSIVE"}).getField("id")
