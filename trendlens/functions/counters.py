"""Lenient integer parsing of engagement counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading ASCII white space, then an optionally signed run of decimal digits.
LEADING_INTEGER = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)"


def lenient_integer(text: Column) -> Column:
    """Leading integer of a text: '12abc' -> 12, '3.9' -> 3, ' 7' -> 7.

    NULL when no digit follows or the value does not fit in 64 bits.
    """
    return F.regexp_extract(text, LEADING_INTEGER, 1).try_cast("bigint")
