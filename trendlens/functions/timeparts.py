"""Time parts of the feed's ``created_at`` text (``Mon Feb 02 00:04:30 +0000 2026``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark cannot parse a weekday name, so the weekday is checked by pattern and
# the rest (from the month on) is parsed.
CREATED_AT_FORM = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
CREATED_AT_TAIL_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def created_at_fields(created_at: Column) -> Column:
    """Fields of ``created_at`` split on single spaces."""
    return F.split(created_at, " ", -1)


def weekday(created_at: Column) -> Column:
    return F.get(created_at_fields(created_at), 0)


def clock_parts(created_at: Column) -> Column:
    """Field 4 of ``created_at`` split on colons."""
    return F.split(F.get(created_at_fields(created_at), 3), ":", -1)


def hour(created_at: Column) -> Column:
    return F.get(clock_parts(created_at), 0)


def minute(created_at: Column) -> Column:
    return F.get(clock_parts(created_at), 1)


def instant(created_at: Column) -> Column:
    """The instant written in ``created_at`` with its offset applied; NULL if unreadable."""
    return F.when(
        created_at.rlike(CREATED_AT_FORM),
        F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(CREATED_AT_TAIL_FORMAT)),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of an instant, whatever the session time zone."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")
