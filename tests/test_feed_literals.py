"""Feed lines at the edges of JSON: trailing junk, repeated keys, unusual numbers."""

from __future__ import annotations

import pytest

from trendlens.operators import feed

POST = (
    '"id_str": "1", "text": "t", "user": {"id": 1, "retweet_count": 5}, "place": {},'
    ' "created_at": "Mon Feb 02 00:04:30 +0000 2026"'
)


def lines_of(spark, values):
    """Made-up feed lines, some deliberately broken."""
    rows = list(enumerate(values))
    return spark.createDataFrame(rows, "line_id long, value string").selectExpr(
        "line_id", "timestamp'2026-02-02' as received_at", "value"
    )


def test_only_a_single_object_is_a_post(spark):
    whole = "{" + POST + "}"
    bad = [f"{whole} xyz", whole + whole, f"{whole}, {whole}", f"{whole}] [", f"{whole},0] [", "[]", ""]
    good = [whole, f" {whole} \n", '{"text": "first", ' + POST + "}"]
    got = feed.validate_events(lines_of(spark, [*bad, *good])).collect()
    reasons = {row.line_id: row.reject_reason for row in got}
    assert [reasons[i] for i in range(10)] == [feed.MALFORMED_JSON] * 7 + [None] * 3


@pytest.mark.parametrize(
    ("literal", "count"),
    [
        ("13.0", 13),
        ("123456789.5", 123456789),
        ("0.00001", 0),
        ("1E2", 1),
        ("9" * 40, None),
        ("12345678." + "1" * 39, 12345678),
        ("-2", -2),
    ],
)
def test_numbers_stay_as_written(spark, literal, count):
    line = lines_of(spark, ["{" + POST + f', "retweet_count" : {literal}' + "}"])
    assert feed.parse_events(line).first().retweet_count == literal
    assert feed.coerce_counters(line).first().retweet_count == count
    assert feed.enrich_posts(line).first().retweet_count == count


def test_numbers_inside_a_place_stay_as_written(spark):
    value = "{" + POST.replace('"place": {}', '"place": {"country": 1.50, "full_name": 1e2, "place_type": "city"}') + "}"
    row = feed.parse_events(lines_of(spark, [value])).first()
    assert (row.country, row.full_name, row.place_type) == ("1.50", "1e2", "city")


def test_the_last_of_repeated_users_counts(spark):
    first_wrong = "{" + '"user": "none", ' + POST + "}"
    last_wrong = "{" + POST + ', "user": "none"}'
    lines = lines_of(spark, [first_wrong, last_wrong])
    assert [row.reject_reason for row in feed.validate_events(lines).orderBy("line_id").collect()] == [None, feed.NOT_A_POST]
    users = [row.user for row in feed.parse_events(lines).orderBy("line_id").collect()]
    assert users == ['{"id":1,"retweet_count":5}', '"none"']
