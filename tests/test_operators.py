"""Operator options on small rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from trendlens.operators import counts, filters, rankings, tokens


def test_keywords_any_term_case_insensitive(spark):
    df = spark.createDataFrame(
        [(1, "Big #NEWS today"), (2, "nothing here"), (3, None), (4, "Spark rocks")], "id int, text string"
    )
    got = sorted(r.id for r in filters.filter_keywords(df, ["#news", "SPARK"]).collect())
    assert got == [1, 4]
    assert filters.filter_keywords(df, []).count() == 0


def test_bounding_box_is_inclusive_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, -100.0, 40.0), (2, -124.848974, 24.396308), (3, -66.885444, 49.384358), (4, -60.0, 40.0), (5, None, 40.0)],
        "id int, lon double, lat double",
    )
    assert sorted(r.id for r in filters.filter_bounding_box(df).collect()) == [1, 2, 3]
    box = filters.filter_bounding_box(df, west=-70, south=30, east=-50, north=45)
    assert [r.id for r in box.collect()] == [4]


def test_languages_exact_match(spark):
    df = spark.createDataFrame([(1, "en"), (2, "EN"), (3, None), (4, "fr")], "id int, lang string")
    assert [r.id for r in filters.filter_languages(df).collect()] == [1]
    assert sorted(r.id for r in filters.filter_languages(df, ["en", "fr"]).collect()) == [1, 4]


def test_late_arrivals_threshold_and_rounding(spark):
    t0 = dt.datetime(2026, 2, 2, 0, 0, 0)
    rows = [
        (1, t0, t0 + dt.timedelta(seconds=3600)),
        (2, t0, t0 + dt.timedelta(seconds=3600, microseconds=1)),
        (3, t0, t0 + dt.timedelta(seconds=7200, microseconds=999999)),
        (4, None, t0),
    ]
    df = spark.createDataFrame(rows, "line_id long, ts timestamp, received_at timestamp")
    got = {r.line_id: r.delay_seconds for r in filters.late_arrivals(df).collect()}
    assert got == {2: 3600, 3: 7200}
    assert {r.line_id for r in filters.late_arrivals(df, 7000).collect()} == {3}


def test_union_needs_tables(spark):
    with pytest.raises(ValueError):
        counts.union_tables([])
    a = spark.createDataFrame([("x", 1)], "word string, count bigint")
    assert counts.union_tables([a, a]).count() == 2


def test_frequency_union_keeps_kinds_apart(spark):
    words = spark.createDataFrame([("#a", 2)], "word string, count bigint")
    tags = spark.createDataFrame([("#a", 5)], "hashtag string, count bigint")
    places = spark.createDataFrame([(None, 3)], "location string, count bigint")
    got = sorted(
        map(tuple, counts.frequency_tables_union([("word", words), ("hashtag", tags), ("location", places)]).collect()),
        key=str,
    )
    assert got == sorted([("word", "#a", 2), ("hashtag", "#a", 5), ("location", None, 3)], key=str)


def test_top_k_zero_and_negative(spark):
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    assert rankings.top_k(df, "word", 0).count() == 0
    with pytest.raises(ValueError):
        rankings.top_k(df, "word", -1)


def test_raw_hashtags_keep_tabs_inside_and_split_on_line_breaks(spark):
    df = spark.createDataFrame([(1, "#a\t#b #c\r#d\n#e #"), (2, "")], "line_id long, value string")
    got = [r.word for r in tokens.explode_raw_hashtags(df).orderBy("line_id").collect()]
    assert got == ["#a\t#b", "#c", "#d", "#e"]


def test_mentions_are_handles_lower_cased(spark):
    df = spark.createDataFrame([("hi @Bob: and @bob, mail a@b.c @ @_x",)], "text string")
    got = {r.mention: r["count"] for r in counts.mention_counts(df).collect()}
    assert got == {"@bob": 2, "@_x": 1}


def test_null_hashtag_array_adds_nothing(spark):
    df = spark.createDataFrame([(None, "07"), ([], "07"), (["#a", "#a"], None)], "hashtags array<string>, hour string")
    assert {r.hashtag: r["count"] for r in counts.hashtag_counts(df).collect()} == {"#a": 2}
    by_hour = {(r.hour, r.hashtag): r["count"] for r in counts.hashtag_counts_by_hour(df).collect()}
    assert by_hour == {(None, "#a"): 2}
    assert counts.hashtag_counts_by_hour(df, hours=["7"]).count() == 0


def test_normalized_hashtags_lower_and_strip(spark):
    df = spark.createDataFrame([(["#QuorvAlday", "#quorvalday!", "#日本", "#big_data"],)], "hashtags array<string>")
    got = {r.hashtag: r["count"] for r in counts.normalized_hashtag_counts(df).collect()}
    assert got == {"#quorvalday": 2, "#": 1, "#bigdata": 1}
