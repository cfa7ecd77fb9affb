"""Hand-worked results on an eight-line feed that exercises the edge cases.

The lines are made up for the test: curly apostrophes, '#' alone, a tag with
punctuation, tags glued by a line break, an empty place, a null place, a
numeric id, a rate-limit notice and a truncated line.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlens.operators import counts, feed, rankings, tokens
from trendlens.plans.report import average_counts, report_tables
from trendlens.schemas import LINES_SCHEMA
from trendlens.streaming.jobs import running_hashtag_counts

FEED_LINES = [
    '{"id_str":"1","text":"The cat saw the cat #Spark #spark! 😂😂","created_at":"Wed Nov 28 07:05:09 +0000 2018",'
    '"user":{"id":1},"place":{"country":"United States","full_name":"Austin, TX","place_type":"city"},'
    '"retweet_count":3,"reply_count":"12abc","quote_count":3.9}',
    '{"id_str":"2","text":"I don’t  like well-known @bob &amp; # #! 👍🏽","created_at":"Wed Nov 28 07:05:40 +0000 2018",'
    '"user":{"id":2},"place":{"country":"United States","full_name":"Austin, TX","place_type":"city"}}',
    '{"id_str":"3","text":"cat\\n#hidden #Café #a\\n#b","created_at":"Thu Nov 29 00:15:00 +0000 2018",'
    '"user":{"id":1},"place":{"country":"United States","full_name":"Ohio, USA","place_type":"admin"}}',
    '{"id_str":"4","text":"Cat, #Spark","extended_tweet":{"full_text":"Cat, #Spark #long"},'
    '"created_at":"Thu Nov 29 23:59:59 +0000 2018","user":{"id":3},"place":{}}',
    '{"id_str":"5","text":"no place #x","created_at":"Thu Nov 29 10:00:00 +0000 2018","user":{"id":4},"place":null}',
    '{"id_str":6,"text":"numeric id","created_at":"Thu Nov 29 10:00:00 +0000 2018","user":{"id":4},"place":{}}',
    '{"limit":{"track":3}}',
    "{bad",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, None, v) for i, v in enumerate(FEED_LINES)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.fixture(scope="module")
def posts(lines):
    return feed.enrich_posts(lines).cache()


def as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_validation_labels(lines):
    got = as_dict(feed.validate_events(lines), "line_id", "reject_reason")
    assert got == {
        1: None,
        2: None,
        3: None,
        4: None,
        5: "missing_place",
        6: "not_a_post",
        7: "not_a_post",
        8: "malformed_json",
    }


def test_time_parts_and_counters(lines):
    t = feed.derive_time_parts(lines).where("line_id = 1").first()
    assert (t.day, t.hour, t.minute, t.hour_and_minute) == ("Wed", "07", "05", "07:05")
    assert str(t.ts) == "2018-11-28 07:05:09"
    c = feed.coerce_counters(lines).where("line_id = 1").first()
    assert (c.retweet_count, c.reply_count, c.quote_count, c.favorite_count) == (3, 12, 3, None)


def test_parse_keeps_number_literals(lines):
    p = feed.parse_events(lines).where("line_id = 1").first()
    assert (p.retweet_count, p.reply_count, p.quote_count) == ("3", "12abc", "3.9")
    p6 = feed.parse_events(lines).where("line_id = 6").first()
    assert p6.id_str == "6"
    p8 = feed.parse_events(lines).where("line_id = 8").first()
    assert all(v is None for k, v in p8.asDict().items() if k != "line_id")


def test_hashtags_raw_and_normalized(lines, posts):
    raw = as_dict(feed.extract_hashtags(lines), "line_id", "hashtags")
    assert raw[1] == ["#Spark", "#spark!"]
    assert raw[3] == ["#Café", "#a\n#b"]
    got = as_dict(posts, "line_id", "hashtags")
    assert got == {1: ["#spark", "#spark"], 2: ["#"], 3: ["#caf", "#a#b"], 4: ["#spark"]}


def test_word_counts(posts):
    words = as_dict(counts.word_counts(posts), "word")
    assert sum(words.values()) == 22 and len(words) == 20
    assert words["cat"] == 2 and words["#Spark"] == 2
    assert all(v == 1 for k, v in words.items() if k not in ("cat", "#Spark"))


def test_important_word_counts(posts):
    got = as_dict(counts.important_word_counts(posts), "word")
    assert got == {"cat": 3, "cat,": 1, "saw": 1, "😂😂": 1, "👍🏽": 1}


def test_emoji_hashtag_location_counts(posts):
    assert as_dict(counts.emoji_counts(posts), "emoji") == {"😂": 2, "👍🏽": 1}
    assert as_dict(counts.hashtag_counts(posts), "hashtag") == {"#spark": 3, "#": 1, "#a#b": 1, "#caf": 1}
    assert as_dict(counts.location_counts(posts), "location") == {"Austin, TX": 2, "Ohio, USA": 1, None: 1}


def test_hashtags_by_hour_all_hours_and_reference_hours(posts):
    got = {(r.hour, r.hashtag): r["count"] for r in counts.hashtag_counts_by_hour(posts).collect()}
    assert got == {("07", "#spark"): 2, ("07", "#"): 1, ("23", "#spark"): 1, ("00", "#a#b"): 1, ("00", "#caf"): 1}
    ref = counts.hashtag_counts_by_hour(posts, hours=range(1, 24)).collect()
    assert {r.hour for r in ref} == {"07", "23"}


def test_averages(posts):
    row = average_counts(report_tables(posts)).first()
    assert row.word_avg == pytest.approx(1.1)
    assert row.emoji_avg == pytest.approx(1.5)
    assert row.location_avg == pytest.approx(4 / 3)
    assert row.hashtags_avg == pytest.approx(1.5)
    assert row.important_words_avg == pytest.approx(1.4)


def test_time_counts(posts):
    got = {(r.hour, r.minute): r["count"] for r in counts.time_counts(posts).collect()}
    assert got == {("00", "15"): 1, ("07", "05"): 2, ("23", "59"): 1}


def test_live_path_counts_from_full_text(lines):
    texts = feed.resolve_full_text(lines).where("line_id <= 6").withColumnRenamed("text", "value")
    got = as_dict(running_hashtag_counts(texts), "word")
    expected = {"#Spark": 2, "#spark!": 1, "#!": 1, "#hidden": 1, "#Café": 1, "#a": 1, "#b": 1, "#long": 1, "#x": 1}
    assert got == expected


def test_rank_breaks_ties_by_key(posts):
    ranked = rankings.rank_counts(counts.hashtag_counts(posts), "hashtag").orderBy("rank").collect()
    assert [(r.hashtag, r["count"], r["rank"]) for r in ranked] == [
        ("#spark", 3, 1),
        ("#", 1, 2),
        ("#a#b", 1, 3),
        ("#caf", 1, 4),
    ]


def test_tokens_keep_line_breaks_inside_words(posts):
    words = [r.word for r in tokens.explode_words(posts.where("line_id = 3")).collect()]
    assert words == ["cat\n#hidden", "#Café", "#a\n#b"]
    low = [r.token for r in tokens.explode_lowercase_tokens(posts.where("line_id = 3")).collect()]
    assert low == ["cat", "#hidden", "#café", "#a", "#b"]


def test_emoji_pattern_keeps_sequences_whole(spark):
    # Made-up text: flag, keycap, skin tone, joined family, variation selector, copyright sign.
    text = "🇺🇸🇫🇷 1️⃣ 👍🏽 👨‍👩‍👧 ❤️ © 🔥wow🎉"
    df = spark.createDataFrame([(text,)], "text string")
    from trendlens.functions.text import emojis

    got = df.select(emojis("text").alias("e")).first().e
    assert got == ["🇺🇸", "🇫🇷", "1️⃣", "👍🏽", "👨‍👩‍👧", "❤️", "🔥", "🎉"]
    assert df.select(F.size(emojis(F.lit(None).cast("string")))).first()[0] == 0
