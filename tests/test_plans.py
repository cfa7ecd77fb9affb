"""Physical plans have the shape the library promises: pruned scans, pushed filters, no Python."""

from __future__ import annotations

import re

import pytest

from trendlens.operators import counts
from trendlens.plans import feed, lines, posts

BATCH_QUERIES = [
    (module, name)
    for module, names in (
        (
            posts,
            (
                "word_counts important_word_counts emoji_counts hashtag_counts normalized_hashtag_counts "
                "location_counts hashtag_counts_by_hour time_counts average_counts ranked_hashtag_counts "
                "top_hashtags top_hashtags_per_hour hashtag_cooccurrence hashtag_engagement "
                "approx_top_hashtags approx_distinct_users_per_location approx_counter_quantiles"
            ).split(),
        ),
        (
            feed,
            "parse_feed_events validate_feed_events late_arrivals live_path_hashtag_counts box_location_counts".split(),
        ),
        (lines, ["raw_hashtag_counts"]),
    )
    for name in names
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_in_batch_plans(spark, small_dir, capsys, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, f"{name} runs Python: {node}"


def test_hour_table_is_one_scan(spark, small_dir, capsys):
    text = plan_text(posts.hashtag_counts_by_hour(spark, small_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_hour_filter_reaches_the_scan(spark, small_dir, capsys):
    text = plan_text(posts.posts_in_hour(spark, small_dir, 7), capsys)
    assert "PushedFilters: [IsNotNull(hour), EqualTo(hour,07)]" in text


def test_word_counts_read_only_text(spark, small_dir, capsys):
    text = plan_text(posts.word_counts(spark, small_dir), capsys)
    assert "ReadSchema: struct<text:string>" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_feed_is_parsed_once_per_line(spark, small_dir, capsys):
    text = plan_text(feed.validate_feed_events(spark, small_dir).where("reject_reason IS NULL"), capsys)
    assert text.count("parseJson(") == 1


def simple_plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["top_hashtags_per_location", "top_hashtags_per_hour"])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, small_dir, capsys, name):
    text = simple_plan_text(getattr(posts, name)(spark, small_dir), capsys)
    assert re.search(r"WindowGroupLimit .*Partial", text), text


def test_global_top_k_keeps_k_rows_per_task(spark, small_dir, capsys):
    text = simple_plan_text(posts.top_hashtags(spark, small_dir), capsys)
    assert "TakeOrderedAndProject" in text, text


def test_important_words_from_words_equal_those_from_texts(spark):
    # Made-up texts with white space of all kinds, capital sigmas and dotted capitals.
    texts = ["Data\tdata\nDATA the  The", " ΟΔΟΣ ΟΔΟΣ\tΣ İstanbul ", "a-b #tag\rmore more", "", None, "\t \n", "x\x0bX\x0cx"]
    posts = spark.createDataFrame([(text,) for text in texts * 3], "text string")
    from_texts = {tuple(row) for row in counts.important_word_counts(posts).collect()}
    from_words = {tuple(row) for row in counts.important_words_of(counts.word_counts(posts)).collect()}
    assert from_words == from_texts
    assert ("data", 9) in from_words
