"""Readers and writers beyond the default Parquet tables."""

from __future__ import annotations

import os

from trendlens.operators import counts
from trendlens.plans import streams
from trendlens.schemas import POSTS_SCHEMA, REPORT_SCHEMAS
from trendlens.sources.sinks import append_posts, overwrite_result, read_result, same_path
from trendlens.sources.streams import read_line_stream
from trendlens.sources.tables import read_posts, read_table
from trendlens.streaming import jobs
from trendlens.streaming.sinks import read_snapshot, run_until_drained


def test_leaderboard_over_a_plain_text_stream(spark, scratch):
    # Made-up post texts, one per line of two text files.
    source = os.path.join(scratch, "text")
    os.makedirs(source)
    with open(os.path.join(source, "a.txt"), "w", encoding="utf-8") as f:
        f.write("hello #Spark #spark!\n#Spark again\n")
    with open(os.path.join(source, "b.txt"), "w", encoding="utf-8") as f:
        f.write("\n# alone #x\n")
    lines = read_line_stream(spark, source, fmt="text", max_files_per_trigger=1)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    run_until_drained(jobs.live_hashtag_leaderboard(lines, sink, checkpoint))
    got = {r.word: r["count"] for r in read_snapshot(spark, sink, streams.LEADERBOARD_SCHEMA).collect()}
    assert got == {"#Spark": 2, "#spark!": 1, "#x": 1}


def test_posts_round_trip_through_json(spark, small_dir, scratch):
    posts = read_posts(spark, f"{small_dir}/posts.parquet")
    target = os.path.join(scratch, "posts-json")
    append_posts(posts, target, fmt="json")
    back = read_table(spark, target, POSTS_SCHEMA, fmt="json")
    assert back.count() == posts.count()
    assert sorted(map(tuple, counts.hashtag_counts(back).collect())) == sorted(
        map(tuple, counts.hashtag_counts(posts).collect())
    )


def test_overwrite_replaces_a_result_table(spark, scratch):
    schema = "word string, count bigint"
    overwrite_result(spark.createDataFrame([("a", 1), ("b", 2)], schema), scratch, "words")
    overwrite_result(spark.createDataFrame([("c", 3)], schema), scratch, "words")
    assert [tuple(r) for r in read_result(spark, scratch, "words", REPORT_SCHEMAS["words"]).collect()] == [("c", 3)]


def test_same_path_normalizes_schemes_and_slashes():
    assert same_path("/data/posts/", "file:/data/posts")
    assert same_path("/data/./posts", "/data/posts")
    assert not same_path("/data/posts", "/data/posts2")
