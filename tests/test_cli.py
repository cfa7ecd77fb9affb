"""The command line lists the queries and runs one into a new table."""

from __future__ import annotations

import os

from trendlens.__main__ import main, query_names


def test_lists_every_query(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == query_names()
    assert {"top_hashtags", "ingest_feed_events", "live_hashtag_leaderboard"} <= set(listed)


def test_runs_a_query_into_a_table(spark, small_dir, scratch):
    out = os.path.join(scratch, "hashtags")
    assert main(["run", "hashtag_counts", "--data", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["hashtag", "count"]
    assert written.count() > 0
    assert spark.range(3).count() == 3


def test_report_backfill_and_ingest_commands(spark, small_dir, scratch, capsys):
    store = os.path.join(scratch, "report")
    assert main(["report", "--posts", f"{small_dir}/posts.parquet", "--store", store]) == 0
    assert os.path.isdir(os.path.join(store, "average_counts"))

    out = os.path.join(scratch, "backfilled")
    assert main(["backfill", "--posts", f"{small_dir}/posts.parquet", "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_dir}/posts.parquet").count()

    capsys.readouterr()
    posts, quarantine = os.path.join(scratch, "posts"), os.path.join(scratch, "quarantine")
    assert main(["ingest", "--feed", f"{small_dir}/feed_events.parquet", "--posts", posts, "--quarantine", quarantine]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert sum(int(n) for n in printed.values()) == spark.read.parquet(f"{small_dir}/feed_events.parquet").count()
    assert int(printed["accepted"]) == spark.read.parquet(posts).count()
