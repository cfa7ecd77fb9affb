"""Leaderboards come from the stored report where it has run, else from the posts."""

from __future__ import annotations

from trendlens.plans import posts

LEADERBOARDS = [
    posts.top_words,
    posts.top_important_words,
    posts.top_hashtags,
    posts.top_locations,
    posts.top_emojis,
    posts.activity_timeline,
]


def test_leaderboards_read_the_stored_report(spark, small_dir, scratch):
    store = f"{scratch}/report"
    counted = [board(spark, small_dir, store).collect() for board in LEADERBOARDS]
    posts.build_trend_report(spark, small_dir, store)
    # A folder without posts: only the stored tables can answer.
    stored = [board(spark, f"{scratch}/nothing", store).collect() for board in LEADERBOARDS]
    assert all(counted)
    assert stored == counted
