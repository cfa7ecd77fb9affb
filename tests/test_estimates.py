"""The estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlens.functions.json import account_id
from trendlens.operators import approx, counts, tokens
from trendlens.schemas import POSTS_SCHEMA


@pytest.fixture(scope="module")
def posts(spark, medium_dir):
    return spark.read.schema(POSTS_SCHEMA).parquet(f"{medium_dir}/posts.parquet").cache()


def test_distinct_hashtags_per_hour(posts):
    est = {r.hour: r.hashtags for r in approx.approx_distinct_hashtags_per_hour(posts).collect()}
    exact_df = tokens.explode_hashtags(posts, "hour", normalized=True).groupBy("hour").agg(
        F.countDistinct("hashtag").alias("n")
    )
    exact = {r.hour: r.n for r in exact_df.collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_distinct_users_per_location(posts):
    est = {r.location: r.users for r in approx.approx_distinct_users_per_location(posts).collect()}
    exact_df = (
        posts.withColumn("u", account_id("user_json"))
        .where("location IS NOT NULL AND u IS NOT NULL")
        .groupBy("location")
        .agg(F.countDistinct("u").alias("n"))
    )
    exact = {r.location: r.n for r in exact_df.collect()}
    assert est.keys() == exact.keys()
    for loc, n in exact.items():
        assert abs(est[loc] - n) <= 0.05 * n
        if n == 1:
            assert est[loc] == 1


def test_top_hashtags(posts):
    exact = {r.hashtag: r["count"] for r in counts.normalized_hashtag_counts(posts).collect()}
    n_total = sum(exact.values())
    got = approx.approx_top_hashtags(posts, 10).collect()
    assert len(got) == min(10, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    names = {r.hashtag for r in got}
    for r in got:
        assert abs(r.est_count - exact[r.hashtag]) <= 0.001 * n_total
        assert exact[r.hashtag] >= kth - 0.002 * n_total
    for tag, n in exact.items():
        if n > kth + 0.002 * n_total:
            assert tag in names
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_counter_quantiles(posts):
    got = {r.counter: r for r in approx.approx_counter_quantiles(posts).collect()}
    for c in ("retweet_count", "reply_count", "quote_count", "favorite_count"):
        values = sorted(r[0] for r in posts.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[c][name]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
