"""Per-account analytics.  The account of a post is the integer ``id`` of ``user_json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import json as J
from trendlens.operators import rankings


def with_account(posts: DataFrame) -> DataFrame:
    """Adds ``user_id`` (BIGINT, NULL when user_json has no integer id)."""
    return posts.withColumn("user_id", J.account_id("user_json"))


def top_posting_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, posts, rank): the ``k`` accounts with the most distinct post ids."""
    per_user = (
        with_account(posts.select("post_id", "user_json"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.countDistinct("post_id").alias("posts"))
    )
    order = [F.col("posts").desc(), F.col("user_id").asc()]
    head = per_user.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_engaged_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """(post_id, engagement, rank): top ``k`` post ids by retweets plus favorites.

    A post stored more than once takes its highest engagement; NULL counts as 0.
    """
    engagement = F.coalesce(F.col("retweet_count"), F.lit(0)) + F.coalesce(F.col("favorite_count"), F.lit(0))
    per_post = posts.groupBy("post_id").agg(F.max(engagement).alias("engagement"))
    return rankings.top_k(per_post, "post_id", k, count="engagement")


def account_profiles(posts: DataFrame) -> DataFrame:
    """One row per account: its latest profile, distinct posts, first and last post time.

    The profile is that of the row with the greatest ``ts`` (NULL is earliest,
    ties go to the greatest ``user_json``).  A member that is absent, null or
    of another type than its column there is NULL, whatever older rows hold.
    """
    posts.sparkSession.conf.set(J.REPEATED_KEYS, "true")
    latest = F.max(F.struct("ts", "user_json"))["user_json"]
    accounts = (
        with_account(posts.select("post_id", "ts", "user_json"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            latest.alias("profile"),
            F.countDistinct("post_id").alias("posts"),
            F.min("ts").alias("first_post"),
            F.max("ts").alias("last_post"),
        )
        .withColumn("profile", F.try_parse_json("profile"))
    )

    def member(name: str, kind: str, json_types: str):
        value = J.field(F.col("profile"), f"$.{name}")
        typed = F.coalesce(J.json_type(value).rlike(f"^({json_types})$"), F.lit(False))
        return F.when(typed, F.try_variant_get(value, "$", kind)).alias(name)

    return accounts.select(
        "user_id",
        member("screen_name", "string", "STRING"),
        member("name", "string", "STRING"),
        member("followers_count", "bigint", "TINYINT|SMALLINT|INT|BIGINT"),
        member("verified", "boolean", "BOOLEAN"),
        "posts",
        "first_post",
        "last_post",
    )
