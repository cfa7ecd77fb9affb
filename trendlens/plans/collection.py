"""Upkeep of the stored post collection from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators import feed
from trendlens.plans.ingest import ingest_feed
from trendlens.schemas import INGESTED_POSTS_SCHEMA, POSTS_SCHEMA


def load_feed_into_posts(posts: DataFrame, lines: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Store the collection brought up to date as ``target/posts``, and return it.

    Stored rows stay as they are, repeats included.  Each accepted post whose
    id is not stored yet is added once, as its first line (by ``line_id``)
    gave it.  Posts that a delete notice names are left out, wherever in the
    feed the notice stands.  Loading the same feed into the result again
    changes nothing.  ``target/incoming`` holds the accepted lines and
    ``target/quarantine`` the rejected ones with their reason.  ``target``
    must be new, so the table being read is never written to.
    """
    spark = posts.sparkSession
    incoming, quarantine, stored = (f"{target}/{name}" for name in ("incoming", "quarantine", "posts"))
    ingest_feed(lines, incoming, quarantine, fmt)
    deliveries = Window.partitionBy("post_id").orderBy("line_id")
    first = (
        spark.read.format(fmt).schema(INGESTED_POSTS_SCHEMA).load(incoming)
        .withColumn("delivery", F.row_number().over(deliveries))
        .where("delivery = 1")
        .select(*POSTS_SCHEMA.fieldNames())
    )
    new = first.join(posts.select("post_id"), "post_id", "left_anti").select(*POSTS_SCHEMA.fieldNames())
    every = posts.select(*POSTS_SCHEMA.fieldNames()).union(new)
    kept = every.join(feed.deleted_post_ids(lines), "post_id", "left_anti")
    kept.select(*POSTS_SCHEMA.fieldNames()).write.format(fmt).mode("errorifexists").save(stored)
    return spark.read.format(fmt).schema(POSTS_SCHEMA).load(stored)
