"""Batch ingest: raw feed lines -> posts table plus a quarantine of rejected lines.

Every line gets exactly one label; accepted lines become post rows (repeated
deliveries kept) and rejected lines keep their raw value and reason.  The feed
is parsed once, into a staged table under the shared checkpoint folder, and
both outputs are copied from it: a feed that can't be read to its end leaves
both untouched, and a lost executor costs no second parse of what is staged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trendlens.operators import feed
from trendlens.sources.sinks import append_posts, run_concurrently
from trendlens.workspace import new_run_dir


def ingest_feed(lines: DataFrame, posts_sink: str, quarantine_sink: str, fmt: str = "parquet") -> dict:
    """Append accepted posts to ``posts_sink`` and rejected lines to ``quarantine_sink``.

    Returns the lines read per outcome, ``{None: accepted, reason: rejected, ...}``
    (reasons that did not occur are left out).
    """
    spark = lines.sparkSession
    reason = F.col("reject_reason")
    outcomes = Observation(f"ingest-{uuid.uuid4().hex}")
    staged = feed.enrich_labelled(feed.label_feed(lines, feed.POST_FIELDS)).observe(
        outcomes,
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(r) for r in feed.REJECT_REASONS],
    )
    folder = new_run_dir(spark, "ingest-staged")
    staged.write.parquet(folder)
    stored = spark.read.schema(staged.schema).parquet(folder)
    posts = stored.where(reason.isNull()).drop("value", "reject_reason")
    quarantine = stored.where(reason.isNotNull()).select("line_id", "value", "reject_reason")
    run_concurrently(
        lambda: append_posts(posts, posts_sink, fmt),
        lambda: quarantine.write.format(fmt).mode("append").save(quarantine_sink),
    )
    counts = outcomes.get
    return {None: counts.pop("accepted")} | {r: n for r, n in counts.items() if n}
