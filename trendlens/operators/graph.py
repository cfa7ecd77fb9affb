"""Connected components of an undirected graph held as an edge table.

Alternating star contraction: every link points from a vertex to a smaller
one.  The large step hangs each vertex's larger neighbours on its least
neighbour, the small step does the same with the smaller ones, so paths fold
up from all places at once and even a badly ordered chain settles in a number
of rounds that grows with the logarithm of its length.  Each round is stored
in the shared checkpoint folder: the plan stays short and a lost executor
costs one round.  The loop ends when a round leaves the links as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.workspace import checkpoint_root


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """Pairs (vertex, other) with ``least``, the smallest of the vertex and its others."""
    least = pairs.groupBy("vertex").agg(F.min("other").alias("least"))
    return pairs.join(least, "vertex").withColumn("least", F.least("vertex", "least"))


def _large_step(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("vertex"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("vertex"), F.col("high").alias("other"))
    )
    hung = _hang_on_least(both).where(F.col("other") > F.col("vertex"))
    return hung.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_step(links: DataFrame) -> DataFrame:
    hung = _hang_on_least(
        links.select(F.col("high").alias("vertex"), F.col("low").alias("other"))
    )
    ends = F.explode(F.array("vertex", "other")).alias("high")
    return hung.select(ends, F.col("least").alias("low")).where("high > low").distinct()


def _store(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the checkpoint folder, and a digest of the whole set."""
    stored = links.checkpoint()
    digest = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return stored, tuple(digest)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component, size): the least vertex of each component and its vertex count.

    Vertices without edges do not appear, nor do edges with a null end.
    Labels are compared in the column's natural order (code-point order for
    strings).
    """
    checkpoint_root(edges.sparkSession)
    links, digest = _store(
        edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
    )
    while digest[0]:
        links, after = _store(_small_step(_large_step(links)))
        if after == digest:
            break
        digest = after
    sizes = links.groupBy("low").agg((F.count(F.lit(1)) + 1).alias("size"))
    members = links.select(F.col("high").alias("vertex"), "low").union(
        sizes.select(F.col("low").alias("vertex"), "low")
    )
    return members.join(sizes, "low").select("vertex", F.col("low").alias("component"), "size")
