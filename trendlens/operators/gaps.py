"""Silent stretches of a feed, found without sorting it.

Time is cut into cells as long as the threshold, so a gap never lies within
one: it runs from the last line of a cell to the first line of the next cell
that has any.  Each task hands on one row per cell, whatever the number of
lines.  Neighbouring cells are compared within ranges of time; what a range
begins and ends with is compared range by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS_PER_RANGE = 4096


def silent_stretches(lines: DataFrame, threshold: int, time: str = "received_at") -> DataFrame:
    """(gap_start, gap_end, seconds) between neighbouring lines more than ``threshold`` seconds apart.

    Lines without a time are left out.  ``seconds`` is rounded down.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least one second")
    at = F.unix_micros(F.col(time))
    cell = F.floor(at / F.lit(threshold * 1_000_000))
    cells = (
        lines.where(F.col(time).isNotNull())
        .groupBy(cell.alias("cell"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .withColumn("range", F.floor(F.col("cell") / CELLS_PER_RANGE))
    )
    before = F.lag("last").over(Window.partitionBy("range").orderBy("cell"))
    within = cells.select(before.alias("start"), F.col("first").alias("end"))
    # One row per range of time with lines in it: few, however long the feed is.
    ranges = cells.groupBy("range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ordered = ranges.agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("r"))
    between = ordered.select(F.explode(_neighbours(F.col("r"))).alias("gap")).select("gap.start", "gap.end")
    length = F.col("end") - F.col("start")
    return (
        within.union(between)
        .where(length > threshold * 1_000_000)
        .select(
            F.timestamp_micros("start").alias("gap_start"),
            F.timestamp_micros("end").alias("gap_end"),
            F.floor(length / 1_000_000).alias("seconds"),
        )
    )


def _neighbours(ranges: Column) -> Column:
    """From the end of each range to the start of the next."""
    size = F.size(ranges)
    return F.zip_with(
        F.slice(ranges, F.lit(1), F.greatest(size - 1, F.lit(0))),
        F.slice(ranges, F.lit(2), F.greatest(size - 1, F.lit(0))),
        lambda one, other: F.struct(one["last"].alias("start"), other["first"].alias("end")),
    )
