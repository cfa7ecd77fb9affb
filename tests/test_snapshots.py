"""Snapshots of running results stay whole for their readers while newer ones are written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trendlens.streaming.sinks import (
    SNAPSHOTS_KEPT,
    publish_snapshot,
    read_snapshot,
    run_until_drained,
    write_snapshots,
)

SCHEMA = StructType([StructField("n", LongType())])


def numbers(df) -> list[int]:
    return sorted(row.n for row in df.collect())


def test_readers_see_one_whole_snapshot(spark, scratch):
    sink = os.path.join(scratch, "sink")
    assert numbers(read_snapshot(spark, sink, SCHEMA)) == []
    publish_snapshot(spark.range(3).toDF("n"), sink)
    opened = read_snapshot(spark, sink, SCHEMA)

    # A write that fails on one of its rows, after other tasks have written theirs.
    broken = spark.range(0, 100, 1, 4).select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("made up")).cast("long")).otherwise(F.col("id")).alias("n")
    )
    with pytest.raises(Exception, match="made up"):
        publish_snapshot(broken, sink)
    assert numbers(read_snapshot(spark, sink, SCHEMA)) == [0, 1, 2]

    publish_snapshot(spark.range(5).toDF("n"), sink)
    assert numbers(opened) == [0, 1, 2]
    assert numbers(read_snapshot(spark, sink, SCHEMA)) == [0, 1, 2, 3, 4]


def test_a_query_keeps_its_last_snapshots_only(spark, scratch):
    source, sink = os.path.join(scratch, "source"), os.path.join(scratch, "sink")
    spark.range(0, 60, 1, 6).toDF("n").write.parquet(source)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    total = stream.agg(F.sum("n").alias("n"))
    run_until_drained(write_snapshots(total, sink, os.path.join(scratch, "checkpoint")))
    assert numbers(read_snapshot(spark, sink, SCHEMA)) == [sum(range(60))]
    assert len(os.listdir(sink)) == SNAPSHOTS_KEPT
