"""Batch readers.

Tables are read with an explicit schema (no inference pass).  Parquet is the
default; any Spark data source works by passing ``fmt`` and ``options`` (a
document-store connector is configuration only, once its package is on the
classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlens.schemas import LINES_SCHEMA, POSTS_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan a table (a path, or a connector resource named by ``options``)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source) if source else reader.load()


def read_posts(spark: SparkSession, source: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The stored post collection."""
    return read_table(spark, source, POSTS_SCHEMA, fmt, **options)


def read_lines(spark: SparkSession, source: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Delivered lines (raw feed or live text): line_id, received_at, value."""
    return read_table(spark, source, LINES_SCHEMA, fmt, **options)
