"""Writers: append posts, replace a named result table, read one back."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def append_posts(df: DataFrame, sink: str, fmt: str = "parquet", **options: str) -> None:
    """Append rows to the posts table; no de-duplication."""
    df.write.format(fmt).options(**options).mode("append").save(sink)


def result_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def overwrite_result(
    df: DataFrame,
    store: str,
    name: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    **options: str,
) -> None:
    """Replace result table ``name`` in folder ``store`` with ``df``.

    ``partition_by`` lays the table out in one folder per value, so readers
    filtering on those columns skip the other folders; read it back with its
    explicit schema so string values such as '07' stay strings.  The whole
    table is replaced, whatever overwrite mode the session sets.
    """
    writer = df.write.format(fmt).option("partitionOverwriteMode", "static")
    writer = writer.options(**options).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(result_path(store, name))


def same_path(a: str, b: str) -> bool:
    """True when two table locations name the same folder."""

    def norm(p: str) -> str:
        p = p[len("file:") :] if p.startswith("file:") else p
        return os.path.normpath(p).rstrip("/")

    return norm(a) == norm(b)


def read_result(
    spark: SparkSession, store: str, name: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read result table ``name`` with an explicit schema."""
    return spark.read.format(fmt).schema(schema).load(result_path(store, name))


def run_concurrently(*actions: Callable[[], None]) -> None:
    """Run independent Spark writes as concurrent jobs and wait for all of them.

    Spark's scheduler interleaves the jobs' tasks, so small writes do not wait
    on each other's commit; the first failure is raised.
    """
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()
