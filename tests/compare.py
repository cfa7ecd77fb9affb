"""Run a query on Spark and its reference SQL on DuckDB, and compare the rows as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

from trendlens.plans import feed, lines, posts, streams

TABLES = ("posts", "feed_events", "feed_lines")
PLAN_MODULES = (posts, feed, lines, streams)
# Columns holding JSON text whose formatting is free; compared as parsed values.
JSON_COLUMNS = {"user", "user_json"}


def query_function(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, "") for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def normalized_rows(cols: list[str], rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, cols)) for row in rows)


def compare(spark, data_dir: str, name: str, sql: str) -> tuple[bool, str]:
    df = query_function(name)(spark, data_dir)
    s_cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = normalized_rows(s_cols, s_rows), normalized_rows(d_cols, d_rows)
    if a == b:
        return True, f"{sum(a.values())} rows"
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return False, (
        f"spark={sum(a.values())} duckdb={sum(b.values())} rows; "
        f"only in spark: {only_spark}; only in duckdb: {only_duck}"
    )
