"""Collects the reference SQL statements of every query that has one.

A constant ``<NAME>_SQL`` in ``posts_sql``, ``feed_sql`` or ``lines_sql``
states what query ``<name>`` returns, in DuckDB SQL over views named after
the tables.  Queries whose result is an estimate or is not fixed have none.
"""

from __future__ import annotations

from trendlens.plans import feed_sql, lines_sql, posts_sql


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (posts_sql, feed_sql, lines_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name.isupper() and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
