"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.compare import compare
from tests.conftest import data_root, odd_dir
from trendlens.plans.oracles import oracle_queries

ORACLES = oracle_queries()


def _dirs():
    out = [("sf0.001", str(data_root() / "sf0.001"))]
    if odd_dir().exists():
        out.append(("odd", str(odd_dir())))
    return out


@pytest.mark.parametrize("label,folder", _dirs(), ids=[d[0] for d in _dirs()])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, name, label, folder):
    ok, message = compare(spark, folder, name, ORACLES[name])
    assert ok, f"{name} on {label}: {message}"


def test_reference_results_are_not_empty_on_odd_rows():
    """Every comparison on the odd-rows copy compares actual rows, not two empty tables."""
    from tests.compare import duckdb_rows

    if not odd_dir().exists():
        pytest.skip("no odd-rows copy of the tables")
    empty = [name for name, sql in ORACLES.items() if not duckdb_rows(str(odd_dir()), sql)[1]]
    assert not empty, empty
