"""Each table-folder job equals its reference SQL run in DuckDB, on the
small tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tillroll.plans import from_tables
from tillroll.plans.reference_sql import REFERENCE_SQL

from tests.compare import assert_same_rows, duckdb_rows

# Results whose row order is part of the answer.
ORDERED = {"sample_rows", "best_products", "top_customers", "top_countries_gold",
           "top_countries_silver", "weekday_summary"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(from_tables, name)(spark, tables_dir)
    rows = df.collect()
    cols, expected = duckdb_rows(tables_dir, REFERENCE_SQL[name])
    assert_same_rows(df.columns, rows, cols, expected, ordered=name in ORDERED)
