"""Every job that has a DuckDB statement returns the same rows as it."""

import os

import pytest

from shopwright import catalog, duckdb_sql
from tests import agreement


@pytest.fixture(scope="module")
def duck(sf001):
    return agreement.duck(sf001)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_matches_sql(spark, sf001, duck, name):
    got = agreement.rows_of_spark(getattr(catalog, name)(spark, sf001))
    want = agreement.rows_of_duck(duck, duckdb_sql.BY_QUERY[name])
    assert got == want, agreement.diff(got, want)


ODD_CHECKS = ("clean_customers", "clean_products", "clean_orders", "clean_web_events",
              "rejects_summary", "load_customers", "load_orders", "gate_orphan_foreign_keys",
              "profile_columns", "scan_with_lineage")


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_matches_sql_on_odd_tables(spark, tables_root, name):
    odd = os.path.join(tables_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    got = agreement.rows_of_spark(getattr(catalog, name)(spark, odd))
    want = agreement.rows_of_duck(agreement.duck(odd), duckdb_sql.BY_QUERY[name])
    assert got == want, agreement.diff(got, want)
