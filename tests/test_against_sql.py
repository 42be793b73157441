"""Check that every job with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from tallyflow import catalog
from tests.support import assert_matches_sql

ENTRIES_WITH_SQL = {
    name: entry for name, entry in catalog.discover_queries().items() if entry.sql
}


@pytest.mark.parametrize("name", ENTRIES_WITH_SQL)
def test_matches_sql_on_recorded_tables(spark, data_root, name):
    entry = ENTRIES_WITH_SQL[name]
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(entry.run(spark, data_dir), entry.sql, data_dir)


@pytest.mark.parametrize("name", ENTRIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_tables, many_slices, name):
    entry = ENTRIES_WITH_SQL[name]
    row_count = assert_matches_sql(entry.run(spark, odd_tables), entry.sql, odd_tables)
    assert row_count > 0
