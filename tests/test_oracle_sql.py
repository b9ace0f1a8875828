"""Each query with stated SQL returns the same rows in Spark and in DuckDB on the sf0.01 tables."""

import pytest

from chanlake.plans import from_tables
from chanlake.sql import ORACLE_SQL
from tests.compare import as_multiset, duckdb_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, sf001, name):
    spark_rows = getattr(from_tables, name)(spark, sf001).collect()
    expected = duckdb_rows(sf001, ORACLE_SQL[name])
    assert len(spark_rows) == len(expected)
    assert as_multiset(spark_rows) == as_multiset(expected)
