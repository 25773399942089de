"""Check each query that has a SQL equivalent against DuckDB on typical, edge-case and empty data."""

import pytest

from spokewise.catalogue import QUERIES
from spokewise.equivalent_sql import get_equivalent_sql, has_equivalent_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if has_equivalent_sql(name)])
def test_query_matches_equivalent_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_equivalent_sql(name), data_dir
    )
