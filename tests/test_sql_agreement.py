"""Check that each query with reference SQL returns the same result as that SQL run in DuckDB."""

import pytest

from takerate.catalog import discover_batch_commands
from takerate.crosscheck import get_query_sql
from tests.comparing import assert_same_table, run_sql
from tests.plans import assert_native_equi_joins

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_batch_commands().items()
    if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, messy_source, name):
    query = QUERIES_WITH_SQL[name]
    expected = run_sql(messy_source, get_query_sql(query))
    assert expected.num_rows > 0

    result_df = query(spark, messy_source)
    assert_same_table(result_df, expected)
    assert_native_equi_joins(result_df)
