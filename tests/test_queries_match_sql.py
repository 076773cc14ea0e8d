"""Check that every exact query matches its reference SQL in both values and types."""

import pytest

from tests.compare import assert_same_rows, run_sql_file
from undertone.queries import sql
from undertone.queries.index import all_queries

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql.names()]


def assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    actual = all_queries()[name](spark, data_dir).toArrow()
    expected = run_sql_file(data_dir, name)
    assert expected.num_rows > 0
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_salted_joins(spark, awkward_dir, name):
    assert_query_matches_sql(spark, awkward_dir, name)
