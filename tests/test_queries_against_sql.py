from pathlib import Path

import duckdb
import pytest

from stagelake.queries.directory import (
    all_queries,
    equivalent_sql,
    list_queries_with_sql,
)
from tests.helpers import to_multiset, get_physical_plan

ORDERED_QUERIES = (
    "profit_by_region",
    "top_countries_by_region",
    "sort_descending",
    "sort_multi_key",
)


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        yield connection


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_equivalent_sql(spark, tables, database, name):
    result_df = all_queries()[name](spark, tables)
    cursor = database.execute(equivalent_sql(name))
    expected_columns = [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    actual = result_df.collect()

    assert result_df.columns == expected_columns
    assert expected
    assert (
        to_multiset(actual) - to_multiset(expected),
        to_multiset(expected) - to_multiset(actual),
    ) == ({}, {})
    if name in ORDERED_QUERIES:
        assert [tuple(row) for row in actual] == expected
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
