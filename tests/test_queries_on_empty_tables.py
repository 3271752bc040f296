import pyarrow.parquet as pq
import pytest

from stagelake.queries.directory import all_queries

# These queries return one row per column or rule, even when the input is empty.
FIXED_ROW_COUNTS = {
    "conversion_losses": 8,
    "quality_checks": 7,
    "profile_columns": 13,
    "register_table": 13,
    "discover_schema": 13,
}


@pytest.fixture(scope="module")
def empty_tables(sample_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for path in sample_tables.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tables_dir / path.name)
    return str(tables_dir)


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_input(spark, empty_tables, name):
    assert len(
        all_queries()[name](spark, empty_tables).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
