"""Tests that the leading columns of each built-in corpus query match its reference SQL."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, assert_rows_equal, collect_sorted_rows
from tightknit.llm import queries

QUERIES_WITH_SQL = [
    name for name in dir(queries) if hasattr(queries, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, small_data, name):
    with duckdb.connect() as connection:
        for table in queries.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_data}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result = getattr(queries, name)(spark, small_data)
        assert result.columns[: len(expected.columns)] == expected.columns
        assert_rows_equal(result.select(expected.columns), expected.fetchall())


def test_empty_pages_table_produces_empty_archive(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], queries.SCHEMAS["pages"]), tmp_path / "pages.parquet"
    )
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == []
