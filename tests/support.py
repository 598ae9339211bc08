"""Helpers for building small DataFrames and comparing results."""

import random
from contextlib import contextmanager
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tightknit.operators.graph import Graph
from tightknit.plans.skew import HOT_KEY_ROWS
from tightknit.sources.tables import SCHEMAS

MIN_ID, MAX_ID = -(2**63), 2**63 - 1

# Force large-graph query plans: disable broadcasts and treat all but the rarest keys as hot keys.
LARGE_GRAPH_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "6"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    arrays = [
        pa.array(values, _ARROW_TYPES[dtype])
        for (_, dtype), values in zip(fields, columns)
    ]
    return pa.table(arrays, names=[name for name, _ in fields])


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_pairs_df(spark, pairs):
    return create_df(spark, pairs, "src bigint, dst bigint")


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def create_simple_graph(spark, pairs):
    return Graph.from_pairs(create_pairs_df(spark, pairs), self_loops=False)


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    return _sort_rows(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    )


def collect_by_key(result):
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    rows = collect_sorted_rows(result)
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_rows_equal(result, expected):
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(_approx_if_float(value) for value in expected_row)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    table = _to_arrow(result)
    assert table.column_names == columns
    assert_rows_equal(table, expected)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@contextmanager
def stored_plans(capsys):
    """Yield a list that captures the query plan of every Parquet write inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def generate_edge_case_ids(count):
    """Return IDs that expose overflow, precision loss and sentinel bugs, then ordinary IDs."""
    return [
        0,
        -1,
        MIN_ID,
        MAX_ID,
        3_000_000_000,
        2**53,
        2**53 + 1,
        *range(1, count),
    ][:count]


def generate_skewed_pairs(seed, vertices=40, pairs=160):
    """Generate directed pairs with two hubs, overlapping near-cliques, duplicates, self-loops and nulls."""
    rng = random.Random(seed)
    ids = generate_edge_case_ids(vertices)
    rows = [(rng.choice(ids), rng.choice(ids)) for _ in range(pairs)]
    rows += [(vertex, hub) for hub in ids[:2] for vertex in ids if rng.random() < 0.7]
    for size in (5, 6, 7):
        rows += [
            pair
            for pair in combinations(rng.sample(ids, size), 2)
            if rng.random() < 0.95
        ]
    rows += [(dst, src) for src, dst in rows if rng.random() < 0.7]
    rows += [
        (ids[0], ids[0]),
        (900, 900),
        (901, 902),
        (None, ids[1]),
        (903, None),
        (None, None),
    ]
    return rows + rng.sample(rows, 20)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-6, abs=1e-12) if isinstance(value, float) else value
    )
