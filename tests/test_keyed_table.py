"""Tests for keyed table upserts, deletes, time travel and interrupted writes."""

import random
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import collect_by_key, create_df, get_query_plan, collect_sorted_rows
from tightknit.session import temporary_settings
from tightknit.sources.keyed_table import EdgeTable, KeyedTable

SCHEMA = "id bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], snapshot_every=4)


def test_every_version_matches_reference_dict(spark, table):
    rng, history = random.Random(1), [{}]
    for _ in range(6):
        batch = {rng.randrange(12): rng.randrange(-3, 9) for _ in range(8)}
        table.commit(create_df(spark, batch.items(), SCHEMA), deleted=col("value") < 0)
        history.append(
            {key: value for key, value in (history[-1] | batch).items() if value >= 0}
        )
    assert table.version == 6
    assert [collect_by_key(table.read(version)) for version in range(7)] == history


def test_incomplete_writes_are_ignored(spark, table, tmp_path):
    df = create_df(spark, [(1, 10)], SCHEMA)
    table.commit(df)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.commit(
            df.withColumn("value", raise_error("made-up failure").cast("bigint"))
        )
    incomplete_dir = tmp_path / "changes-000000002-torn"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1 made-up half of a file")

    assert table.version == 1
    table.commit(create_df(spark, [(2, 20)], SCHEMA))
    assert collect_by_key(table.read()) == {1: 10, 2: 20}


def test_commits_contain_only_changed_rows(spark, table):
    table.insert_missing(create_df(spark, [(1, 10), (1, 10), (2, 20)], SCHEMA))
    table.insert_missing(create_df(spark, [(1, 0), (3, 30)], SCHEMA))
    table.keep_least(
        create_df(spark, [(1, 11), (2, 19), (3, 30), (4, 40)], SCHEMA), "value"
    )
    assert collect_by_key(table.changes(2)) == {3: (30, False)}
    assert collect_by_key(table.changes(3)) == {2: (19, False), 4: (40, False)}


def test_lookup_reflects_updates_and_deletes_as_of_version(spark, table):
    table.commit(create_df(spark, [(1, 10), (2, 20), (3, 30)], SCHEMA))
    table.commit(create_df(spark, [(1, 11), (3, 0)], SCHEMA), deleted=col("value") == 0)
    keys = create_df(spark, [(1,), (1,), (3,), (4,)], "id bigint")
    assert collect_by_key(table.lookup(keys, version=1)) == {1: 10, 3: 30}
    assert collect_by_key(table.lookup(keys)) == {1: 11}
    with pytest.raises(ValueError, match="no version 3"):
        table.lookup(keys, version=3)


def test_reader_sees_new_commits_and_does_not_require_pre_snapshot_files(
    spark, table, tmp_path
):
    reader = KeyedTable(spark, table.path, SCHEMA, ["id"])
    for version in range(1, 6):
        table.put(create_df(spark, [(version % 3, version)] * 2, SCHEMA))
    assert collect_by_key(reader.read()) == {0: 3, 1: 4, 2: 5}

    for folder in list(tmp_path.glob("*-00000000[45]-*")):
        shutil.copytree(folder, tmp_path / "recent" / folder.name)
    recent_table = KeyedTable(spark, f"{tmp_path}/recent", SCHEMA, ["id"])
    assert collect_by_key(recent_table.read()) == {0: 3, 1: 4, 2: 5}


def count_scanned_rows(df):
    """Return the number of rows output by file scans. The DataFrame must already be collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    return sum(
        metrics.apply("numOutputRows").value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )


def test_small_commit_scans_only_pages_with_adjacent_edges(spark, tmp_path, capsys):
    size = 4_000_000
    edges = EdgeTable(spark, str(tmp_path))
    edges.commit(spark.range(size).selectExpr("id AS a", "id + 1 AS b"))
    edges.commit(create_df(spark, [(2, 3)], "a bigint, b bigint"), deleted=lit(True))
    batch = [(start, start + 2) for start in range(1, size, size // 10)]
    edges.commit(create_df(spark, batch, "a bigint, b bigint"))

    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        neighborhood_df = edges.around_changes(3).select("a", "b", "changed")
        rows = collect_sorted_rows(neighborhood_df)
    adjacent_edges = {
        (a + step, a + step + 1) for a, _ in batch for step in range(-1, 3)
    } - {(2, 3)}
    assert rows == sorted(
        [(*edge, False) for edge in adjacent_edges] + [(*edge, True) for edge in batch]
    )
    assert len(rows) < count_scanned_rows(neighborhood_df) < size / 8
    assert "Exchange hashpartitioning" not in get_query_plan(neighborhood_df, capsys)


@pytest.mark.usefixtures("tight_broadcasts")
def test_large_commit_prefilters_table_before_shuffle(spark, tmp_path, capsys):
    size = 30_000
    edges = EdgeTable(spark, str(tmp_path))
    edges.commit(spark.range(size).selectExpr("id AS a", "id + 1 AS b"))
    batch = [(start, start + 2) for start in range(1, size, 30)]
    edges.commit(create_df(spark, batch, "a bigint, b bigint"))

    adjacent_edges = sorted(
        (a + step, a + step + 1) for a, _ in batch for step in range(-1, 3)
    )
    assert collect_sorted_rows(edges.around_changes(2).select("a", "b")) == sorted(
        adjacent_edges + batch
    )
    result = edges.lookup(create_df(spark, adjacent_edges, "a bigint, b bigint"))
    assert "_words" in get_query_plan(result, capsys)
    assert collect_sorted_rows(result) == adjacent_edges
