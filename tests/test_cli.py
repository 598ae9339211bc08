"""End-to-end tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel

from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows
from tests.tables import START, generate_edge_case_tables
from tightknit.cli import main
from tightknit.jobs.crawl import CrawledEdges
from tightknit.jobs.follow_history import FollowHistory
from tightknit.jobs.follows import FollowTable
from tightknit.jobs.report import REPORT_FILE
from tightknit.queries import catalog
from tightknit.queries.text import lcc_lines
from tightknit.streaming.contacts import DailyContacts

pytestmark = pytest.mark.usefixtures("spark")

EDGE_LIST = "# two triangles and a tail\n1 2\n1 3\n2 3\n2 4\n3 4\n4 5\n"
TABLES = generate_edge_case_tables()
FOLLOWS = [(src, dst) for src, dst, _ in TABLES["follow_edges"]]
LIVE_PAIRS = brute_force.live_pairs(TABLES["follow_edges"], TABLES["follow_events"])


@pytest.fixture
def edge_list(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text(EDGE_LIST)
    return path


def run(*args):
    main([str(arg) for arg in args])


def copy_table_to_inbox(table, data_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Path(shutil.copy(f"{data_dir}/{table}.parquet", tmp_path / "inbox")).parent


def read_report_lines(output):
    return sorted(
        line for part in output.glob("part-*") for line in part.read_text().splitlines()
    )


def parse_coefficients(lines):
    fields = (line.strip("()").split(",") for line in lines)
    return {int(vertex): float(lcc) for vertex, lcc in fields}


def test_report_is_written_and_printed(edge_list, tmp_path, capsys):
    output = tmp_path / "report"
    run("report", edge_list, output, "--add-reverse")
    assert read_report_lines(output) == [
        "(1,1.0)",
        "(2,0.6666667)",
        "(3,0.6666667)",
        "(4,0.33333334)",
        "(5,0.0)",
    ]
    summary_line = "RESULT: Global correlation coefficient:0.10000"
    assert (output / REPORT_FILE).read_text() == summary_line
    assert capsys.readouterr().out == summary_line + "\n"


def test_missing_path_is_a_usage_error(edge_list, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("report", edge_list)
    assert exc_info.value.code != 0
    assert "usage:" in capsys.readouterr().err


def test_existing_output_is_rejected_and_not_modified(edge_list, tmp_path):
    with pytest.raises(FileExistsError):
        run("report", edge_list, tmp_path)
    assert list(tmp_path.iterdir()) == [edge_list]


def test_malformed_line_fails_report_unless_quarantined(spark, edge_list, tmp_path):
    # The last line is deliberately malformed.
    edge_list.write_text(EDGE_LIST + "5,6\n")
    output = tmp_path / "report"
    with pytest.raises(PySparkException, match="malformed edge line"):
        run("report", edge_list, output)
    assert not output.exists()

    run("quarantine-report", edge_list, output)
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert collect_sorted_rows(quarantine.drop("file_name")) == [
        (8, "one_token", "5,6")
    ]
    totals = spark.read.parquet(f"{output}/global")
    assert_rows_equal(
        totals.select("n", "triangles", "gcc", "quarantined"), [(5, 2, 0.1, 1)]
    )
    assert spark.read.parquet(f"{output}/vertices").count() == 5


def test_exported_messages_are_valid_report_input(odd_data, tmp_path):
    export_dir = tmp_path / "contacts"
    output = tmp_path / "report"
    run(
        "export-messages",
        f"{odd_data}/messages.parquet",
        export_dir,
        "--compression",
        "gzip",
    )
    run("report", export_dir, output)
    contacts = [
        (sender, recipient)
        for _, sender, recipient, _, _ in generate_edge_case_tables()["messages"]
    ]
    expected = {vertex: lcc for vertex, _, _, lcc in brute_force.clustering(contacts)}
    assert parse_coefficients(read_report_lines(output)) == pytest.approx(expected)


def test_lcc_lines_query_matches_brute_force(spark, odd_data):
    pairs = [(src, dst) for src, dst, _ in generate_edge_case_tables()["follow_edges"]]
    expected = {
        vertex: lcc for vertex, _, _, lcc in brute_force.clustering_as_given(pairs)
    }
    lines = [line for _, line in collect_sorted_rows(lcc_lines(spark, odd_data))]
    assert parse_coefficients(lines) == pytest.approx(expected)


def test_load_is_idempotent(spark, edge_list, tmp_path):
    for _ in range(2):
        run("load", edge_list, tmp_path / "state")
    edges = CrawledEdges(spark, str(tmp_path / "state")).edges.read()
    assert collect_sorted_rows(edges.select("sightings")) == [(1,)] * 6


def test_runs_query_by_name(spark, odd_data, tmp_path):
    run("query", "overall_triangle_count", odd_data, tmp_path / "count")
    pairs = [(src, dst) for src, dst, _ in generate_edge_case_tables()["follow_edges"]]
    assert spark.read.parquet(f"{tmp_path}/count").first()[0] == len(
        brute_force.triangles(pairs)
    )


def test_every_analysis_is_described_and_in_the_readme(capsys):
    run("describe")
    names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert names == sorted(catalog())
    assert [name for name in names if f"`{name}`" not in readme] == []

    run("describe", "gcc")
    assert "triangles / (n * (n - 1))" in capsys.readouterr().out


def test_train_saves_model_scores_and_metrics(spark, small_data, tmp_path, capsys):
    output = tmp_path / "unfollow"
    run("train", small_data, output, "--model", "unfollow")
    metrics = spark.read.parquet(f"{output}/metrics").first()
    assert (
        capsys.readouterr().out
        == f"held-out area under the ROC curve: {metrics.held_out_auc}\n"
    )
    assert metrics.held_out_auc > 0.5
    assert not spark.read.parquet(f"{output}/scores").isEmpty()
    assert (
        "log_support" in PipelineModel.load(f"{output}/model").stages[0].getInputCols()
    )


def test_lf_only_treats_carriage_return_as_field_separator(tmp_path):
    (tmp_path / "edges.txt").write_bytes(b"1\r2\n")
    run("report", tmp_path / "edges.txt", tmp_path / "report", "--lf-only")
    assert read_report_lines(tmp_path / "report") == ["(2,0.0)"]


def test_staged_run_resumes_on_rerun(spark, odd_data, tmp_path):
    output = tmp_path / "table"
    command = "staged", f"{odd_data}/follow_edges.parquet", tmp_path / "state", output
    run(*command, "--add-reverse", "--stop-after", "degrees")
    assert not output.exists()
    run(*command, "--add-reverse")
    table = spark.read.parquet(str(output)).select("vertex", "degree", "tc", "lcc")
    assert_rows_equal(table, brute_force.clustering(FOLLOWS))


def test_refresh_reports_changes_from_previous_merge(spark, odd_data, tmp_path):
    paths = (
        f"{odd_data}/follow_edges.parquet",
        f"{odd_data}/follow_events.parquet",
        tmp_path / "s",
    )
    run("merge", *paths)
    run("refresh", *paths, tmp_path / "changes")
    old, new = (
        {row[:3] for row in brute_force.clustering(pairs)}
        for pairs in (FOLLOWS, LIVE_PAIRS)
    )
    changes = spark.read.parquet(f"{tmp_path}/changes")
    assert collect_sorted_rows(
        changes.select("vertex", "old_degree", "old_tc").dropna()
    ) == sorted(old - new)
    assert collect_sorted_rows(
        changes.select("vertex", "new_degree", "new_tc").dropna()
    ) == sorted(new - old)


def test_history_supports_point_in_time_queries(spark, odd_data, tmp_path):
    events_path = f"{odd_data}/follow_events.parquet"
    state_dir = tmp_path / "state"
    for _ in range(2):
        run("history", f"{odd_data}/follow_edges.parquet", events_path, state_dir)
    assert FollowHistory(spark, str(state_dir)).periods.changes(3).isEmpty()

    run("as-of", state_dir, tmp_path / "then", "2024-01-01T00:00:00")
    events_up_to_cutoff = [
        event for event in TABLES["follow_events"] if event[4] and event[4] <= START
    ]
    expected = brute_force.live_pairs(TABLES["follow_edges"], events_up_to_cutoff)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/then")) == sorted(
        expected
    )


def test_renumber_preserves_edges(spark, odd_data, tmp_path):
    run("renumber", f"{odd_data}/follow_edges.parquet", tmp_path / "copy")
    new_to_old_id = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/copy/mapping").select("new_id", "vertex")
        )
    )
    edges = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/copy/edges"))
    assert list(new_to_old_id) == list(range(len(new_to_old_id)))
    assert brute_force.edges(
        [(new_to_old_id[a], new_to_old_id[b]) for a, b in edges]
    ) == brute_force.edges(FOLLOWS)


def test_synthetic_graph_approximates_source_statistics(spark, medium_data, tmp_path):
    run("synthesize", f"{medium_data}/follow_edges.parquet", tmp_path / "made")
    pairs = [
        tuple(map(int, line.split()))
        for line in read_report_lines(tmp_path / "made" / "edges")
    ]
    source_profile = spark.read.parquet(f"{tmp_path}/made/profile").toPandas()
    vertices, degrees, triangle_counts, _ = zip(*brute_force.clustering(pairs))
    assert (
        0 <= min(vertices)
        and max(vertices) < source_profile.vertices.sum() < len(vertices) / 0.95
    )
    assert (
        len(pairs)
        == sum(degrees)
        == pytest.approx(source_profile.vertices @ source_profile.degree, rel=0.08)
    )
    assert sum(triangle_counts) == pytest.approx(source_profile.tc.sum(), rel=0.25)
    assert max(degrees) > source_profile.degree.max() / 2.5

    bands = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/made/bands"))
    }
    for (graph, band), (size, mean_lcc) in bands.items():
        if graph == "real" and size >= 500:
            expected = pytest.approx(size, rel=0.15), pytest.approx(mean_lcc, abs=0.06)
            assert bands["synthetic", band] == expected


def test_stream_follows_updates_live_pairs(spark, odd_data, tmp_path):
    inbox = copy_table_to_inbox("follow_events", odd_data, tmp_path)
    state_dir = tmp_path / "state"
    run(
        "stream-follows",
        f"{odd_data}/follow_edges.parquet",
        inbox,
        state_dir,
        "--keep",
        "degrees",
    )
    live_pairs_df = FollowTable(spark, str(state_dir)).live_pairs().select("src", "dst")
    assert collect_sorted_rows(live_pairs_df) == sorted(LIVE_PAIRS)


def test_stream_messages_counts_daily_contacts(spark, odd_data, tmp_path):
    inbox = copy_table_to_inbox("messages", odd_data, tmp_path)
    state_dir = tmp_path / "state"
    run(
        "stream-messages",
        inbox,
        state_dir,
        "--keep",
        "contacts",
        "--disorder",
        "3 days",
    )
    contacts = [row[1:3] for row in TABLES["messages"] if row[4].date() == START.date()]
    degrees = DailyContacts(spark, f"{state_dir}/contacts").table.read()
    expected = [
        (START.date(), *row[:2])
        for row in brute_force.clustering(brute_force.edges(contacts))
    ]
    assert_rows_equal(degrees.where(degrees.day == START.date()), expected)
