"""Test the streaming jobs with out-of-order data, duplicate delivery and a mid-batch failure."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import combinations
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
)
from tests.tables import MALFORMED_LINES, START, generate_edge_case_tables
from tightknit.jobs.follows import FollowClustering, FollowDegrees, FollowTable
from tightknit.sources.tables import SCHEMAS, read_table, read_parquet_stream
from tightknit.streaming.contacts import DailyContacts
from tightknit.streaming.crawl import EdgeIngest
from tightknit.streaming.follows import follow_feed
from tightknit.streaming.messages import (
    NewTriangles,
    TriangleEstimate,
    WeeklyClustering,
)

TABLES = generate_edge_case_tables()
LIVE_PAIRS = brute_force.live_pairs(TABLES["follow_edges"], TABLES["follow_events"])


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def follows(spark, state):
    snapshot_df = create_df(spark, TABLES["follow_edges"], SCHEMAS["follow_edges"])
    return FollowTable(spark, state).start_from(snapshot_df)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream a table as two overlapping files, injecting one mid-batch failure on the second."""

    def fail_commit(*_args, **_kwargs):
        raise OSError("made-up outage")

    def run_stream(name, start_query, result_table):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        rows = random.Random(0).sample(TABLES[name], len(TABLES[name]))
        midpoint = len(rows) // 2

        pq.write_table(
            create_arrow_table(rows[: midpoint + 20], SCHEMAS[name]),
            input_dir / "first.parquet",
        )
        start_query(read_parquet_stream(spark, str(input_dir), name)).awaitTermination()
        pq.write_table(
            create_arrow_table(rows[midpoint:], SCHEMAS[name]),
            input_dir / "second.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(result_table, "commit", fail_commit)
            start_query(
                read_parquet_stream(spark, str(input_dir), name)
            ).awaitTermination()
        start_query(read_parquet_stream(spark, str(input_dir), name)).awaitTermination()
        return result_table.read()

    return run_stream


def get_first_seen_times(events):
    """Return the earliest time for each undirected edge in ``(src, dst, time)`` events."""
    latest_first = sorted(events, key=lambda event: event[2], reverse=True)
    return {tuple(sorted(endpoints)): time for *endpoints, time in latest_first}


def test_edge_ingest(spark, state, deliver):
    job = EdgeIngest(spark, state)
    first_landed = get_first_seen_times(
        (*map(int, line.split()[:2]), landed_at)
        for _, _, line, landed_at in TABLES["crawl_lines"]
        if line not in MALFORMED_LINES and not line.startswith("#")
    )
    result = deliver("crawl_lines", job.start, job.table)
    assert_rows_equal(result, [(*edge, time) for edge, time in first_landed.items()])
    assert_rows_equal(
        job.quarantine.read().select("line", "verdict"), MALFORMED_LINES.items()
    )


def test_degrees(follows, deliver):
    degrees = FollowDegrees(follows)
    result = deliver("follow_events", partial(follow_feed, degrees), degrees.table)
    out_degrees, in_degrees = map(Counter, zip(*LIVE_PAIRS))
    assert_rows_equal(
        result, [(v, out_degrees[v], in_degrees[v]) for v in out_degrees | in_degrees]
    )


def test_local_clustering(follows, deliver):
    clustering = FollowClustering(follows)
    result = deliver(
        "follow_events", partial(follow_feed, clustering), clustering.table
    )
    assert_rows_equal(result, brute_force.clustering(LIVE_PAIRS))


def test_new_triangles(spark, state, deliver):
    job = NewTriangles(spark, state)
    first_seen = get_first_seen_times(
        (s, r, ts) for _, s, r, _, ts in TABLES["messages"] if None not in (s, r)
    )
    expected = [
        (*triangle, max(first_seen[edge] for edge in combinations(triangle, 2)))
        for triangle in brute_force.triangles(first_seen)
    ]
    assert_rows_equal(deliver("messages", job.start, job.table), expected)


def test_weekly_clustering(spark, state, deliver):
    pairs_by_week = defaultdict(list)
    for _, sender, recipient, sent_at, logged_at in TABLES["messages"]:
        if sent_at and logged_at <= sent_at + timedelta(hours=48):
            pairs_by_week[sent_at.date() - timedelta(days=sent_at.weekday())].append(
                (sender, recipient)
            )
    expected = []
    for week_start, pairs in pairs_by_week.items():
        coefficients = [lcc for *_, lcc in brute_force.clustering(pairs)]
        n = len(coefficients)
        triangles = len(brute_force.triangles(pairs))
        expected.append(
            (week_start, n, triangles, triangles / (n * (n - 1)), fmean(coefficients))
        )

    job = WeeklyClustering(spark, state)
    assert_rows_equal(deliver("messages", job.start, job.table), expected)


def test_triangle_estimate_is_exact_for_small_graph(spark, state, deliver):
    job = TriangleEstimate(spark, state)
    deliver("messages", job.start, job.table)
    pairs = [(sender, recipient) for _, sender, recipient, _, _ in TABLES["messages"]]
    expected = (len(brute_force.triangles(pairs)), len(brute_force.edges(pairs)))
    assert job.latest().select("estimate", "kept_edges").first() == expected


def test_triangle_estimate_evicts_edges_as_graph_grows(spark, state, medium_data):
    pairs = collect_sorted_rows(
        read_table(spark, medium_data, "follow_edges").select("src", "dst")
    )
    job = TriangleEstimate(spark, state)
    for batch in (pairs[:4000], pairs[3000:8000], pairs[8000:]):
        job.update(create_df(spark, batch, "sender bigint, recipient bigint"))

    latest = job.latest().first()
    sampled_edges = collect_sorted_rows(job.edges.read().select("a", "b"))
    assert latest.kept_edges == len(sampled_edges) <= len(brute_force.edges(pairs)) / 2
    assert latest.kept_triangles == len(brute_force.triangles(sampled_edges))
    assert latest.estimate == pytest.approx(len(brute_force.triangles(pairs)), rel=0.2)


@pytest.mark.parametrize("seed, batches", [(0, 1), (1, 1), (2, 3), (3, 4)])
def test_triangle_estimate_when_all_triangles_share_one_edge(
    spark, state, seed, batches
):
    edges = [(-1, -2), *((hub, vertex) for hub in (-1, -2) for vertex in range(8000))]
    random.Random(seed).shuffle(edges)
    job = TriangleEstimate(spark, state, seed=seed)
    for batch in range(batches):
        job.update(
            create_df(spark, edges[batch::batches], "sender bigint, recipient bigint")
        )
    latest = job.latest().first()
    assert latest.estimate == pytest.approx(8000, rel=0.1)
    assert latest.kept_edges <= len(edges) / 2


def test_daily_contacts_recovers_from_restarts_and_stores_late_rows(
    spark, state, tmp_path
):
    job = DailyContacts(spark, state)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    batches = (
        [(1, 2, 0), (2, 1, 1), (1, 1, 2), (None, 3, 2), (1, 2, 30)],
        [(1, 2, 3), (3, 1, 23), (4, 5, 240)],
        [(7, 1, 5), (1, 7, 6), (5, 4, 241)],
    )
    for batch_id, contacts in enumerate(batches):
        rows = [
            (0, *endpoints, None, START + timedelta(hours=hour))
            for *endpoints, hour in contacts
        ]
        pq.write_table(
            create_arrow_table(rows, SCHEMAS["messages"]),
            input_dir / f"{batch_id}.parquet",
        )
        query = job.start(read_parquet_stream(spark, str(input_dir), "messages"))
        query.awaitTermination()

    degrees = {0: {1: 2, 2: 1, 3: 1}, 1: {1: 1, 2: 1}, 10: {4: 1, 5: 1}}
    assert collect_sorted_rows(job.table.read()) == [
        (START.date() + timedelta(day), *row)
        for day in degrees
        for row in degrees[day].items()
    ]
    state_row_counts = sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert state_row_counts == [1, 1, 2]
    assert collect_sorted_rows(job.late.read()) == [(START.date(), 1, 7)]
