"""Tests for batch job output, resumability and idempotency."""

import random

import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    create_pairs_df,
    collect_sorted_rows,
    generate_skewed_pairs,
)
from tests.tables import START
from tightknit.jobs.follows import FollowTable
from tightknit.jobs.resumable import STAGES, StoppedEarly, resumable_clustering
from tightknit.operators.incremental import triangle_changes
from tightknit.sources.tables import SCHEMAS


def list_completed_stages(work_dir):
    return sorted(marker.parent.parent.name for marker in work_dir.rglob("_SUCCESS"))


def test_job_resumes_after_each_stage_without_recomputing(spark, tmp_path):
    pairs = generate_skewed_pairs(1)
    for num_completed, stage in enumerate(STAGES, start=1):
        with pytest.raises(StoppedEarly):
            resumable_clustering(
                create_pairs_df(spark, pairs), str(tmp_path), stop_after=stage
            )
        assert list_completed_stages(tmp_path) == sorted(STAGES[:num_completed])
    result = resumable_clustering(create_pairs_df(spark, pairs[::-1]), str(tmp_path))
    assert list_completed_stages(tmp_path) == sorted(STAGES)
    assert_rows_equal(result.drop("gcc"), brute_force.clustering(pairs))


def test_stages_are_not_reused_after_partial_write_or_input_change(spark, tmp_path):
    pairs = generate_skewed_pairs(1)
    work_dir = str(tmp_path)
    with pytest.raises(StoppedEarly):
        resumable_clustering(
            create_pairs_df(spark, pairs), work_dir, stop_after="edges"
        )
    incomplete_dir = next(tmp_path.iterdir()) / "degrees" / "0"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1 made-up half of a file")

    modified_pairs = [(5, 77), *pairs[1:]]
    for rows, add_reverse, expected in (
        (pairs, True, brute_force.clustering(pairs)),
        (pairs, False, brute_force.clustering_as_given(pairs)),
        (modified_pairs, True, brute_force.clustering(modified_pairs)),
    ):
        result = resumable_clustering(
            create_pairs_df(spark, rows), work_dir, add_reverse
        )
        assert_rows_equal(result.drop("gcc"), expected)


@pytest.mark.usefixtures("either_plan")
def test_triangle_changes_match_diff_of_full_recomputations(spark):
    rng = random.Random(4)
    all_edges = brute_force.edges(generate_skewed_pairs(4))
    statuses = {edge: rng.choice(("kept", "kept", "new", "gone")) for edge in all_edges}
    rows = [
        (*edge, status != "kept", status == "gone") for edge, status in statuses.items()
    ]
    edges = create_df(
        spark, rows, "a bigint, b bigint, changed boolean, deleted boolean"
    )
    before = brute_force.triangles(
        [edge for edge, status in statuses.items() if status != "new"]
    )
    after = brute_force.triangles(
        [edge for edge, status in statuses.items() if status != "gone"]
    )
    expected = [(*t, 1) for t in after - before] + [(*t, -1) for t in before - after]
    assert_rows_equal(triangle_changes(edges), expected)


def test_merge_ignores_stale_follow_and_prefers_unfollow_on_tie(spark, tmp_path):
    def create_events_df(*events):
        rows = [
            (event_id, *pair, kind, START, START) for event_id, pair, kind in events
        ]
        return create_df(spark, rows, SCHEMAS["follow_events"])

    snapshot = create_df(spark, [(1, 2, None), (5, 6, None)], SCHEMAS["follow_edges"])
    follows = FollowTable(spark, str(tmp_path)).start_from(snapshot)
    follows.merge(
        create_events_df(
            (7, (1, 2), "unfollow"), (8, (3, 4), "follow"), (9, (5, 6), "UNFOLLOW")
        )
    )
    follows.merge(
        create_events_df(
            (6, (1, 2), "follow"), (8, (3, 4), "unfollow"), (9, (5, 6), "UNFOLLOW")
        )
    )
    assert collect_sorted_rows(follows.live_pairs()) == [(5, 6, None)]
    assert collect_sorted_rows(follows.rejected.read().select("event_id", "kind")) == [
        (9, "UNFOLLOW")
    ]
