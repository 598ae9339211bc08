"""Tests for the graph analyses against hand-computed results on small graphs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.support import assert_rows_equal
from tests.tables import START, write_tables
from tightknit.queries import catalog

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LATER = START + timedelta(days=40)


def mutual(pairs, followed_at=START):
    return [(*edge, followed_at) for pair in pairs for edge in (pair, pair[::-1])]


# A 4-clique, a triangle sharing edge 3-4, and a leaf. The degrees are 3, 3, 4, 4, 3, 1.
KITE = {
    "follow_edges": mutual(combinations((1, 2, 3, 4), 2))
    + mutual([(3, 5), (5, 6)], LATER)
    + mutual([(4, 5)], LATER + timedelta(minutes=1)),
    "memberships": [(7, member, None) for member in (1, 3, 4, 5, 99)] + [(8, 6, None)],
    "watchlist": [(5, START), (99, START)],
    "accounts": [
        (account_id, START, "north" if account_id < 4 else "south", False)
        for account_id in range(1, 6)
    ],
    "crawl_lines": [
        ("crawl", line_number, line, START)
        for line_number, line in enumerate(["1 2", "2 3", "3 1", "5 6", "1 6", "# 3 4"])
    ],
    "messages": [
        (message_id, *pair, START, START)
        for message_id, pair in enumerate(
            [(1, 2)] * 3 + [(3, 1), (2, 3)] + [(1, 4)] * 4
        )
    ],
}
KITE_EXPECTED = {
    "graph_summary": [(6, 9, 4, 5, 21, 15 / 21, 11 / 18)],
    "clustering_by_degree": [
        (1, 1, 0, 0, 0, 0),
        (3, 3, 7, 7 / 9, 1 / 3, 1),
        (4, 2, 8, 2 / 3, 2 / 3, 2 / 3),
    ],
    "top_triangle_vertices": [
        *((vertex - 2, vertex, 4, 4, 2 / 3, 0.8) for vertex in (3, 4)),
        *((vertex + 2, vertex, 3, 3, 1, 0.6) for vertex in (1, 2)),
        (5, 5, 3, 1, 1 / 3, 0.2),
    ],
    "four_clique_count": [
        *((vertex, 3, 3, 1, 1) for vertex in (1, 2)),
        *((vertex, 4, 4, 1, 3 / 8) for vertex in (3, 4)),
        (5, 3, 1, 0, 0),
    ],
    "edge_support": [
        *((a, b, 2, 2 / 3) for a in (1, 2) for b in (3, 4)),
        *[(1, 2, 2, 1), (3, 4, 3, 1), (3, 5, 1, 0.25), (4, 5, 1, 0.25), (5, 6, 0, 0)],
    ],
    "overlap_backbone": [
        *[(1, 2, 2, 2), (1, 3, 2, 2), (1, 4, 2, 1), (2, 3, 2, 1)],
        *[(3, 4, 3, 2), (3, 5, 1, 1), (4, 5, 1, 1), (5, 6, 0, 1)],
    ],
    "structural_holes": [
        *((vertex, 3, 1, 1 / 4 + 2 * (19 / 36) ** 2) for vertex in (1, 2)),
        *(
            (vertex, 4, 2, 2 * (19 / 48) ** 2 + 1 / 4 + (5 / 16) ** 2)
            for vertex in (3, 4)
        ),
        (5, 3, 7 / 3, 2 * (5 / 12) ** 2 + 1 / 9),
        (6, 1, 1, 1),
    ],
    "neighborhood_conductance": [
        *[(1, 14, 2, 0.5), (2, 14, 2, 0.5), (3, 17, 1, 1), (4, 17, 1, 1)],
        *[(5, 12, 4, 4 / 6), (6, 4, 2, 0.5)],
    ],
    "closure_coefficient": [
        *((vertex, 3, 3, 8, 6 / 8) for vertex in (1, 2)),
        *((vertex, 4, 4, 9, 8 / 9) for vertex in (3, 4)),
        *[(5, 3, 1, 6, 2 / 6), (6, 1, 0, 2, 0)],
    ],
    "triangle_centrality": [
        *[(1, 3, 14 / 15), (2, 3, 14 / 15), (3, 4, 1.0), (4, 4, 1.0)],
        *[(5, 1, 3 / 5), (6, 0, 1 / 5)],
    ],
    "rich_club": [(1, 6, 9, 5, 9 / 15), (3, 5, 8, 5, 8 / 10), (4, 2, 1, 0, 1)],
    "hub_removal_clustering": [
        *[(0, 6, 5, 5 / 30, 11 / 18), (1, 5, 1, 1 / 20, 7 / 15)],
        *[(10, 0, 0, 0, 0), (100, 0, 0, 0, 0)],
    ],
    # From the second iteration on, vertices 1 and 2 swap labels, as do 3 and 4.
    "triangle_label_propagation": [
        *((vertex, vertex, 1) for vertex in (1, 2, 4)),
        *((vertex, 3, 3) for vertex in (3, 5, 6)),
    ],
    "ego_networks": [
        (5, 3, 4, False),
        (5, 3, 5, True),
        (5, 4, 5, True),
        (5, 5, 6, True),
    ],
    "ego_circles": [
        *[(1, 2, 3, 3), (2, 1, 3, 3), (3, 1, 4, 4), (4, 1, 4, 4)],
        *[(5, 3, 2, 1), (5, 6, 1, 0), (6, 5, 1, 0)],
    ],
    "group_clustering": [(7, 5, 5, 2, 8, 6 / 8), (8, 1, 0, 0, 0, 0)],
    "clustering_growth": [
        (JANUARY, 4, 4, 4 / 12, 1.0),
        (FEBRUARY, 6, 5, 5 / 30, 11 / 18),
    ],
    "triadic_closure_delay": [(JANUARY, 4, 0, 0), (FEBRUARY, 1, 60, 60)],
    "weighted_message_clustering": [
        *[(1, 3, 8, 1 / 3, 4 / 16), (2, 2, 4, 1, 1)],
        *[(3, 2, 2, 1, 1), (4, 1, 4, 0, 0)],
    ],
    "wedges": [(1, 3, 3), (2, 2, 1), (3, 1, 0), (5, 2, 1), (6, 1, 0)],
    "lcc_histogram": [
        *((bucket, int(bucket == 0), 1 / 6) for bucket in range(6)),
        *((bucket, int(bucket == 6), 2 / 6) for bucket in range(6, 13)),
        *((bucket, 2 * (bucket == 13), 4 / 6) for bucket in range(13, 19)),
        (19, 2, 1),
    ],
    "messages_by_support": [(0, 1, 0, 0, 0), (1, 2, 0, 0, 0), (2, 6, 4, 9, 4 / 6)],
    # The north territory accounts for two thirds of the vertex occurrences in the five triangles.
    "territory_homophily": [
        ("north", 5, 1, 5 * 8 / 27, 27 / 40),
        ("south", 4, 0, 5 / 27, 0),
    ],
    "territory_clustering": [
        *[
            ("cohort", "north", 2024, 3, 10 / 3, 8 / 9),
            ("cohort", "south", 2024, 2, 3.5, 0.5),
        ],
        *[
            ("cohort", None, None, 1, 1, 0),
            ("territory", "north", None, 3, 10 / 3, 8 / 9),
        ],
        *[
            ("territory", "south", None, 2, 3.5, 0.5),
            ("territory", None, None, 1, 1, 0),
        ],
        ("all", None, None, 6, 3, 11 / 18),
    ],
    "crawl_coverage": [
        (1, 1, 1, 1, None, 0, 0),
        (2, 3, 3, 5 / 9, 2 / 7, 7 / 9, 2 / 3),
        (4, 2, 1, 2 / 8, 1 / 8, 2 / 3, 1),
    ],
}


def after(**offset):
    return START + timedelta(**offset)


# A triangle of mutual follows with a one-way follower, plus a disconnected path.
DISCONNECTED_GRAPH = {
    "follow_edges": mutual([(1, 2), (1, 3), (2, 3), (7, 8), (8, 9)]) + [(4, 3, START)],
    "follow_events": [
        (event_id, *pair, "follow", after(days=day), after(days=day))
        for event_id, (*pair, day) in enumerate(
            [(4, 1, 0), (2, 1, 1), (4, 7, 2), (2, 4, 8)]
        )
    ],
    "messages": [
        (message_id, *pair, after(hours=hour), after(hours=hour))
        for message_id, (*pair, hour) in enumerate(
            [(1, 2, 0), (2, 3, 1), (3, 1, 2), (3, 1, 24), (3, 1, 25)]
        )
    ],
}
DISCONNECTED_EXPECTED = {
    "component_clustering": [(1, 4, 1, 1 / 12, 7 / 12), (7, 3, 0, 0, 0)],
    "mutual_follow_clustering": [
        *((vertex, 2, 1, 1) for vertex in (1, 2, 3)),
        *[(7, 1, 0, 0), (8, 2, 0, 0), (9, 1, 0, 0)],
    ],
    "closing_follows": [(JANUARY, 2, 1, 1, 0.5), (date(2024, 1, 8), 1, 1, 2, 1)],
    "message_relay_cycles": [(1, 2, 1, 7200)],
}

# A cycle 1 -> 2 -> 3 -> 1, edges from 1 and 2 to 4, and reciprocal edges between 4 and 5.
DIRECTED_EDGES = [
    (1, 2),
    (2, 3),
    (3, 1),
    (1, 4),
    (2, 4),
    (4, 5),
    (5, 4),
    (1, 2),
    (None, 1),
]
DIRECTED_EXPECTED = {
    "triad_census": (
        dict.fromkeys("021U 111U 201 120D 120U 120C 210 300".split(), 0)
        | {"030C": 1, "030T": 1, "021C": 1, "021D": 1, "111D": 2}
    ).items(),
    "directed_clustering_patterns": [
        *[(1, 1, 0, 0, 1, 2 / 6), (2, 1, 1, 0, 0, 2 / 6), (3, 1, 0, 0, 0, 1 / 2)],
        *[(4, 0, 0, 1, 0, 1 / 10), (5, 0, 0, 0, 0, 0)],
    ],
    "edge_table_audit": [(9, 1, 1, 0, 2, 5, 2 / 7, 0, True)],
    "degree_distribution": [
        *[("in", 1, 4, 1), ("in", 3, 1, 0.2)],
        *[("out", 1, 3, 1), ("out", 2, 2, 0.4)],
    ],
    "degree_assortativity": [
        (1, 1, 3.0, -2 / 7),
        (2, 1, 3.0, -2 / 7),
        (3, 3, 23 / 9, -2 / 7),
    ],
    "strong_components": [
        *((vertex, 1, 3, "core") for vertex in (1, 2, 3)),
        *((vertex, 4, 2, "out") for vertex in (4, 5)),
    ],
}

# Two triangles sharing an edge. The PageRank of each endpoint of that edge solves
# x = 0.15 / 4 + 0.85 * (x / 2 + 1 / 2 - x).
DIAMOND = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4)]
SPINE = 0.4625 / 1.425
DIAMOND_EXPECTED = {
    "triangle_pagerank": [(1, SPINE), (2, SPINE), (3, 0.5 - SPINE), (4, 0.5 - SPINE)]
}

# Two 6-cliques joined by a bridge vertex, plus a leaf and a pendant path of length two.
CLIQUES = [
    pair
    for first_id in (1, 11)
    for pair in combinations(range(first_id, first_id + 6), 2)
]
CLIQUES += [(1, 20), (11, 20), (2, 21), (3, 22), (22, 23)]
CLIQUES_EXPECTED = {
    "structural_clusters": [
        *(
            (first_id + offset, "core", first_id)
            for first_id in (1, 11)
            for offset in range(6)
        ),
        *[
            (20, "bridge", None),
            (21, "border", 1),
            (22, "outlier", None),
            (23, "outlier", None),
        ],
    ]
}

CASES = [
    (KITE, KITE_EXPECTED),
    (DISCONNECTED_GRAPH, DISCONNECTED_EXPECTED),
    ({"follow_edges": [(*pair, START) for pair in DIRECTED_EDGES]}, DIRECTED_EXPECTED),
    ({"follow_edges": mutual(DIAMOND)}, DIAMOND_EXPECTED),
    ({"follow_edges": mutual(CLIQUES)}, CLIQUES_EXPECTED),
]
EXPECTED = {name: rows for _, expected in CASES for name, rows in expected.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by analysis name. The analyses mostly wait on Spark, so they run concurrently."""

    def run_query(name, data_dir):
        return catalog()[name](spark.newSession(), data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(6), {}
    for tables, expected in CASES:
        data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
        futures |= {name: pool.submit(run_query, name, data_dir) for name in expected}
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_hand_computed_results(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])
