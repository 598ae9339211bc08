"""Strongly connected components and the bow-tie decomposition around the largest one.

Mutual edges are contracted first, which greatly shrinks a social graph. Label propagation then
finds each vertex's minimum ancestor and minimum descendant under a random ordering. If both are the
same vertex, it is the root of the component. An edge whose endpoints differ in either label is on
no cycle and is dropped, and the search repeats on the remaining edges (Yan et al., 2014).
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, min_by, when

from tightknit.functions.columns import explode_rows
from tightknit.functions.draws import random_key
from tightknit.operators.components import connected_components
from tightknit.operators.edges import directed_arcs, edges_with_directions, mutual_edges
from tightknit.operators.graph import Graph
from tightknit.plans.lookups import KeyProfile, balanced_join
from tightknit.plans.scratch import Checkpoint, materialize

_MIN_KEY = -(2**63)


def bow_tie(pairs: DataFrame) -> DataFrame:
    """Return ``vertex, component, component_size, region`` for each vertex in ``src`` or ``dst``.

    A component is identified by its smallest vertex id. The largest component is the ``core``, with
    ties broken by smallest id. The remaining vertices are ``in`` if they can reach the core,
    ``out`` if they are reachable from it, and ``other`` otherwise.
    """
    graph = Graph(edges_with_directions(pairs, self_loops=True))
    merged = graph.degrees.join(
        connected_components(mutual_edges(graph.edges)), "vertex", "left"
    )
    nodes = materialize(
        merged.select("vertex", coalesce("component", "vertex").alias("node"))
    )
    node_arcs = graph.vertices.lookup(
        directed_arcs(graph.edges), nodes, "vertex", "neighbor"
    )
    cross_arcs = node_arcs.filter("outgoing AND node_vertex != node_neighbor")
    edges = materialize(
        cross_arcs.selectExpr("node_vertex src", "node_neighbor dst").distinct()
    )

    with_roots = balanced_join(nodes, _find_component_roots(edges), ["node"], "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    components = KeyProfile.of(with_roots, "root", F.min("vertex").alias("component"))
    core_roots = [
        row.root for row in components.sizes.orderBy(desc("size"), "component").take(1)
    ]

    def core_first_key(node: Column) -> Column:
        return when(node.isin(core_roots), _MIN_KEY).otherwise(random_key(0, node))

    region = (
        when(col("root").isin(core_roots), "core")
        .when(col("reached").isin(core_roots), "in")
        .when(col("reaching").isin(core_roots), "out")
        .otherwise("other")
    )
    labelled = balanced_join(
        with_roots, _propagate_min_labels(edges, core_first_key), ["node"], "left"
    )
    return components.join(labelled, components.sizes, "root").select(
        "vertex",
        "component",
        col("size").alias("component_size"),
        region.alias("region"),
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``. Nodes that are on no cycle may be omitted."""
    root_dfs = [edges.limit(0).toDF("node", "root")]
    remaining = Checkpoint(edges)
    while not remaining.rows.isEmpty():
        labels = _propagate_min_labels(
            remaining.rows, partial(random_key, len(root_dfs))
        )
        root_dfs.append(labels.filter("reaching = reached").select("node", "reached"))
        unresolved = labels.filter("reaching != reached")
        matched = balanced_join(
            remaining.rows, unresolved.withColumnRenamed("node", "src"), ["src"]
        )
        dst_labels = unresolved.withColumnRenamed("node", "dst")
        matched = balanced_join(matched, dst_labels, dst_labels.columns, "semi")
        remaining = remaining.replace(matched.select("src", "dst"))
    return reduce(DataFrame.union, root_dfs)


def _propagate_min_labels(
    edges: DataFrame, sort_key: Callable[[Column], Column]
) -> DataFrame:
    """Return ``node, reaching, reached``: each node's minimum ancestor and descendant by sort key.

    A node receives labels from its neighbours and from the node its current label points to. This
    pointer jumping covers long paths in a logarithmic number of iterations.
    """
    bidirectional = edges.select(
        explode_rows(
            {"forward": lit(True), "speaker": "src", "node": "dst"},
            {"forward": lit(False), "speaker": "dst", "node": "src"},
        )
    )
    shortcuts = explode_rows(
        {"speaker": "first", "node": "node"}, {"speaker": "node", "node": "node"}
    )

    def update_labels(state: DataFrame) -> DataFrame:
        routes = bidirectional.union(state.select("forward", shortcuts))
        messages = state.select("forward", col("node").alias("speaker"), "first")
        min_label = min_by("first", sort_key(col("first")))
        previous_label = F.max(when(col("speaker") == col("node"), col("first")))
        received = balanced_join(routes, messages, ["forward", "speaker"]).groupBy(
            "forward", "node"
        )
        return received.agg(
            min_label.alias("first"), (min_label != previous_label).alias("changed")
        )

    directions = explode(lit([True, False]))
    nodes = bidirectional.select("node").distinct().withColumn("forward", directions)
    state = Checkpoint(nodes.withColumns({"first": col("node"), "changed": lit(True)}))
    while not state.rows.filter("changed").isEmpty():
        state.advance(update_labels)
    by_direction = (
        state.rows.groupBy("node").pivot("forward", [True, False]).max("first")
    )
    labels = materialize(by_direction.toDF("node", "reaching", "reached"))
    state.release()
    return labels
