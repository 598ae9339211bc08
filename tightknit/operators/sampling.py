"""Sampling-based estimators. Results are deterministic for a given input and ``seed``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from tightknit.functions.coefficients import count_ordered_pairs, count_unordered_pairs
from tightknit.functions.columns import (
    floor_power_of_two,
    edge_key,
    int_div,
    safe_divide,
    total,
)
from tightknit.functions.draws import random_index, random_key, uniform
from tightknit.operators.edges import complete_pairs
from tightknit.operators.graph import Graph
from tightknit.operators.triangles import labelled_triangles, sorted_corners, triangles
from tightknit.plans.literals import literal_table
from tightknit.plans.scratch import materialize

_BINS_PER_DOUBLING = 64
# High-degree vertices sample their pairs from a random pool of this many neighbours per draw.
_POOL_PER_DRAW = 4
_MIN_POOL = 64


def estimate_triangle_count(
    graph: Graph,
    tolerance: float = 0.02,
    max_fraction: float = 0.5,
    min_edges: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the triangle count from a weighted sample of the edges.

    Returns one row: ``n, sampled_edges, estimate, gcc_estimate``.

    A single edge between two hubs can belong to most of a graph's triangles, so uniform sampling
    would have high variance. Each edge is instead sampled with probability ``rate`` times the
    square root of its maximum possible triangle count, and each triangle found is weighted by its
    inverse inclusion probability. For any graph with ``T`` triangles, the relative standard error
    is at most ``2 / sqrt(T * rate ** 3)``, so more triangles allow a smaller sampling fraction.

    The rate increases until that bound is within ``tolerance``, or until the sample reaches
    ``max_fraction`` of the edges. Graphs with at most ``min_edges`` edges are counted exactly.
    """
    # Exclude self-loops: each adds one to the degree sum, while every other edge adds two.
    num_edges = graph.vertices.rows - graph.edge_count
    budget = max(int(num_edges * max_fraction), min_edges)
    target_triangles = (2 / tolerance) ** 2
    # The initial rate is sufficient for a graph with one triangle per two edges.
    rate = (
        (2 * target_triangles / num_edges) ** (1 / 3) if num_edges > min_edges else 1.0
    )
    while True:
        sample, effective_rate = _sample_edges(graph, rate, budget, seed)
        weight = 1 / (col("vu") * col("vw") * col("uw"))
        estimate = (
            labelled_triangles(sample, "chance")
            .agg(_deterministic_sum(weight))
            .first()[0]
        )
        if effective_rate < rate or rate >= 1 or estimate * rate**3 >= target_triangles:
            break
        rate *= 2
    rows = [(graph.vertices.count, sample.edge_count, estimate)]
    result = literal_table(
        graph.spark, rows, "n bigint, sampled_edges bigint, estimate double"
    )
    return result.withColumn(
        "gcc_estimate", safe_divide("estimate", count_ordered_pairs("n"))
    )


def estimate_local_clustering(
    graph: Graph, num_samples: int = 256, seed: int = 0
) -> DataFrame:
    """Estimate local clustering from at most ``num_samples`` neighbour pairs per vertex.

    Returns ``vertex, degree, lcc_estimate``. The worst-case standard error is about
    ``0.5 / sqrt(num_samples)``; the result is exact for vertices with few pairs.
    """
    fractions = _linked_pair_fractions(
        graph, graph.degrees.withColumn("draws", lit(num_samples)), seed
    )
    estimate = coalesce("linked_share", lit(0.0)).alias("lcc_estimate")
    return graph.degrees.join(fractions, "vertex", "left").select(
        "vertex", "degree", estimate
    )


def estimate_clustering_by_band(
    graph: Graph, num_samples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate mean local clustering per power-of-two degree band (Seshadhri et al., 2013).

    Returns ``band, vertices, mean_lcc_estimate``. About ``num_samples`` neighbour pairs are sampled
    per band, regardless of its size: one each from a sample of its vertices, or several each from
    all of them.
    """
    band = floor_power_of_two("degree")
    banded = graph.degrees.withColumn("band", band)
    band_sizes = materialize(banded.groupBy("band").agg(count("*").alias("vertices")))
    samples_per_vertex = num_samples / col("vertices")
    # Safe to broadcast: a bigint degree allows at most 63 bands.
    sampled_vertices = materialize(
        banded.join(broadcast(band_sizes), "band")
        .filter(uniform(seed, "vertex") < samples_per_vertex)
        .select("vertex", "degree", ceil(samples_per_vertex).alias("draws"))
    )
    means = (
        sampled_vertices.join(
            _linked_pair_fractions(graph, sampled_vertices, seed), "vertex"
        )
        .groupBy(band.alias("band"))
        .agg(
            (_deterministic_sum(col("linked_share")) / count("*")).alias(
                "mean_lcc_estimate"
            )
        )
    )
    return band_sizes.join(means, "band", "left").fillna(0.0, ["mean_lcc_estimate"])


def estimate_hub_degrees(
    pairs: DataFrame,
    min_share: float = 1 / 750,
    sample_size: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the in-degree of vertices targeted by at least about ``min_share`` of distinct pairs.

    Returns ``vertex, in_degree_estimate``. A sketch estimates the distinct count without shuffling
    the input, and then only about ``sample_size`` pairs are shuffled. Sampling is hash-based, so
    all duplicates of a pair are included or excluded together.
    """
    valid_pairs = complete_pairs(pairs).select("src", "dst")
    distinct_count = valid_pairs.agg(
        approx_count_distinct(xxhash64("src", "dst"))
    ).first()[0]
    rate = min(1.0, sample_size / max(distinct_count, 1))
    sample = valid_pairs.filter(uniform(seed, "src", "dst") < rate).distinct()
    counts = materialize(sample.groupBy("dst").count())
    num_sampled = counts.agg(F.sum("count")).scalar()
    return counts.filter(col("count") >= num_sampled * min_share).select(
        col("dst").alias("vertex"),
        rint(col("count") / rate).cast("bigint").alias("in_degree_estimate"),
    )


def sample_triangles(graph: Graph, sample_size: int = 1000, seed: int = 0) -> DataFrame:
    """Sample ``sample_size`` triangles uniformly without replacement, as ids ``a < b < c``."""
    all_triangles = triangles(graph).select(*sorted_corners("v", "u", "w"))
    keyed = all_triangles.withColumn("draw", random_key(seed, "a", "b", "c"))
    return keyed.orderBy("draw", "a", "b", "c").limit(sample_size).drop("draw")


def _sample_edges(
    graph: Graph, rate: float, budget: int, seed: int
) -> tuple[Graph, float]:
    """Return the sampled graph, with inclusion probabilities in ``chance``, and the rate used.

    The rate is lowered if the sample would exceed ``budget`` edges.
    """
    draw = 1 - uniform(seed, "a", "b")
    weight_a, weight_b = (sqrt(col(degree) - 1) for degree in ("degree_a", "degree_b"))
    # Separate predicates let the first filter the edges before the second degree lookup.
    sampled = materialize(
        graph.with_degrees(graph.edges.filter(col("a") != col("b")))
        .filter((draw <= rate * weight_a) & (draw <= rate * weight_b))
        .select("a", "b", least(weight_a, weight_b).alias("weight"))
        .withColumn("bin", floor(log2(draw / col("weight")) * _BINS_PER_DOUBLING))
    )
    # Safe to collect: the bins span under 90 powers of two, giving a few thousand rows at most.
    for bin_id, num_edges in sorted(sampled.groupBy("bin").count().collect()):
        budget -= num_edges
        if budget < 0:
            sampled = sampled.filter(col("bin") < bin_id)
            rate = 2 ** (bin_id / _BINS_PER_DOUBLING)
            break
    probability = least(col("weight") * rate, lit(1.0))
    return Graph(sampled.select("a", "b", probability.alias("chance"))), rate


def _linked_pair_fractions(
    graph: Graph, sample_sizes: DataFrame, seed: int
) -> DataFrame:
    """Return ``vertex, linked_share``: the fraction of sampled neighbour pairs that are adjacent.

    Each vertex uses ``draws`` random pairs, or all of its pairs if it has no more than that.
    """
    pool_size = greatest(col("draws") * _POOL_PER_DRAW, lit(_MIN_POOL))
    centres = sample_sizes.filter(col("degree") > 1)
    pools = (
        graph.vertices.join(graph.arcs, centres, "vertex", count=centres.count())
        .filter(uniform(seed, "vertex", "neighbor") * col("degree") < pool_size)
        .repartition("vertex")
        .groupBy("vertex", "draws")
        .agg(
            sort_array(collect_list("neighbor")).alias("pool"), count("*").alias("size")
        )
        .filter(col("size") > 1)
        .withColumn("pairs", count_unordered_pairs("size"))
    )
    # In a pool of size s, pair index p maps to element p % s and the element p div s + 1 positions
    # after it, wrapping around.
    pair_index = when(col("pairs") <= col("draws"), col("draw")).otherwise(
        random_index(seed + 1, "pairs", "vertex", "draw")
    )
    first = col("number") % col("size")
    second = (first + int_div("number", "size") + 1) % col("size")
    sampled_pairs = (
        pools.withColumn("draw", explode(sequence(lit(0), least("pairs", "draws") - 1)))
        .withColumn("number", pair_index)
        .select(
            "vertex",
            *edge_key(*(get("pool", pos.cast("int")) for pos in (first, second))),
        )
    )
    # A self-loop makes a vertex its own neighbour, but pairs that include it are not triangles.
    is_triangle = (
        col("linked") & (col("a") != col("vertex")) & (col("b") != col("vertex"))
    )
    return (
        graph.with_linked(sampled_pairs)
        .groupBy("vertex")
        .agg((count_if(is_triangle) / count("*")).alias("linked_share"))
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return total(value.cast("decimal(28,9)")).cast("double")
