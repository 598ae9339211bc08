"""Friend suggestions: the links that would close the most triangles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    count,
    desc,
    get,
    least,
    lit,
    posexplode,
    row_number,
    zeroifnull,
)

from tightknit.functions.columns import total
from tightknit.operators.circles import Circles, group_into_classes, join_within_groups
from tightknit.operators.edges import (
    arcs,
    directed_arcs,
    edges_with_directions,
    mutual_edges,
)
from tightknit.operators.graph import Graph
from tightknit.plans.lookups import VALUE_BYTES, balanced_join
from tightknit.plans.ranking import (
    explode_positions,
    top_per_group,
    with_row_number_in_group,
)
from tightknit.plans.scratch import materialize
from tightknit.plans.skew import HotKeys

_CLASS = ["hub", "leader"]


def friend_suggestions(
    pairs: DataFrame, k: int = 10, hub_degree: int = 500
) -> DataFrame:
    """Find the top ``k`` accounts each vertex does not yet follow, ranked by common friends.

    Returns ``vertex, place, suggested, common_friends``. Friends are accounts that follow each
    other. Pairs of a hub's friends are not enumerated. Instead, hubs add to the scores of existing
    candidates and contribute a shortlist guaranteed to contain every other top-``k`` candidate.
    The result is exact for any ``hub_degree`` and any number of hubs.
    """
    edges = materialize(edges_with_directions(pairs))
    friends = Graph(mutual_edges(edges))
    follows = directed_arcs(edges).filter("outgoing").select("vertex", "neighbor")
    sizes = friends.degrees.toDF("circle", "size")
    circles = Circles(friends.arcs.toDF("circle", "member"), sizes, hub_degree)
    scored = arcs(
        circles.ordinary_pairs().groupBy("a", "b").agg(count("*").alias("common"))
    )
    if circles.giant_count:
        shortlist = _hub_candidates(circles.giant_sets, follows, k).withColumn(
            "common", lit(0)
        )
        merged = (
            scored.unionByName(shortlist).groupBy("vertex", "neighbor").sum("common")
        )
        scored = _add_common_hubs(
            merged.toDF(*scored.columns), circles.giant_sets, friends
        )
    not_followed = scored.join(follows, ["vertex", "neighbor"], "anti")
    return top_per_group(
        not_followed, ["vertex"], [desc("common"), "neighbor"], k
    ).select(
        "vertex",
        "place",
        col("neighbor").alias("suggested"),
        col("common").alias("common_friends"),
    )


def _add_common_hubs(
    scored: DataFrame, hub_sets: DataFrame, friends: Graph
) -> DataFrame:
    num_rows, num_entries = hub_sets.agg(count("*"), total(F.size("giants"))).first()
    for key in ("vertex", "neighbor"):
        hubs = hub_sets.select("vertex", "giants").toDF(key, f"hubs_{key}")
        scored = friends.vertices.join(
            scored, hubs, key, "left", num_rows, num_entries * VALUE_BYTES
        )
    common_hubs = zeroifnull(
        array_size(array_intersect("hubs_vertex", "hubs_neighbor"))
    )
    return scored.select(
        "vertex", "neighbor", (col("common") + common_hubs).alias("common")
    )


def _hub_candidates(hub_sets: DataFrame, follows: DataFrame, k: int) -> DataFrame:
    """Return the ``vertex, neighbor`` pairs that could rank in the top ``k`` on common hubs alone.

    Take the smallest hub that a vertex shares with such a candidate, and rank that hub's friends by
    the number of larger hubs they share with the vertex, then by id. Other common friends can only
    raise an account's score, so the candidate is among the first ``k`` after excluding the vertex
    and the accounts it follows.

    The ranking is the same for all friends of a hub who have the same larger hubs, so they form an
    equivalence class. The largest hubs have the fewest classes, because few hubs are larger still.
    """
    depths = follows.groupBy("vertex").agg((count("*") + k + 1).alias("depth"))
    exploded_hubs = posexplode("giants").alias("index", "hub")
    memberships = depths.join(hub_sets, "vertex").select("*", exploded_hubs)
    larger_hubs = F.slice("giants", col("index") + 2, F.size("giants")).alias("larger")
    depth = least("depth", get("sizes", "index")).alias("depth")
    memberships = materialize(memberships.select("vertex", "hub", larger_hubs, depth))
    classes, memberships = group_into_classes(
        memberships, ["hub", "larger"], F.max("depth").alias("depth")
    )
    ranking = rank_by_common_hubs(classes, memberships.select(*_CLASS, "vertex"))
    positions = explode_positions(memberships.drop("larger"), "depth")
    shortlist = balanced_join(positions, ranking, [*_CLASS, "place"])
    return shortlist.filter(col("vertex") != col("neighbor")).select(
        "vertex", "neighbor"
    )


def rank_by_common_hubs(classes: DataFrame, seats: DataFrame) -> DataFrame:
    """Return ``hub, leader, place, neighbor``: the hub's top ``depth`` friends for each class.

    Candidate classes are ranked first. The class at rank ``r`` comes after the leaders of ``r - 1``
    other classes, so at most ``depth - (r - 1)`` of its members are needed.
    """
    candidate_classes = classes.select("hub", "leader", "larger", "members")
    candidate_classes = candidate_classes.toDF(
        "hub", "rival", "rival_larger", "rival_members"
    )
    classes_per_hub = classes.groupBy("hub").agg(count("*").alias("size"))
    rank = row_number().over(
        Window.partitionBy(*_CLASS).orderBy(desc("common"), "rival")
    )
    num_needed = least(col("depth") + 1 - rank, "rival_members").alias("needed")
    top_classes = (
        join_within_groups(classes, candidate_classes, classes_per_hub)
        .withColumn("common", F.size(array_intersect("larger", "rival_larger")))
        .select(*_CLASS, "depth", "common", "rival", num_needed)
        .filter("needed > 0")
    )
    hot_by_size, hot_by_depth = (
        HotKeys.from_sizes(classes, _CLASS, size) for size in ("members", "depth")
    )
    members = materialize(
        with_row_number_in_group(seats, _CLASS, ["vertex"], hot_by_size)
    )
    members = members.toDF("hub", "rival", "neighbor", "place")
    candidates = balanced_join(
        explode_positions(top_classes, "needed"), members, ["hub", "rival", "place"]
    )
    ranked = with_row_number_in_group(
        candidates.drop("place"), _CLASS, [desc("common"), "neighbor"], hot_by_depth
    )
    return materialize(
        ranked.filter("place <= depth").select(*_CLASS, "place", "neighbor")
    )
