"""Clustering of MinHash LSH candidates by exact Jaccard similarity.

Similar items that share a bucket always end up in the same cluster, with few pairs compared:

1. Each item is compared with its nearest candidates, which connects most of each cluster.
2. The remaining pairs are compared only if their items are still in different clusters.
3. Pairs in large buckets are not enumerated. Instead, prefix filtering (Bayardo, Ma and Srikant,
   2007; Xiao et al., 2008) finds exactly the pairs that could still merge two clusters. A bitmap
   filter then prunes most of the dissimilar ones (Sandes, Teodoro and Melo, 2020).

This module uses only built-in Spark functions.
"""

from collections.abc import Callable
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bit_count,
    bit_xor,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tightknit.functions.columns import edge_key, evaluate_once, int_div
from tightknit.functions.draws import random_index
from tightknit.llm.staging import StagedTable
from tightknit.llm.union_find import UnionFind
from tightknit.plans.skew import HotKeys
from tightknit.session import temporary_settings

# Larger buckets are salted into sub-buckets of about this many rows, each sorted separately.
PIECE_ROWS = 256
# Number of 64-bit words in a set's bitmap. Each shingle toggles one bit.
_BITMAP_WORDS = 16
# Bucket collisions are detected in sorted arrays of about this length, a few arrays per task.
_LIST_ENTRIES = 250_000
_LISTS_PER_TASK = 4
# Collected arrays cannot spill, so limit each task's input to this size or one row group.
_LIST_TASK_BYTES = "16m"


def find_colliding_buckets(entries: DataFrame) -> DataFrame:
    """Materialize and return the ``id, bucket`` entries whose bucket has more than one member.

    Adds the salt column ``piece`` and the bucket's ``size`` and ``first`` (minimum) id. Extra
    columns are preserved. ``entries`` is read twice.
    """
    stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    return _salt_buckets(
        entries, StagedTable(stats.filter(col("size") > 1), size="size")
    ).rows


def find_sparse_colliding_buckets(entries: DataFrame, count: int) -> StagedTable:
    """Find bucket collisions among ``count`` entries that are mostly in singleton buckets.

    Like ``find_colliding_buckets``, but without ``first``. Bucket keys must be hashes. They are
    shuffled as arrays, which is much cheaper than one row each. Hot buckets would produce oversized
    arrays, so they are counted as rows instead. ``entries`` is read up to four times.
    """
    is_hot = HotKeys.of(entries, ["bucket"]).pieces(["bucket"]) > 1
    num_lists = max(1, ceil(count / _LIST_ENTRIES))
    bucket = col("bucket")
    prev_bucket, next_bucket = (
        get("buckets", col("at") + offset) for offset in (-1, 1)
    )
    collisions = (
        entries.filter(~is_hot)
        .groupBy(pmod(bucket, lit(num_lists)).alias("list"))
        .agg(sort_array(collect_list(bucket)).alias("buckets"))
        .select("*", posexplode("buckets").alias("at", "bucket"))
        .filter((bucket == prev_bucket) | (bucket == next_bucket))
    )
    size = F.count("*").alias("size")
    hot_counts = (
        entries.filter(is_hot).groupBy("bucket").agg(size).filter(col("size") > 1)
    )
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(num_lists + 1),
        "spark.sql.shuffle.partitions": str(ceil(num_lists / _LISTS_PER_TASK)),
        "spark.sql.files.maxPartitionBytes": _LIST_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _LIST_TASK_BYTES,
    }
    bucket_counts = (
        collisions.groupBy("list", "bucket").agg(size).drop("list").union(hot_counts)
    )
    with temporary_settings(entries.sparkSession, settings):
        bucket_sizes = StagedTable(bucket_counts, size="size")
    members = _salt_buckets(entries, bucket_sizes)
    bucket_sizes.release()
    return members


def with_first_id(members: DataFrame) -> DataFrame:
    """Add each bucket's minimum id as ``first``. ``members`` must contain complete buckets."""
    stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    return StagedTable(stats, size="size").lookup(members.drop("size"), "bucket")


def _salt_buckets(entries: DataFrame, bucket_sizes: StagedTable) -> StagedTable:
    salt = random_index(0, F.ceil(col("size") / PIECE_ROWS), "bucket", "id")
    return StagedTable(bucket_sizes.lookup(entries, "bucket").withColumn("piece", salt))


def cluster_by_similarity(
    candidates: DataFrame,
    large_buckets: DataFrame,
    fetch_contents: Callable[[StagedTable], DataFrame],
    shingle_fn: Callable[[Column], Column],
    threshold: float,
) -> UnionFind:
    """Cluster candidates whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Args:
        candidates: Id pairs ``a, b``, duplicates allowed. ``nearest`` flags those to verify first.
        large_buckets: Rows from ``find_colliding_buckets`` for buckets whose pairs were not fully
            enumerated. Each member must still appear in at least one candidate pair.
        fetch_contents: Returns ``id, content`` for a table of distinct ids.
        shingle_fn: Maps content to a non-empty array of its distinct shingles.
        threshold: Parsed as a decimal fraction and compared using integer arithmetic, so pairs
            exactly at the threshold match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(str(threshold))
    is_nearest = bool_or("nearest").alias("nearest")
    pairs = StagedTable(candidates.groupBy(*edge_key("a", "b")).agg(is_nearest))
    item_ids = pairs.rows.select(explode(array("a", "b")).alias("id"))
    items = StagedTable(fetch_contents(StagedTable(item_ids.distinct())))
    prefix_index = _PrefixFilterIndex(
        _compute_pivot_deltas(large_buckets, items, shingle_fn), min_jaccard
    )

    initial_pairs = StagedTable(
        pairs.rows.filter("nearest")
        .select("a", "b")
        .union(prefix_index.spokes())
        .distinct()
    )
    clusters = UnionFind().union(
        _verify_candidates(initial_pairs, items, shingle_fn, min_jaccard)
    )

    deferred_pairs = pairs.rows.filter(~col("nearest"))
    deferred_pairs = clusters.find(
        clusters.find(deferred_pairs, "a", "root_a"), "b", "root_b"
    )
    cross_cluster_pairs = deferred_pairs.filter(col("root_a") != col("root_b")).select(
        "a", "b"
    )
    remaining_pairs = StagedTable(
        cross_cluster_pairs.union(prefix_index.pairs_across(clusters)).distinct()
    )
    if remaining_pairs.count:
        clusters.union(
            _verify_candidates(remaining_pairs, items, shingle_fn, min_jaccard)
        )
    for resource in (pairs, items, prefix_index, initial_pairs, remaining_pairs):
        resource.release()
    return clusters


def _verify_candidates(
    candidates: StagedTable,
    items: StagedTable,
    shingle_fn: Callable[[Column], Column],
    min_jaccard: Fraction,
) -> DataFrame:
    hot_keys = HotKeys.of(
        candidates.compact.select(explode(array("a", "b")).alias("id")), ["id"]
    )
    pairs = candidates.rows
    for side in ("a", "b"):
        pairs = hot_keys.join(
            pairs, items.shuffled.toDF(side, f"content_{side}"), [side]
        )
    set_a = shingle_fn(col("content_a"))
    set_b = shingle_fn(col("content_b"))
    sets = pairs.select(
        "a", "b", inline(array(struct(set_a.alias("x"), set_b.alias("y"))))
    )
    overlap = F.size(array_intersect("x", "y")).cast("bigint")
    total_size = F.size("x").cast("bigint") + F.size("y")
    is_similar = (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= total_size * min_jaccard.numerator
    )
    return sets.filter(is_similar).select("a", "b")


def _compute_pivot_deltas(
    large_buckets: DataFrame, items: StagedTable, shingle_fn: Callable[[Column], Column]
) -> StagedTable:
    """Return ``id, crowd, size, extras, bits`` for each shingle set in a large bucket.

    Large buckets that share a member form a connected component (``crowd``), whose pivot is the
    member with the largest total bucket size. ``extras`` holds the set's shingles that are not in
    the pivot, and ``bits`` holds the bitmap positions toggled by all of the set's shingles.
    """
    components = UnionFind().union(large_buckets.select("id", "first").toDF("a", "b"))
    size_totals = large_buckets.groupBy("id").agg(F.sum("size").alias("company"))
    members = StagedTable(components.find(size_totals, "id", "crowd")).attach(
        items.rows, "id", "inner"
    )
    pivot_content = max_by("content", struct("company", "id")).alias("content")
    pivots = members.groupBy("crowd").agg(F.count("*").alias("members"), pivot_content)
    pivots = pivots.select(
        "crowd", "members", shingle_fn(col("content")).alias("pivot")
    )
    sets = StagedTable(pivots, size="members").lookup(members, "crowd")
    sets = sets.withColumn("own", evaluate_once(shingle_fn(col("content"))))
    size = F.size("own").cast("bigint")
    delta = array_except("own", "pivot")
    bits = transform(
        "own", lambda shingle: pmod(F.hash(shingle), lit(64 * _BITMAP_WORDS))
    )
    sets = sets.withColumns({"size": size, "extras": delta, "bits": bits})
    return StagedTable(sets.select("id", "crowd", "size", "extras", "bits"))


def _bitmaps(deltas: DataFrame) -> DataFrame:
    """Return ``id, bitmap`` for each set.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    words = (
        expr(f"bit_xor(if(bit >> 6 = {word}, 1L << bit, 0L)) AS word_{word}")
        for word in range(_BITMAP_WORDS)
    )
    bit_positions = deltas.select("id", explode("bits").alias("bit"))
    return bit_positions.groupBy("id").agg(struct(*words).alias("bitmap"))


class _PrefixFilterIndex:
    """Prefix filter index over the shingle sets in large buckets.

    A set's tokens are its delta shingles (those not in the pivot) in ascending order of frequency,
    followed by a single token for its overlap with the pivot.

    The overlap of two sets is bounded by the number of shingles from their first shared token
    onward. This gives the maximum size of a matching set (``reach``). A variant of a heavily
    duplicated text with too many unique edits therefore fails the size filter and is never paired
    with the other variants.

    Delta shingles that occur in exactly the same sets, such as those from a single edit, are
    collapsed into one token.
    """

    def __init__(self, deltas: StagedTable, min_jaccard: Fraction):
        self._least = min_jaccard
        max_overlap, size = col("room"), col("size")
        sets = deltas.rows.withColumn("room", size - F.size("extras"))
        pivot_tokens = sets.select(
            "id", "size", "room", xxhash64("crowd").alias("token")
        )
        delta_tokens = sets.withColumn("shingle", explode("extras"))
        delta_tokens = delta_tokens.select(
            "id", "size", "room", xxhash64("crowd", "shingle").alias("token")
        )
        postings_hash = xxhash64(F.count("*"), bit_xor(xxhash64("id"))).alias("holders")
        token_counts = delta_tokens.groupBy("token").agg(
            F.count("*").alias("count"), postings_hash
        )
        shared_tokens = StagedTable(token_counts.filter(col("count") > 1), size="count")
        frequency_window = Window.partitionBy("id").orderBy(desc("count"), "token")
        max_match_size = (
            int_div(
                max_overlap * (min_jaccard.numerator + min_jaccard.denominator),
                min_jaccard.numerator,
            )
            - size
        )
        self._prefixes = StagedTable(
            shared_tokens.lookup(delta_tokens, "token")
            .groupBy("id", "size", "room", "count", col("holders").alias("token"))
            .agg(F.count("*").alias("shingles"))
            .withColumn("room", max_overlap + F.sum("shingles").over(frequency_window))
            .select(pivot_tokens.columns)
            .union(pivot_tokens)
            .filter(
                max_overlap * min_jaccard.denominator >= size * min_jaccard.numerator
            )
            .select("token", "id", "size", max_match_size.alias("reach"))
        )
        self._bitmaps = StagedTable(_bitmaps(deltas.rows))
        shared_tokens.release()
        deltas.release()

        member = struct((col("reach") - size).alias("slack"), "id", "size", "reach")
        token_groups = self._prefixes.compact.groupBy("token").agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max(member).alias("hub"),
        )
        self._groups = StagedTable(
            token_groups.filter(col("members") > 1), size="members"
        )

    def spokes(self) -> DataFrame:
        """Pair each set with each prefix token's hub, the set with the largest ``reach - size``."""
        hub = col("hub")
        return (
            self._members()
            .filter(_passes_size_filter(hub))
            .select(*edge_key("id", hub["id"]))
        )

    def pairs_across(self, clusters: UnionFind) -> DataFrame:
        """Return all remaining candidate pairs whose sets are in different clusters.

        At least one side of each pair is outside the hub's cluster, which avoids a self-join of
        that cluster.
        """
        members = self._bitmaps.attach(
            clusters.find(self._members(), "id", "root"), "id", "inner"
        )
        outside_hub_cluster = (
            clusters.find(
                members.withColumn("hub_id", col("hub.id")), "hub_id", "hub_root"
            )
            .filter(col("root") != col("hub_root"))
            .select(
                "token", struct("id", "size", "reach", "root", "bitmap").alias("other")
            )
        )
        hot_keys = HotKeys.from_sizes(self._groups.rows, ["token"], "members")
        other = col("other")
        return (
            hot_keys.join(members, outside_hub_cluster.hint("merge"), ["token"])
            .filter(_passes_size_filter(other) & (col("root") != other["root"]))
            .filter(_passes_bitmap_filter(other, self._least))
            .select(*edge_key("id", other["id"]))
        )

    def release(self) -> None:
        """Release the staged prefixes, token groups and bitmaps."""
        self._bitmaps.release()
        self._prefixes.release()
        self._groups.release()

    def _members(self) -> DataFrame:
        members = self._groups.lookup(self._prefixes.rows, "token")
        return members.filter("id != hub.id AND reach >= smallest")


def _passes_size_filter(other: Column) -> Column:
    return (other["size"] <= col("reach")) & (col("size") <= other["reach"])


def _passes_bitmap_filter(other: Column, min_jaccard: Fraction) -> Column:
    words = (f"word_{word}" for word in range(_BITMAP_WORDS))
    xor_words = (
        col("bitmap")[word].bitwiseXOR(other["bitmap"][word]) for word in words
    )
    hamming_distance = sum(map(bit_count, xor_words)).cast("bigint")
    scaled_limit = (col("size") + other["size"]) * (
        min_jaccard.denominator - min_jaccard.numerator
    )
    return (
        hamming_distance * (min_jaccard.denominator + min_jaccard.numerator)
        <= scaled_limit
    )
