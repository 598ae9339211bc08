"""Pair generation within *circles*: groups such as a basket's items or an account's friends.

A circle of ``s`` members yields ``s * s`` pairs, so members of giant circles are never paired
directly. Members of the same giant circles form an equivalence class, and only classes are paired.
Pairs within ordinary circles, and between the classes of a giant circle, are generated by a
skew-aware join that splits large groups across tasks.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, sort_array, struct

from tightknit.plans.lookups import KeyProfile
from tightknit.plans.scratch import materialize
from tightknit.plans.skew import HotKeys

# A task emits about this many pairs in the time it takes to receive and sort one shuffled row.
_PAIRS_PER_ROW = 25


class Circles:
    """Distinct ``circle, member`` rows, split by size into giant and ordinary circles.

    Args:
        members: Materialized ``circle, member`` rows.
        sizes: Materialized ``circle, size`` rows.
        giant_size: Maximum size of an ordinary circle; larger circles are giant.
    """

    def __init__(self, members: DataFrame, sizes: DataFrame, giant_size: int):
        self._members = members
        self._profile = KeyProfile(sizes, "size", "circle")
        self._ordinary = sizes.filter(col("size") <= giant_size)
        self._giants = sizes.filter(col("size") > giant_size)
        self.giant_count = self._giants.count()

    def ordinary_pairs(self) -> DataFrame:
        """Return ``circle, a, b`` for each pair of members ``a < b`` of an ordinary circle."""
        members = self._with_giants("anti") if self.giant_count else self._members
        join_sides = (members.toDF("circle", side) for side in ("a", "b"))
        return join_within_groups(*join_sides, self._ordinary).filter(
            col("a") < col("b")
        )

    @cached_property
    def giant_sets(self) -> DataFrame:
        """``vertex, giants, sizes`` per member of a giant circle, with arrays ascending by size."""
        entries = sort_array(collect_list(struct("size", "circle"))).alias("entries")
        by_member = self._with_giants("inner").groupBy("member").agg(entries)
        memberships = by_member.select("member", "entries.circle", "entries.size")
        return materialize(memberships.toDF("vertex", "giants", "sizes"))

    def _with_giants(self, how: str) -> DataFrame:
        return self._profile.join(
            self._members, self._giants, "circle", how, self.giant_count
        )


def join_within_groups(
    left: DataFrame, right: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Join two DataFrames on the key columns of ``sizes``, splitting hot keys across tasks.

    The ``size`` column is an upper bound on a key's row count on either side.
    """
    join_keys = [name for name in sizes.columns if name != "size"]
    hot_keys = HotKeys.from_sizes(
        sizes, join_keys, ceil(F.pow("size", 2) / _PAIRS_PER_ROW)
    )
    # Hint a sort-merge join: the planner cannot see that a hot key's rows are replicated per split.
    return hot_keys.join(left, right.hint("merge") if hot_keys else right, join_keys)


def group_into_classes(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Group a materialized DataFrame into equivalence classes by ``group_cols``.

    Returns two materialized DataFrames: the classes, and the input rows with ``leader`` added. Each
    class has the grouping columns, its smallest ``vertex`` as ``leader``, its row count as
    ``members``, and the ``aggregates``.
    """
    agg_exprs = (
        F.min("vertex").alias("leader"),
        count("*").alias("members"),
        *aggregates,
    )
    classes = materialize(df.groupBy(*group_cols).agg(*agg_exprs))
    hot_keys = HotKeys.from_sizes(classes, group_cols, "members")
    return classes, materialize(
        hot_keys.join(df, classes.select(*group_cols, "leader"), group_cols)
    )
