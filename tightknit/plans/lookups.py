"""Lookup joins that add one row per key, such as a vertex's degree, to a much larger table.

The lookup table is broadcast only if its size, estimated from its row count, is within
``spark.tightknit.broadcastBytes``. Otherwise the join is shuffled, with its hot keys salted: a
shuffle hash join if each lookup partition is within the same limit, and a sort-merge join if not.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DataType, StructType

from tightknit.functions.columns import ColumnOrName, to_column, total
from tightknit.plans.scratch import materialize
from tightknit.plans.skew import HotKeys, hot_key_rows
from tightknit.session import get_shuffle_partitions

BROADCAST_BYTES = "spark.tightknit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

VALUE_BYTES = 8
ROW_OVERHEAD_BYTES = 32

_MIN_HOT_FRACTION = 0.1


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if the session disables broadcasts."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return 0 if is_disabled else _byte_limit(spark)


def fits_broadcast(df: DataFrame, count: int, extra_bytes: int = 0) -> bool:
    """Return whether broadcasts are enabled and ``count`` rows of ``df`` fit the threshold.

    ``extra_bytes`` is an upper bound on the total size of any array or binary values.
    """
    threshold = broadcast_threshold(df.sparkSession)
    return (
        threshold > 0
        and _estimate_hash_table_bytes(df, count, extra_bytes) <= threshold
    )


def shuffled(df: DataFrame, count: int, extra_bytes: int = 0) -> DataFrame:
    """Hint a shuffle hash or sort-merge join for a right side of ``count`` evenly distributed rows.

    The planner does not account for the rows that a generator adds. Without a hint, it might
    broadcast them because their source files are small.
    """
    spark = df.sparkSession
    max_bytes = get_shuffle_partitions(spark) * _byte_limit(spark)
    fits_hash_join = _estimate_hash_table_bytes(df, count, extra_bytes) <= max_bytes
    return df.hint("shuffle_hash" if fits_hash_join else "merge")


def balanced_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose hot keys are unknown, with the materialized table ``other``.

    If ``other`` is too large to broadcast, ``df`` is first materialized and sampled for hot keys.
    """
    if fits_broadcast(other, other.count()):
        return df.join(broadcast(other), list(on), how)
    materialized = materialize(df)
    return HotKeys.of(materialized, on).join(materialized, other, on, how)


def with_group_totals(
    df: DataFrame, count: int, key: str, *aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` over each row's group to a materialized table of ``count`` rows.

    Unlike a window, this never shuffles a whole group into one task.
    """
    totals = df.groupBy(key).agg(*aggregates)
    if fits_broadcast(totals, count):
        return df.join(broadcast(totals), key)
    profile = KeyProfile.of(df, key, *aggregates)
    return profile.join(df, profile.sizes.drop("size"), key)


class KeyProfile:
    """Join key statistics for a large table: its key count, row count and hot keys.

    Args:
        sizes: A materialized table with one row per key.
        size: The column of ``sizes`` that holds each key's row count in the large table.
        key: The key column.
        scope: Additional key columns, which have the same name in every table.
    """

    def __init__(
        self,
        sizes: DataFrame,
        size: ColumnOrName,
        key: str = "vertex",
        scope: Sequence[str] = (),
    ):
        self.sizes = sizes
        self._size = size
        self._key = key
        self._scope = tuple(scope)
        self.count, self.rows, max_size = sizes.agg(
            F.count("*"), total(size), F.max(size)
        ).first()
        self._has_hot_keys = (max_size or 0) > hot_key_rows(sizes.sparkSession)

    @classmethod
    def of(cls, df: DataFrame, key: str, *aggregates: Column) -> "KeyProfile":
        """Profile ``df`` by ``key``; ``sizes`` stores each key's ``size`` and ``aggregates``."""
        sizes = df.groupBy(key).agg(F.count("*").alias("size"), *aggregates)
        return cls(materialize(sizes), "size", key)

    @cached_property
    def hot(self) -> HotKeys:
        """The keys that have too many rows for one task."""
        if not self._has_hot_keys:
            return HotKeys()
        return HotKeys.from_sizes(self.sizes, [*self._scope, self._key], self._size)

    def busiest(self, lookup_df: DataFrame, extra_bytes: int = 0) -> DataFrame | None:
        """Return ``sizes`` for the most frequent keys whose ``lookup_df`` rows fit in a broadcast.

        In a heavy-tailed table, these few keys hold a large share of the rows. Return ``None`` if
        all of ``lookup_df`` fits, or if the keys cover too few rows to justify a second scan.
        """
        if fits_broadcast(lookup_df, self.count, extra_bytes):
            return None
        total_bytes = _estimate_hash_table_bytes(lookup_df, self.count, extra_bytes)
        key_budget = (
            self.count
            * broadcast_threshold(lookup_df.sparkSession)
            // max(total_bytes, 1)
        )
        min_size, covered_rows = None, 0
        for size, num_keys in self._histogram if key_budget else []:
            if (key_budget := key_budget - num_keys) < 0:
                break
            min_size = size
            covered_rows = covered_rows + size * num_keys
        if covered_rows <= _MIN_HOT_FRACTION * self.rows:
            return None
        return self.sizes.filter(to_column(self._size) >= min_size)

    @cached_property
    def _histogram(self) -> list[tuple[int, int]]:
        """(size, key count) pairs, descending. ``r`` rows have at most ``sqrt(2 * r)`` sizes."""
        return sorted(self.sizes.groupBy(self._size).count().collect(), reverse=True)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str,
        how: str = "inner",
        count: int | None = None,
        extra_bytes: int = 0,
    ) -> DataFrame:
        """Join ``df`` with ``lookup_df``, which has at most one row per key, on the column ``on``.

        ``count`` is the number of rows in ``lookup_df`` and defaults to the number of keys.
        ``extra_bytes`` is an upper bound on the total size of its array or binary values.
        """
        join_keys = [*self._scope, on]
        count = self.count if count is None else count
        if fits_broadcast(lookup_df, count, extra_bytes):
            return df.join(broadcast(lookup_df), join_keys, how)
        return self.hot.join(
            df, shuffled(lookup_df, count, extra_bytes), join_keys, how
        )

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        *key_cols: str,
        how: str = "inner",
        count: int | None = None,
    ) -> DataFrame:
        """For each of ``key_cols``, add the columns of ``lookup_df`` as ``<column>_<key_col>``."""
        value_cols = [
            name for name in lookup_df.columns if name not in (*self._scope, self._key)
        ]
        for key_col in key_cols:
            renames = {self._key: key_col} | {
                name: f"{name}_{key_col}" for name in value_cols
            }
            df = self.join(
                df, lookup_df.withColumnsRenamed(renames), key_col, how, count
            )
        return df


def _estimate_hash_table_bytes(df: DataFrame, count: int, extra_bytes: int) -> int:
    row_bytes = sum(_fixed_bytes(field.dataType) for field in df.schema)
    return count * (ROW_OVERHEAD_BYTES + row_bytes) + extra_bytes


def _fixed_bytes(data_type: DataType) -> int:
    """Return a type's fixed size. A struct adds a pointer and a null bitmap word to its fields."""
    if isinstance(data_type, StructType):
        return 2 * VALUE_BYTES + sum(
            _fixed_bytes(field.dataType) for field in data_type
        )
    return VALUE_BYTES


def _byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))
