"""Row numbering in sorted order without sorting a large group in one task.

``order_by`` must define a total order, or task retries could number ties differently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from tightknit.functions.columns import ColumnOrName, int_div
from tightknit.plans.scratch import materialize
from tightknit.plans.skew import HotKeys

_SLICE_BITS = 14


def with_increasing_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_col: str
) -> DataFrame:
    """Add unique bigint ids that increase with ``order_by``, with gaps. Materialize before use."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def with_row_number(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``place``, the 1-based row number across all rows."""
    return _row_number_by_ranges(df, [], order_by)


def with_row_number_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``place``, the 1-based row number in each group. Hot groups are split across tasks."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    if not hot_keys:
        return df.withColumn("place", row_number)
    is_hot = hot_keys.pieces(group_cols) > 1
    unskewed_df = df.filter(~is_hot).withColumn("place", row_number)
    return unskewed_df.unionByName(
        _row_number_by_ranges(df.filter(is_hot), group_cols, order_by)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number as ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    before the shuffle as well, so even a hot group shuffles only ``k`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def explode_positions(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row with ``place`` from 1 to ``count_col``, in chunks to support large counts."""
    chunk_size = 1 << _SLICE_BITS
    chunks = df.withColumn(
        "_start", explode(sequence(lit(1), count_col, lit(chunk_size)))
    )
    positions = sequence("_start", least(col("_start") + chunk_size - 1, count_col))
    repartitioned = chunks.repartition(*chunks.columns)
    return repartitioned.withColumn("place", explode(positions)).drop(
        "_start", count_col
    )


def lower_median(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's exact lower ``median``, given integer values and their ``count``.

    A histogram of fixed-width bins locates the bin containing the median, and only that bin is
    sorted, so a group's task processes one row per bin and then one per value of a single bin.
    """
    binned = counts.withColumn("slice", shiftright(value_col, _SLICE_BITS))
    group_window = Window.partitionBy(group_col)
    preceding_count = F.sum("count").over(group_window.orderBy("slice")) - col("count")
    median_rank = int_div(F.sum("count").over(group_window) + 1, 2)
    median_bins = (
        binned.groupBy(group_col, "slice")
        .agg(F.sum("count").alias("count"))
        .withColumn("wanted", median_rank - preceding_count)
        .filter(col("wanted").between(1, col("count")))
        .drop("count")
    )
    return (
        binned.join(median_bins, [group_col, "slice"])
        .withColumn("seen", F.sum("count").over(group_window.orderBy(value_col)))
        .filter(col("seen") >= col("wanted"))
        .groupBy(group_col)
        .agg(F.min(value_col).alias("median"))
    )


def _row_number_by_ranges(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, then offset each partition's ids by the preceding row count."""
    numbered = with_increasing_ids(df, [*group_cols, *order_by], "_serial")
    numbered = materialize(numbered.withColumn("_range", spark_partition_id()))
    run_keys = [*group_cols, "_range"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        numbered.groupBy(*run_keys)
        .agg(F.min("_serial").alias("first"), count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(preceding_window))
        .select(
            *run_keys, (coalesce("before", lit(0)) + 1 - col("first")).alias("_shift")
        )
    )
    # Safe to broadcast: at most one sorted run per shuffle partition plus one per hot group.
    return numbered.join(broadcast(offsets), run_keys).select(
        *df.columns, (col("_serial") + col("_shift")).alias("place")
    )
