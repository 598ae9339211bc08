"""Checkpointed intermediate tables that choose a join strategy based on their measured size."""

from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tightknit.functions.columns import total
from tightknit.plans.lookups import (
    ROW_OVERHEAD_BYTES,
    VALUE_BYTES,
    fits_broadcast,
    shuffled,
)
from tightknit.plans.scratch import Checkpoint
from tightknit.plans.skew import HotKeys
from tightknit.session import temporary_settings

_NARROW_ROWS_PER_TASK = 250_000
# Spark's default Arrow batches are far larger than necessary when rows hold full documents.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class StagedTable(Checkpoint):
    """A DataFrame materialized in the shared checkpoint directory, so it survives executor loss.

    Args:
        df: The DataFrame to materialize.
        size: The column holding each key's row count on the other side of a join, if this table
            was built by counting those rows.
    """

    def __init__(self, df: DataFrame, size: str | None = None):
        with temporary_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
            super().__init__(df)
        self._size = size

    @property
    def count(self) -> int:
        """The number of rows."""
        return self._measures[0]

    @property
    def compact(self) -> DataFrame:
        """The rows coalesced to a partition count based on row count, for cheap repeated scans."""
        return self.rows.coalesce(max(1, ceil(self.count / _NARROW_ROWS_PER_TASK)))

    @property
    def shuffled(self) -> DataFrame:
        """The rows as the right side of a shuffle join, with neither side broadcast."""
        return shuffled(self.rows, *self._measures)

    def attach(self, df: DataFrame, on: str, how: str = "left") -> DataFrame:
        """Join this table to ``df``, assuming that its join key is not skewed."""
        return df.join(
            broadcast(self.rows) if self._is_small else self.shuffled, on, how
        )

    def lookup(
        self, df: DataFrame, on: str, how: str = "inner", **column_renames: str
    ) -> DataFrame:
        """Apply ``column_renames`` to this table and join it to ``df``, whose keys may be skewed.

        The table is broadcast if its measured size allows. Otherwise the hot keys are salted, which
        requires an extra scan of ``df`` unless the table has a ``size`` column.
        """
        lookup_df = self.rows.withColumnsRenamed(column_renames)
        if self._is_small:
            return df.join(broadcast(lookup_df), on, how)
        hot_keys = (
            HotKeys.from_sizes(lookup_df, [on], self._size)
            if self._size
            else HotKeys.of(df, [on])
        )
        return hot_keys.join(
            df, self.shuffled.withColumnsRenamed(column_renames), [on], how
        )

    @property
    def _is_small(self) -> bool:
        return fits_broadcast(self.rows, *self._measures)

    @cached_property
    def _measures(self) -> tuple[int, int]:
        """The row count and the total size in bytes of string, binary and array values."""
        sizes = (
            _variable_bytes(col(field.name), field.dataType)
            for field in self.rows.schema
        )
        return tuple(self.rows.agg(F.count("*"), total(sum(sizes))).first())


def _variable_bytes(value: Column, data_type: DataType) -> Column:
    zero = lit(0).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(value)
        case ArrayType(elementType=NumericType()):
            size = array_size(value).cast("bigint") * VALUE_BYTES
        case ArrayType(elementType=element_type):
            sizes = transform(value, lambda item: _variable_bytes(item, element_type))
            size = aggregate(sizes, zero, lambda acc, x: acc + x + ROW_OVERHEAD_BYTES)
        case StructType():
            size = sum(
                _variable_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _:
            return zero
    return coalesce(size, zero)
