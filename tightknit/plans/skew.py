"""Salted joins for skewed data, where a few hot keys hold most of the rows.

A hub can be an endpoint of a third of all edges. Its rows are split into salt buckets in proportion
to their count, and the matching rows of the other side are replicated to each bucket. All other
keys join as usual, and the result always equals that of a plain join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tightknit.functions.columns import ColumnOrName, to_column, isin_integers
from tightknit.session import get_shuffle_partitions

HOT_KEY_ROWS = "spark.tightknit.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# The number of most frequent keys to collect per shuffle partition. Any remaining key holds fewer
# rows than an average partition divided by this number.
_HOT_KEYS_PER_PARTITION = 4
_MIN_HOT_KEYS = 4096
# The allowed salt bucket counts for a hot key.
_SALT_BUCKET_TIERS = (16, 64, 256, 1024, 4096)
# The expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200
_EXACT_TYPES = (IntegralType, StringType)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is salted."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, as key hashes grouped by salt bucket count."""

    hashes_by_pieces: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of ``df``. Sampling affects the plan but not the result."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows(df.sparkSession))
        sample_counts = (
            df.select(*key_cols).sample(fraction, seed=0).groupBy(*key_cols).count()
        )
        return cls.from_sizes(sample_counts, key_cols, ceil(col("count") / fraction))

    @classmethod
    def from_sizes(
        cls, sizes: DataFrame, key_cols: Sequence[str], size: ColumnOrName
    ) -> "HotKeys":
        """Detect hot keys in a table that has one row per key, such as a degree table."""
        threshold = hot_key_rows(sizes.sparkSession)
        num_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(sizes.sparkSession)
        top_keys = (
            sizes.select(
                xxhash64(*key_cols).alias("hash"), to_column(size).alias("size")
            )
            .filter(col("size") > threshold)
            .orderBy(desc("size"))
            .take(max(num_keys, _MIN_HOT_KEYS))
        )
        if top_keys:
            threshold = max(threshold, top_keys[0].size // _SALT_BUCKET_TIERS[-1] + 1)
        hashes_by_bucket_count = defaultdict(list)
        for key in top_keys:
            if key.size > threshold:
                num_buckets = next(
                    tier for tier in _SALT_BUCKET_TIERS if tier * threshold >= key.size
                )
                hashes_by_bucket_count[num_buckets].append(key.hash)
        return cls(dict(hashes_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self, key_cols: Sequence[str]) -> Column:
        """Return the salt bucket count for the key in ``key_cols``: 1 unless it is hot."""
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in key_cols)})"
        num_buckets = lit(1)
        for count, hashes in self.hashes_by_pieces.items():
            num_buckets = when(isin_integers(key_hash, hashes), count).otherwise(
                num_buckets
            )
        return num_buckets

    def join(
        self, df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` with ``other`` (inner, left, semi or anti), salting hot keys in ``df``."""
        if not self:
            return df.join(other, list(on), how)
        return _salted_join(df, other, on, how, self.pieces(on))

    def join_pairs(
        self, df: DataFrame, other: DataFrame, on: tuple[str, str], how: str = "inner"
    ) -> DataFrame:
        """Join on two vertices, where a pair has at most one row per common neighbour.

        Such a pair can only be hot if both of its vertices are.
        """
        if not self:
            return df.join(other, list(on), how)
        return _salted_join(
            df, other, on, how, least(*(self.pieces([key]) for key in on))
        )


def _salted_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str, num_buckets: Column
) -> DataFrame:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied rows of the right side")
    # A retried task must send each row to the same partition, so derive the salt from integer and
    # string columns, and not from floats, whose low bits can depend on summation order.
    exact_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    salt = when(num_buckets > 1, pmod(F.hash(*on, *exact_cols), num_buckets)).otherwise(
        0
    )
    # A key's hash depends on its type, so cast the keys for both sides to agree on bucket counts.
    aligned = other.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in on}
    )
    replicated = aligned.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return (
        df.withColumn("_salt", salt).join(replicated, [*on, "_salt"], how).drop("_salt")
    )
