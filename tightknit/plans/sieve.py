"""Bloom filtering to drop rows that cannot match before they are shuffled for a join.

A key set too large to broadcast still fits into a Bloom filter at a few bits per key. Each key sets
its bits within one word (Putze, Sanders and Singler, 2007), and the words form a small table. The
filter never exceeds the broadcast threshold: more keys only raise the false positive rate.
"""

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tightknit.plans.lookups import ROW_OVERHEAD_BYTES, VALUE_BYTES, broadcast_threshold
from tightknit.plans.scratch import materialize

_WORDS_PER_PAGE = 32
_PAGE_BITS = 64 * _WORDS_PER_PAGE
_PAGE_BYTES = ROW_OVERHEAD_BYTES + VALUE_BYTES * (_WORDS_PER_PAGE + 4)
_BITS_PER_KEY = 16
_MAX_BITS_SET = 5


class BloomFilter:
    """A filter over ``count`` materialized ``keys``: no false negatives and few false positives."""

    def __init__(self, keys: DataFrame, count: int):
        max_pages = broadcast_threshold(keys.sparkSession) // _PAGE_BYTES
        self._page_count = max(
            1, min(max_pages, ceil(count * _BITS_PER_KEY / _PAGE_BITS))
        )
        bits_per_key = self._page_count * _PAGE_BITS / max(count, 1)
        self._bits_set = (
            min(_MAX_BITS_SET, round(log(2) * bits_per_key)) if max_pages else 0
        )
        self._types = [field.dataType for field in keys.schema]
        if self._bits_set:
            hashes = keys.select(self._spot(*keys.columns).alias("_spot"))
            page, word, mask = self._place(col("_spot"))
            masks = (
                hashes.repartition(page)
                .select(page, word, mask)
                .toDF("_page", "word", "mask")
            )
            word_exprs = (
                f"bit_or(if(word = {i}, mask, 0L))" for i in range(_WORDS_PER_PAGE)
            )
            pages = masks.groupBy("_page").agg(
                expr(f"array({', '.join(word_exprs)}) AS _words")
            )
            self._pages = materialize(pages)

    def __bool__(self) -> bool:
        """Return whether the broadcast threshold allowed a filter large enough to reject rows."""
        return self._bits_set > 0

    def passed(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows whose ``key_cols`` might match a key in the filter."""
        return self._sifted(df, key_cols, True) if self else df

    def stopped(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rejected rows, whose ``key_cols`` definitely match no key in the filter."""
        return self._sifted(df, key_cols, False) if self else df.limit(0)

    def _sifted(
        self, df: DataFrame, key_cols: tuple[str, ...], keep_matches: bool
    ) -> DataFrame:
        page, word, mask = self._place(col("_spot"))
        hashed = df.withColumn("_spot", self._spot(*key_cols)).withColumn("_page", page)
        # Use an outer join so that the optimizer keeps it ahead of the joins it pre-filters.
        joined = hashed.join(broadcast(self._pages), "_page", "left")
        bits = coalesce(get("_words", word), lit(0))
        return joined.filter((bits.bitwiseAND(mask) == mask) == keep_matches).select(
            df.columns
        )

    def _spot(self, *key_cols: str) -> Column:
        # Cast to the filter's key types, because a key's hash depends on its type.
        return xxhash64(
            *(
                col(name).try_cast(data_type)
                for name, data_type in zip(key_cols, self._types)
            )
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Derive the page index, word index and bit mask from separate parts of a hash."""
        shifts = (
            shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(self._bits_set)
        )
        one = lit(1).cast("bigint")
        bits = (call_function("shiftleft", one, shift.cast("int")) for shift in shifts)
        word = (shiftrightunsigned(key_hash, 30) % _WORDS_PER_PAGE).cast("int")
        page = shiftrightunsigned(key_hash, 35) % self._page_count
        return page, word, reduce(Column.bitwiseOR, bits)
