"""Deterministic pseudorandom numbers generated by hashing a row's values.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries and reruns
produce the same numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from tightknit.functions.columns import ColumnOrName, to_column

_DOUBLE_BITS = 53


def random_key(seed: int, *values: ColumnOrName) -> Column:
    """Return a bigint sort key that puts distinct ``values`` in pseudorandom order."""
    return xxhash64(lit(seed), *values)


def uniform(seed: int, *values: ColumnOrName) -> Column:
    """Return a double sampled uniformly from [0, 1)."""
    return (
        shiftrightunsigned(random_key(seed, *values), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def random_index(seed: int, size: ColumnOrName, *values: ColumnOrName) -> Column:
    """Return a bigint sampled uniformly from 0 to ``size - 1``."""
    return pmod(random_key(seed, *values), to_column(size))
