"""Clustering coefficient formulas.

``lcc`` and ``gcc`` return 32-bit floats, with both operands cast to float before the division.
Means, rankings and buckets use the full-precision fraction instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, shiftright, struct

from tightknit.functions.columns import (
    ColumnOrName,
    to_column,
    int_div,
    safe_divide,
    to_wide_decimal,
)

_DIGIT_BLOCK = 10**18


def count_ordered_pairs(n: ColumnOrName) -> Column:
    """Return ``n * (n - 1)`` as a double, because billions of vertices overflow a bigint."""
    return to_column(n).cast("double") * (to_column(n) - 1)


def count_unordered_pairs(n: ColumnOrName) -> Column:
    """Return ``n * (n - 1) / 2`` as an exact bigint, halving the even factor before multiplying."""
    count = to_column(n).cast("bigint")
    return shiftright(count, 1) * (count - 1).bitwiseOR(1)


def lcc_fraction(tc: ColumnOrName = "tc", degree: ColumnOrName = "degree") -> Column:
    """Return the fraction of neighbour pairs that are adjacent as a double, or 0 if degree < 2."""
    return safe_divide(2 * to_column(tc), count_ordered_pairs(degree))


def lcc(tc: ColumnOrName = "tc", degree: ColumnOrName = "degree") -> Column:
    """Return the local clustering coefficient ``2 * tc / (degree * (degree - 1))`` as a float."""
    return _float_ratio(2 * to_column(tc), count_ordered_pairs(degree))


def gcc(triangles: ColumnOrName = "triangles", n: ColumnOrName = "n") -> Column:
    """The global coefficient ``triangles / (n * (n - 1))`` as a float. It can exceed 1."""
    return _float_ratio(to_column(triangles), count_ordered_pairs(n))


def lcc_bucket(
    num_buckets: int, tc: ColumnOrName = "tc", degree: ColumnOrName = "degree"
) -> Column:
    """Bin the exact coefficient into equal-width buckets over [0, 1]; 1 is in the last bucket."""
    bucket = int_div(to_wide_decimal(tc) * num_buckets, _possible_triangles(degree))
    return least(bucket, lit(num_buckets - 1)).cast("int")


def lcc_sort_key(tc: ColumnOrName = "tc", degree: ColumnOrName = "degree") -> Column:
    """Return the coefficient to 36 decimal places, to order fractions that are equal as doubles."""
    max_triangles = _possible_triangles(degree)
    scaled_count = to_wide_decimal(tc) * _DIGIT_BLOCK
    return struct(
        int_div(scaled_count, max_triangles).alias("high"),
        int_div(scaled_count % max_triangles * _DIGIT_BLOCK, max_triangles).alias(
            "low"
        ),
    )


def _possible_triangles(degree: ColumnOrName) -> Column:
    return greatest(count_unordered_pairs(degree), lit(1))


def _float_ratio(numerator: Column, denominator: Column) -> Column:
    # Cast via double so the optimizer does not drop bigint-to-float as a lossless cast.
    float_operands = (
        value.cast("double").cast("float") for value in (numerator, denominator)
    )
    return safe_divide(*float_operands).cast("float")
