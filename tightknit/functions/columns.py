"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    try_divide,
)

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(col), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0 or either operand is null."""
    quotient = try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
    return coalesce(quotient, lit(0.0))


def int_div(numerator: ColumnOrName, denominator: ColumnOrName | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    divisor = (
        lit(denominator) if isinstance(denominator, int) else to_column(denominator)
    )
    return call_function("div", to_column(numerator), divisor)


def floor_power_of_two(count: ColumnOrName) -> Column:
    """Round ``count`` down to the nearest power of two, returning 0 for 0."""
    power = F.pow(2, length(F.bin(count)) - 1).cast("bigint")
    return least(power, to_column(count))


def to_wide_decimal(col: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` for products that would overflow 64 bits."""
    return to_column(col).cast("decimal(38,0)")


def isin_integers(expression: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for an SQL expression, using one JVM call for all the values."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def edge_key(src: ColumnOrName, dst: ColumnOrName) -> list[Column]:
    """Return the canonical key of an undirected edge: its endpoints as columns ``a <= b``."""
    return [least(src, dst).alias("a"), greatest(src, dst).alias("b")]


def explode_rows(*rows: dict[str, ColumnOrName]) -> Column:
    """Explode each input row into ``rows`` in one scan, avoiding the repeated scans of a union."""
    structs = [
        struct(*(to_column(v).alias(name) for name, v in row.items())) for row in rows
    ]
    return inline(array(*structs))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it."""
    return explode(array(expression))
