"""Column expressions for parsing and formatting text edge lists.

A line that starts with ``#`` is a comment. Any other line must start, unindented, with two signed
64-bit integers separated by whitespace. Additional whitespace-separated fields are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_extract,
    when,
)

from tightknit.functions.columns import ColumnOrName, to_column

COMMENT = "comment"
EDGE = "edge"

# Token delimiters: space, tab, vertical tab, form feed and carriage return.
_SPACE = r"[ \t\x0B\f\r]"
_NOT_SPACE = r"[^ \t\x0B\f\r]"
_INTEGER = r"([+-]?[0-9]++)"

_TWO_INTEGERS = rf"^{_INTEGER}{_SPACE}++{_INTEGER}(?!{_NOT_SPACE})"
_NO_TOKEN = rf"^{_SPACE}*+\z"
_INDENTED = rf"^{_SPACE}"
_ONE_TOKEN = rf"^{_NOT_SPACE}++{_SPACE}*+\z"


def is_comment(line: Column) -> Column:
    """Check whether the line is a comment; an indented ``#`` does not start one."""
    return line.startswith("#")


def line_ids(line: Column) -> dict[str, Column]:
    """Parse ``src`` and ``dst``. At least one is null unless the line is a valid edge."""
    # A failed cast incurs exception overhead, so convert non-matching lines to null before casting.
    return {
        endpoint: nullif(regexp_extract(line, _TWO_INTEGERS, group), lit("")).try_cast(
            "bigint"
        )
        for group, endpoint in enumerate(("src", "dst"), start=1)
    }


def classify_line(line: Column, src: Column, dst: Column) -> Column:
    """Return ``edge``, ``comment`` or the first validation error for a line and its parsed ids."""
    return (
        when(src.isNotNull() & dst.isNotNull(), EDGE)
        .when(is_comment(line), COMMENT)
        .when(line.isNull() | line.rlike(_NO_TOKEN), "blank")
        .when(line.rlike(_INDENTED), "indented")
        .when(line.rlike(_ONE_TOKEN), "one_token")
        .when(line.rlike(_TWO_INTEGERS), "out_of_range")
        .otherwise("not_integer")
    )


def format_edge_line(src: ColumnOrName = "src", dst: ColumnOrName = "dst") -> Column:
    """Format an edge as a tab-separated edge-list line."""
    return concat_ws("\t", src, dst)


def format_coefficient_line(
    vertex: ColumnOrName = "vertex", lcc: ColumnOrName = "lcc"
) -> Column:
    """Format a vertex's ``(vertex,lcc)`` line for the clustering report."""
    return concat(lit("("), to_column(vertex), lit(","), to_column(lcc), lit(")"))


def report_line(gcc: ColumnOrName = "gcc") -> Column:
    """Format the final line of the clustering report. Downstream scripts match this wording."""
    return format_string("RESULT: Global correlation coefficient:%.5f", gcc)
