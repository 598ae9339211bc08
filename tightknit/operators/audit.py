"""Data quality checks to run on raw input before starting an expensive job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, try_divide

from tightknit.functions.columns import explode_rows
from tightknit.operators.edges import complete_pairs, edges_with_directions
from tightknit.plans.totals import with_totals
from tightknit.sources.edge_list import validate_lines


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, verdict, line_count, first_line_no``, counting redelivered lines once."""
    validated = (
        validate_lines(lines).select("file_name", "line_no", "verdict").distinct()
    )
    return validated.groupBy("file_name", "verdict").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def audit_pairs(pairs: DataFrame) -> DataFrame:
    """Return a one-row breakdown of all input rows, and whether reverse edges must be added."""
    is_self_loop = col("a") == col("b")
    is_mutual = col("a_to_b") & col("b_to_a")
    edge_counts = edges_with_directions(pairs, self_loops=True).agg(
        count_if(is_self_loop).alias("self_loops"),
        (2 * count_if(is_mutual & ~is_self_loop)).alias("mutual_pairs"),
        count_if(~is_mutual).alias("one_way_pairs"),
    )
    row_counts = pairs.agg(
        count("*").alias("total_rows"),
        count_if(col("src").isNull() | col("dst").isNull()).alias("null_rows"),
    )
    endpoints = explode_rows(
        {"vertex": "src", "is_target": lit(False)},
        {"vertex": "dst", "is_target": lit(True)},
    )
    vertex_counts = (
        complete_pairs(pairs)
        .select(endpoints)
        .groupBy("vertex")
        .agg(bool_or("is_target").alias("is_target"))
        .agg(count_if(~col("is_target")).alias("source_only_vertices"))
    )
    link_count = col("mutual_pairs") + col("one_way_pairs")
    duplicate_count = (
        col("total_rows") - col("null_rows") - col("self_loops") - link_count
    )
    return with_totals(with_totals(edge_counts, row_counts), vertex_counts).select(
        "total_rows",
        "null_rows",
        duplicate_count.alias("repeat_rows"),
        "self_loops",
        "mutual_pairs",
        "one_way_pairs",
        try_divide("mutual_pairs", link_count).alias("reciprocity"),
        "source_only_vertices",
        (col("one_way_pairs") > 0).alias("needs_reverse"),
    )
