"""Clustering reports on text edge lists: one fails on malformed lines, the other quarantines them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tightknit.functions.lines import format_coefficient_line, report_line
from tightknit.operators.clustering import (
    clustering_table,
    clustering_totals,
    global_clustering,
    local_clustering,
)
from tightknit.operators.graph import Graph, build_graph
from tightknit.operators.triangles import vertex_triangle_counts
from tightknit.plans.scratch import materialize
from tightknit.plans.totals import with_totals
from tightknit.sources.edge_list import (
    filter_malformed_lines,
    parse_edges,
    read_lines,
    filter_valid_lines,
    validate_lines,
)
from tightknit.sources.files import require_path_absent, write_table, write_text_file

REPORT_FILE = "globalCorrelationCoefficient.txt"


def write_clustering_report(
    spark: SparkSession,
    input_paths: str,
    output_dir: str,
    add_reverse: bool = False,
    line_ending: str | None = None,
) -> DataFrame:
    """Write each vertex's ``(vertex,lcc)`` line and the global report line, and print the latter.

    ``input_paths`` is a file, directory, glob or comma-separated list. ``output_dir`` must not
    exist, and is not created if a line is malformed.
    Returns ``vertex, lcc, triangles, n, gcc, report_line``.
    """
    require_path_absent(spark, output_dir)
    graph = build_graph(
        parse_edges(read_lines(spark, input_paths, line_ending)), add_reverse
    )
    triangle_counts = materialize(vertex_triangle_counts(graph))
    vertices = clustering_table(graph, triangle_counts).select("vertex", "lcc")
    totals = global_clustering(graph, triangle_counts).select(
        "triangles", "n", "gcc", report_line().alias("report_line")
    )
    totals_row = totals.first()

    vertices.select(format_coefficient_line()).write.text(output_dir)
    write_text_file(spark, f"{output_dir}/{REPORT_FILE}", totals_row.report_line)
    print(totals_row.report_line)
    literal_columns = {
        name: lit(totals_row[name]).cast(dtype) for name, dtype in totals.dtypes
    }
    return vertices.withColumns(literal_columns)


def write_quarantine_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw ``file_name, line_no, line`` rows and report on their undirected graph.

    Writes the tables ``quarantine``, ``vertices`` and ``global`` to the new directory ``output_dir``.
    Returns ``vertex, degree, tc, lcc, gcc, quarantined``.
    """
    require_path_absent(lines.sparkSession, output_dir)
    validated = validate_lines(lines)
    malformed = filter_malformed_lines(validated).select(
        "file_name", "line_no", "verdict", "line"
    )
    quarantine = write_table(malformed.distinct(), f"{output_dir}/quarantine")
    graph = Graph.from_pairs(filter_valid_lines(validated))
    vertices = write_table(local_clustering(graph), f"{output_dir}/vertices")
    reject_count = quarantine.agg(count("*").alias("quarantined"))
    totals = write_table(
        with_totals(clustering_totals(vertices), reject_count), f"{output_dir}/global"
    )
    return with_totals(vertices, totals.select("gcc", "quarantined"))
