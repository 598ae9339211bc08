"""Queries over raw text edge lists."""

from pyspark.sql import DataFrame, SparkSession

from tightknit.functions.lines import format_coefficient_line, report_line
from tightknit.operators.audit import audit_lines
from tightknit.operators.clustering import (
    global_clustering,
    global_clustering_of_lines,
    measure_in_both_modes,
    local_clustering_of_lines,
)
from tightknit.queries.inputs import GCC, as_given_ctes, undirected_ctes, with_reverses
from tightknit.sources.edge_list import parse_edges, drop_comment_lines
from tightknit.sources.tables import read_table


def classified_lines_sql(table: str) -> str:
    """Build SQL that deduplicates ``table`` and adds ``src``, ``dst`` and ``verdict``."""
    return rf"""
SELECT *, try_cast(tokens[1] AS BIGINT) AS src, try_cast(tokens[2] AS BIGINT) AS dst,
    CASE WHEN starts_with(line, '#') THEN 'comment'
         WHEN len(tokens) = 0 THEN 'blank'
         WHEN NOT starts_with(line, tokens[1]) THEN 'indented'
         WHEN len(tokens) = 1 THEN 'one_token'
         WHEN NOT (tokens[1] ~ '^[+-]?[0-9]+$' AND tokens[2] ~ '^[+-]?[0-9]+$') THEN 'not_integer'
         WHEN src IS NULL OR dst IS NULL THEN 'out_of_range'
         ELSE 'edge' END AS verdict
FROM (SELECT DISTINCT *, regexp_extract_all(line, '[^ \t\x0B\f\r]+') AS tokens FROM {table})"""


CONTACT_PAIRS = (
    f"SELECT * FROM ({classified_lines_sql('edge_lines')}) WHERE verdict = 'edge'"
)
CRAWLED_PAIRS = (
    f"SELECT * FROM ({classified_lines_sql('crawl_lines')}) WHERE verdict = 'edge'"
)
REPORT_LINE = f"printf('RESULT: Global correlation coefficient:%.5f', {GCC})"

EDGE_LINES_SQL = (
    "SELECT file_name, line_no, line FROM edge_lines WHERE line NOT LIKE '#%'"
)


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-comment lines of the contact files."""
    return drop_comment_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_PARSE_SQL = f"SELECT file_name, line_no, src, dst FROM ({CONTACT_PAIRS})"


def edge_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each contact line into a typed edge, keeping its file name and line number.

    Comments are skipped; duplicates and self-loops are kept. A malformed line fails the job.
    """
    return parse_edges(read_table(spark, data_dir, "edge_lines"))


EDGE_LINE_AUDIT_SQL = f"""
SELECT file_name, verdict, count(*) AS line_count, min(line_no) AS first_line_no
FROM ({classified_lines_sql("crawl_lines")}) GROUP BY file_name, verdict"""


def edge_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, comments and each type of malformed line per crawler file.

    Run this before a long job. ``first_line_no`` is the first occurrence of each ``verdict``.
    """
    return audit_lines(read_table(spark, data_dir, "crawl_lines"))


TEXT_LOCAL_CLUSTERING_SQL = f"""
WITH {undirected_ctes(CONTACT_PAIRS)} SELECT vertex, lcc::FLOAT AS lcc FROM vertices"""


def text_local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's local clustering coefficient in the undirected contact graph.

    All files are combined into one graph. A malformed line fails the job.
    """
    lines = read_table(spark, data_dir, "edge_lines")
    return local_clustering_of_lines(lines, add_reverse=True).select("vertex", "lcc")


TEXT_GLOBAL_CLUSTERING_SQL = f"""
(WITH {as_given_ctes(CONTACT_PAIRS)}
 SELECT false AS add_reverse, triangles, n, {GCC} AS gcc FROM totals)
UNION ALL
(WITH {as_given_ctes(with_reverses(CONTACT_PAIRS))}
 SELECT true, triangles, n, {GCC} FROM totals)"""


def text_global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contact graph's triangle count and global clustering coefficient.

    Returns one row for the edges as given and one with reverse edges added. The metrics match if
    the files list every contact in both directions.
    """
    pairs = parse_edges(read_table(spark, data_dir, "edge_lines"))
    return measure_in_both_modes(pairs, global_clustering).drop("gcc_choose2")


GCC_CHOOSE2_SQL = f"""
WITH {as_given_ctes(CONTACT_PAIRS)} SELECT triangles, n, 2 * {GCC} AS gcc_choose2 FROM totals"""


def gcc_choose2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangles per unordered vertex pair, using the contact edges as given.

    This is twice the value in the report line, which divides by the number of ordered pairs.
    """
    return global_clustering_of_lines(read_table(spark, data_dir, "edge_lines")).drop(
        "gcc"
    )


def lcc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``(vertex,lcc)`` report lines for the contact files without writing them."""
    vertices = local_clustering_of_lines(read_table(spark, data_dir, "edge_lines"))
    return vertices.select("vertex", format_coefficient_line().alias("line"))


GLOBAL_REPORT_LINE_SQL = f"""
WITH {as_given_ctes(CONTACT_PAIRS)} SELECT {REPORT_LINE} AS report_line FROM totals"""


def global_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final line of the clustering report without computing per-vertex counts."""
    totals = global_clustering_of_lines(read_table(spark, data_dir, "edge_lines"))
    return totals.select(report_line().alias("report_line"))
