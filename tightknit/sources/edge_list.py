"""Read, parse, validate and write text edge lists."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tightknit.functions.columns import explode_rows
from tightknit.functions.lines import (
    COMMENT,
    EDGE,
    format_edge_line,
    is_comment,
    line_ids,
    classify_line,
)
from tightknit.plans.scratch import materialize

_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{]*\})")


def read_lines(
    spark: SparkSession, paths: str, line_ending: str | None = None
) -> DataFrame:
    """Read plain or compressed text files into one ``line`` per row.

    ``paths`` is a file, directory, glob or comma-separated list of these. Lines are split on LF,
    CRLF or CR, unless ``line_ending`` specifies a single separator.
    """
    return _scan_text(spark, paths, line_ending).toDF("line")


def read_numbered_lines(spark: SparkSession, paths: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line, landed_at``.

    ``landed_at`` is the file modification time. Large files are still read in multiple splits:
    lines are numbered within each split, then offset by the line count of the preceding splits.
    """
    lines = materialize(
        _scan_text(spark, paths).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("_metadata.file_modification_time").alias("landed_at"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = materialize(
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last"))
        .select("file_name", "split", (cumulative_lines - col("last")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(split_offsets, ["file_name", "split"]).select(
        "file_name", line_no, "line", "landed_at"
    )


def drop_comment_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Drop rows where ``text_col`` is a comment."""
    return lines.filter(~is_comment(col(text_col)))


def parse_edges(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Replace ``text_col`` with parsed ``src`` and ``dst`` columns, skipping comments.

    A malformed line fails the job. The check runs inside a generator expression so that a
    downstream projection or count cannot prune it.
    """
    line = col(text_col)
    src = col("_src")
    dst = col("_dst")
    other_cols = [name for name in lines.columns if name != text_col]
    error_msg = format_string(
        "malformed edge line (%s): %s", classify_line(line, src, dst), line
    )
    edge = array(struct(src.alias("src"), dst.alias("dst")))
    edge_or_null = (
        when(src.isNotNull() & dst.isNotNull(), edge)
        .when(is_comment(line), lit(None))
        .otherwise(raise_error(error_msg))
    )
    extracted = lines.withColumns(
        {f"_{name}": value for name, value in line_ids(line).items()}
    )
    return extracted.select(*other_cols, inline(edge_or_null))


def validate_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``src``, ``dst`` and ``verdict`` columns without failing on malformed lines."""
    line = col(text_col)
    verdict = classify_line(line, col("src"), col("dst"))
    # The generator prevents a downstream filter on the verdict from re-evaluating the regexes.
    return lines.select("*", explode_rows(line_ids(line))).withColumn(
        "verdict", verdict
    )


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the validated lines that contain an edge."""
    return validated.filter(col("verdict") == EDGE)


def filter_malformed_lines(validated: DataFrame) -> DataFrame:
    """Return the validated lines that are neither edges nor comments."""
    return validated.filter(~col("verdict").isin(EDGE, COMMENT))


def write_edge_list(
    pairs: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write ``src`` and ``dst`` as tab-separated text files in a new directory."""
    pairs.select(format_edge_line()).write.text(path, compression=compression)


def _scan_text(
    spark: SparkSession, paths: str, line_ending: str | None = None
) -> DataFrame:
    # Recursive lookup also disables partition discovery for directories such as ``day=1``.
    return spark.read.text(
        _COMMA_OUTSIDE_BRACES.split(paths),
        lineSep=line_ending,
        recursiveFileLookup=True,
    )
