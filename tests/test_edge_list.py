"""Tests for reading, parsing and validating text edge lists."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    MAX_ID,
    MIN_ID,
    collect_by_key,
    create_lines_df,
    collect_sorted_rows,
)
from tests.tables import MALFORMED_LINES
from tightknit.session import temporary_settings
from tightknit.sources.edge_list import (
    parse_edges,
    read_lines,
    read_numbered_lines,
    validate_lines,
)

VALID_LINES = {
    "1\t2": (1, 2),
    "1 \t 3  ": (1, 3),
    "2 3 0.7 x": (2, 3),
    "+2 4\r": (2, 4),
    "-5\x0b6": (-5, 6),
    "-0\x0c007": (0, 7),
    "0" * 40 + "8 9 " + "é" * 20_000: (8, 9),
    f"{MIN_ID} {MAX_ID}": (MIN_ID, MAX_ID),
}


def test_parses_all_valid_edge_formats(spark):
    lines = create_lines_df(spark, ["# header", "#1 2", *VALID_LINES])
    assert collect_sorted_rows(parse_edges(lines)) == sorted(VALID_LINES.values())


def test_lines_are_classified_by_first_matching_rule(spark):
    expected = (
        MALFORMED_LINES
        | dict.fromkeys(VALID_LINES, "edge")
        | {"#": "comment", None: "blank"}
    )
    validated = validate_lines(create_lines_df(spark, expected))
    assert collect_by_key(validated.select("line", "verdict")) == expected


@pytest.mark.parametrize("line, verdict", MALFORMED_LINES.items())
def test_malformed_line_raises_even_on_count(spark, line, verdict):
    with pytest.raises(PySparkException, match=rf"malformed edge line \({verdict}\)"):
        parse_edges(create_lines_df(spark, ["1 2", line])).count()


def test_reads_files_directories_globs_and_comma_separated_paths(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "c.txt").write_bytes(b"5 6\r7 8")
    (tmp_path / "a.txt").write_bytes(b"1 2\r\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"# zipped\n3 4\n"))

    def read_source_ids(paths):
        return [
            src for src, _ in collect_sorted_rows(parse_edges(read_lines(spark, paths)))
        ]

    assert read_source_ids(f"{tmp_path}") == [1, 3, 5, 7]
    assert read_source_ids(f"{tmp_path}/*.gz") == [3]
    assert read_source_ids(f"{tmp_path}/{{a,b}}.txt*,{tmp_path}/day=1/c.txt") == [
        1,
        3,
        5,
        7,
    ]


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name, count in (("long.txt", 900), ("short.txt", 3)):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, count + 1))
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        rows = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(rows) == 903
    assert all(line_no == int(line) for _, line_no, line, _ in rows)
