"""Tests for reading text files and line archives as numbered lines."""

import gzip

import pytest

from tests.support import assert_same_rows, get_physical_plan
from weatherwork.session import default_settings
from weatherwork.sources.lines import read_archive, read_lines


def test_lines_are_numbered_across_file_splits(spark, text_file, tmp_path):
    files = {
        name: [f"{name} é {i}" * (i % 4) for i in range(400)]
        for name in ("a.txt", "b c.txt")
    }
    for name, lines in files.items():
        text_file(f"in/{name}", *lines)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path / "in"))
        assert lines_df.select("line").rdd.getNumPartitions() > 10
        assert_same_rows(
            lines_df,
            [
                (name, *line)
                for name in files
                for line in enumerate(files[name], start=1)
            ],
        )


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"one\r\n\r\nthree"))
    expected = [("a.csv.gz", 1, "one"), ("a.csv.gz", 2, ""), ("a.csv.gz", 3, "three")]
    assert_same_rows(read_lines(spark, str(tmp_path / "*.gz")), expected)


def test_line_numbering_is_pruned_when_unused(spark, text_file):
    plan = get_physical_plan(
        read_lines(spark, text_file("a.txt", "x")).select("file_name", "line")
    )
    assert "Exchange" not in plan


def test_line_numbering_uses_broadcast_join(spark, text_file):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            read_lines(spark, text_file("a.txt", "x"))
        )


def test_lines_are_numbered_without_broadcasts(spark, text_file, no_broadcasts):
    lines_df = read_lines(spark, text_file("a.txt", "x", "y"))
    assert_same_rows(lines_df, [("a.txt", 1, "x"), ("a.txt", 2, "y")])


@pytest.mark.parametrize(
    ("archive", "kind"), [("station_lines", None), ("labor_lines", "state")]
)
def test_read_lines_matches_read_archive(
    spark, data_root, text_file, tmp_path, archive, kind
):
    archived = sorted(
        read_archive(spark, str(data_root / "sf0.001"), archive, kind).collect()
    )
    for name in {row.file_name for row in archived}:
        text_file(
            f"in/{name}", *(row.line for row in archived if row.file_name == name)
        )
    assert_same_rows(read_lines(spark, str(tmp_path / "in"), kind), archived)
