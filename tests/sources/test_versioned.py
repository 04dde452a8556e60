"""Tests for versioned tables with atomic commits."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, get_physical_plan
from weatherwork.sources.folder import HadoopDirectory
from weatherwork.sources.versioned import MAX_COMMIT_CHAIN_LENGTH, VersionedTable

SCHEMA = "year int, value string"


def test_replace_supports_self_overwrite(spark, out):
    table = out.table("t")
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.where("id > 1"), source="filter")
    assert_same_rows(out.read("t"), [(2,)])
    assert out.table("t").notes == {"source": "filter"}
    assert original_df.count() == table.read(version=1).count() == 3
    (unused_dir,) = table.unused_folders()
    assert all(unused_dir in path for path in original_df.inputFiles())


def test_failed_write_leaves_table_unchanged(spark, out):
    out.publish(t=spark.range(3))
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 90, "halfway").isNull()
    )
    with pytest.raises(Exception, match="halfway"):
        out.publish(t=failing_df)
    assert_same_rows(out.read("t"), [(0,), (1,), (2,)])


def test_replace_partitions_overwrites_only_written_partitions(spark, out):
    table = out.table("t")
    table.replace(
        create_df(spark, SCHEMA, [(2016, "a"), (2017, "b"), (None, "c")]), "year"
    )
    table.replace_partitions(
        create_df(spark, SCHEMA, [(2017, "x"), (2018, "y")]), "year"
    )
    assert_same_rows(table.read(), [(2016, "a"), (2017, "x"), (2018, "y"), (None, "c")])
    assert table.unused_folders() == []
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        table.read().where("year = 2016")
    )


def test_appends_are_visible_to_other_table_instances(spark, out):
    reader = out.table("t")
    out.table("t").append(spark.range(2))
    out.table("t").append(spark.range(1))
    assert_same_rows(reader.read(), [(0,), (1,), (0,)])


def test_missing_and_empty_tables(spark, out):
    table = out.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(table.read_or_empty(SCHEMA), "year")
    assert table.read().columns == ["year", "value"]
    assert table.read().isEmpty()


def test_commit_file_reads_are_bounded_after_many_appends(spark, out, monkeypatch):
    table = out.table("t")
    df = spark.range(1)
    opened_files = []
    table.append(df)
    monkeypatch.setattr(VersionedTable, "_write", lambda *_: [])
    for _ in range(1_000):
        table.append(df)
    read_text = HadoopDirectory.read_text

    def read_text_spy(directory, name):
        opened_files.append(name)
        return read_text(directory, name)

    monkeypatch.setattr(HadoopDirectory, "read_text", read_text_spy)
    assert_same_rows(out.read("t"), [(0,)])
    assert (
        out.table("t").version == 1_001
        and len(set(opened_files)) <= MAX_COMMIT_CHAIN_LENGTH
    )


def test_upserts_replace_by_key_and_are_eventually_compacted(spark, out):
    table = out.table("t")
    for year, value in [
        (2016, "a"),
        (2017, "b"),
        (2016, None),
        (2018, "c"),
        (2017, "a"),
    ]:
        table.upsert(create_df(spark, SCHEMA, [(year, value)]), ["year"], last=year)
    assert table.unused_folders()
    table.compact()
    table.upsert(create_df(spark, SCHEMA, [(2018, "b")]), ["year"])
    assert_same_rows(table.read(), [(2016, None), (2017, "a"), (2018, "b")])
