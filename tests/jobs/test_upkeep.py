"""Idempotency, recovery and history preservation in loads, upserts and refreshes (synthetic data)."""

import shutil
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows
from weatherwork.jobs import loads, saved_regions, upserts
from weatherwork.jobs.station_months import refresh_station_months, seed_station_months
from weatherwork.sources.versioned import VersionedTable

OLD_DAY, DAY = date(2016, 5, 1), date(2017, 1, 1)
EARLY = datetime(2017, 1, 2)
LATE = datetime(2017, 1, 3)
HISTORY = [
    ("A", OLD_DAY, "TMAX", 1.0, EARLY),
    ("A", DAY, "TMAX", 9.0, EARLY),
    ("A", DAY, "TMAX", None, LATE),
    ("A", DAY, "TMAX", 2.0, LATE),
    ("A", DAY, "TMIN", 3.0, EARLY),
    (None, DAY, "TMIN", 4.0, EARLY),
]


def stop(*args, **kwargs):
    raise InterruptedError


def test_load_is_idempotent_and_keeps_rows_with_invalid_dates(spark, text_file, out):
    input_path = text_file(
        "a.csv", "A,20170101,TMAX,1", "A,20160501,TMAX,2", "A,soon,TMAX,3"
    )
    for _ in range(2):
        loads.load_observations(spark, input_path, out.path)
    loaded_df = out.read("observations").select("year", "value")
    assert_same_rows(loaded_df, [(2017, 1.0), (2016, 2.0), (None, 3.0)])


def test_merge_observations_rewrites_only_affected_partitions(
    spark, stored, text_file, tmp_path, out
):
    seeded_df = upserts.seed_observations(
        spark, stored("observations", HISTORY), out.path
    )
    text_file("in/a.csv", "A,20170101,TMAX,2", "B,20170101,TMAX,7", "A,,TMAX,1")
    text_file("in/B.csv", "A,20170101,TMIN,5", "A,20170101,TMIN,", "B,20170101,TMAX,6")
    merged_df = upserts.merge_observations(spark, str(tmp_path / "in"), out.path)
    expected = [
        ("A", OLD_DAY, "TMAX", 1.0, "unchanged"),
        ("A", DAY, "TMAX", 2.0, "unchanged"),
        ("A", DAY, "TMIN", None, "updated"),
        ("B", DAY, "TMAX", 7.0, "inserted"),
    ]
    assert_same_rows(merged_df, expected)
    unchanged_files = set(seeded_df.inputFiles()) & set(merged_df.inputFiles())
    assert unchanged_files and all("month=201605" in path for path in unchanged_files)
    assert out.read("without_key").count() == out.read("rejected").count() == 1

    rerun_df = upserts.merge_observations(spark, str(tmp_path / "in"), out.path)
    assert_same_rows(rerun_df, [(*row[:4], "unchanged") for row in expected])


def test_merge_reports_only_changes_from_current_run(spark, stored, text_file, out):
    upserts.seed_observations(spark, stored("observations", HISTORY), out.path)
    upserts.merge_observations(spark, text_file("a.csv", "B,20160501,TMAX,1"), out.path)
    merged_df = upserts.merge_observations(
        spark, text_file("b.csv", "C,20170101,TMAX,1"), out.path
    )
    assert_same_rows(merged_df.where("change <> 'unchanged'").select("sid"), [("C",)])


def test_interrupted_merge_leaves_table_unchanged(
    spark, stored, text_file, out, monkeypatch
):
    seeded_df = upserts.seed_observations(
        spark, stored("observations", HISTORY), out.path
    )
    monkeypatch.setattr(VersionedTable, "_publish", stop)
    with pytest.raises(InterruptedError):
        upserts.merge_observations(
            spark, text_file("a.csv", "A,20170101,TMAX,50"), out.path
        )
    assert_same_rows(out.read("observations").select(seeded_df.columns), seeded_df)


def test_merge_stations(spark, stored, text_file, out):
    history = [
        (f"STN0000000{i}", 1.0, None if i == 1 else 2.0, 3.0, "OLD")
        for i in range(1, 5)
    ]
    upserts.seed_stations(spark, stored("stations", history), out.path)
    names = [(1, "OLD"), (2, "NEW"), (3, "NEW"), (3, "OLD"), (5, "NEW")]
    lines = (f"STN0000000{i}   1.0000    2.0000    3.0    {name}" for i, name in names)
    updates_path = text_file("stations.txt", *lines)
    merged_rows = sorted(
        upserts.merge_stations(spark, updates_path, out.path).collect()
    )
    changes = [row.change for row in merged_rows]
    assert changes == ["moved", "edited", "unchanged", "unchanged", "inserted"]
    rerun_df = upserts.merge_stations(spark, updates_path, out.path)
    assert_same_rows(rerun_df, [(*row[:5], "unchanged") for row in merged_rows])


def test_merge_labor_data(spark, stored, text_file, out):
    history = [("A03  ", 2016, "M01", 1.0, EARLY), ("A03", 2016, "M01", None, LATE)]
    upserts.seed_figures(spark, stored("labor_data", history), out.path)
    updates_path = text_file(
        "state", "A03\t2016\tM01\t2", "A03\t2016\tM01\t-", "A03\t2016\tM13\t3"
    )
    assert_same_rows(
        upserts.merge_figures(spark, updates_path, out.path).drop("id", "year"),
        [("M01", 2.0, 1.0, "revised"), ("M13", 3.0, None, "inserted")],
    )
    assert_same_rows(
        upserts.merge_figures(spark, updates_path, out.path).drop("id", "year"),
        [("M01", 2.0, 2.0, "unchanged"), ("M13", 3.0, 3.0, "unchanged")],
    )


def test_refresh_ingests_each_file_exactly_once(
    spark, stored, text_file, tmp_path, out, monkeypatch
):
    seed_station_months(spark, stored("observations", HISTORY[:2]), out.path)
    refresh_station_months(spark, text_file("in/a.csv", "A,20170131,TMAX,1"), out.path)
    text_file("in/b.csv", "A,20170102,TMAX,20", "A,20170102,TMAX,")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace_partitions", stop)
        refresh_station_months(spark, str(tmp_path / "in"), out.path)
    for _ in range(2):
        assert_same_rows(
            refresh_station_months(spark, str(tmp_path / "in"), out.path),
            [
                ("A", 2016, 5, "TMAX", 1, 0, 1.0, 1.0, 1.0),
                ("A", 2017, 1, "TMAX", 3, 2, 10, 1, 20),
            ],
        )


def test_refresh_deduplicates_same_name_files_by_content(
    spark, stored, text_file, tmp_path, out
):
    def refresh_and_count_new(path):
        return (
            refresh_station_months(spark, path, out.path)
            .agg({"n_new": "sum"})
            .first()[0]
        )

    seed_station_months(spark, stored("observations", HISTORY[:1]), out.path)
    assert refresh_and_count_new(text_file("jan/2017.csv", "A,20170101,TMAX,1")) == 1
    text_file("feb/2017.csv", "A,20170201,TMAX,2")
    text_file("resent/2017.csv", "A,20170201,TMAX,2")
    assert refresh_and_count_new(str(tmp_path / "*" / "2017.csv")) == 2
    skipped_dirs = [
        row.file_path.split("/")[-2] for row in out.read("skipped_files").collect()
    ]
    assert sorted(skipped_dirs) == ["jan", "resent"]
    with pytest.raises(ValueError, match="has changed"):
        refresh_and_count_new(
            text_file("jan/2017.csv", "A,20170101,TMAX,1", "A,20170102,TMAX,1")
        )


def test_cleanup_after_interrupted_refresh_preserves_ingestion_log(
    spark, stored, text_file, out, monkeypatch
):
    seed_station_months(spark, stored("observations", HISTORY[:1]), out.path)
    first_path = text_file("a.csv", "A,20170131,TMAX,1")
    expected = refresh_station_months(spark, first_path, out.path).collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace_partitions", stop)
        refresh_station_months(spark, text_file("b.csv", "A,20170102,TMAX,2"), out.path)
    for folder in out.table("added_files").unused_folders():
        shutil.rmtree(folder)
    assert_same_rows(refresh_station_months(spark, first_path, out.path), expected)


@pytest.mark.parametrize(
    ("name", "seed", "merge", "row", "line"),
    [
        (
            "observations",
            upserts.seed_observations,
            upserts.merge_observations,
            lambda n: (f"S{n % 20}", date(2017, n % 3 + 1, 1), "TMAX", 1.0, EARLY),
            "S1,20170101,TMAX,5",
        ),
        (
            "labor_data",
            upserts.seed_figures,
            upserts.merge_figures,
            lambda n: (f"S{n % 20}", 2015 + n % 3, "M01", 1.0, EARLY),
            "S1\t2015\tM01\t5",
        ),
    ],
    ids=["readings", "figures"],
)
def test_single_row_upsert_rewrites_one_bucket_and_accumulates_rejects(
    spark, stored, text_file, out, name, seed, merge, row, line
):
    seeded_df = seed(
        spark, stored(name, list(map(row, range(60)))), out.path, buckets=4
    )
    merged_df = merge(spark, text_file("a", line, "cut off"), out.path)
    (rewritten_file,) = set(merged_df.inputFiles()) - set(seeded_df.inputFiles())
    assert spark.read.parquet(rewritten_file).count() < 10 and merged_df.count() == 60
    for _ in range(2):
        merge(spark, text_file("b", "also cut off"), out.path)
    assert_same_rows(
        out.read("rejected").select("line"), [("cut off",), ("also cut off",)]
    )


def test_assigning_new_stations_preserves_saved_centroids(
    spark, stored, text_file, tmp_path, out
):
    stations_path = stored(
        "stations", [("A", 45.0, -93.0), ("B", 47.0, -93.0), ("C", -33.0, 151.0)]
    )
    model_path = str(tmp_path / "model")
    saved_regions.fit_regions(spark, stations_path, model_path, k=2)
    new_stations_path = text_file(
        "new.txt", "STN00000001  10.0000  -50.0000", "cut off"
    )
    labelled_df = saved_regions.assign_regions(
        spark, new_stations_path, model_path, out.path
    )
    assert_same_rows(
        labelled_df.drop("cluster"), [("STN00000001", 10.0, -50.0, 46.0, -93.0)]
    )
    assert out.read("rejected").count() == 1
