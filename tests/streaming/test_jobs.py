"""Tests that streaming jobs match batch results across micro-batches, restarts and crashes."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows
from weatherwork.jobs import loads
from weatherwork.queries import streams
from weatherwork.session import default_settings
from weatherwork.sources.tables import read_table
from weatherwork.sources.versioned import VersionedTable
from weatherwork.streaming.daily_pairs import DailyPairsJob
from weatherwork.streaming.feeds import (
    read_line_stream,
    read_ordered_stream,
    table_feed,
)
from weatherwork.streaming.ingest import ObservationIngestJob
from weatherwork.streaming.rate_board import LatestRatesJob
from weatherwork.streaming.record_highs import RecordHighsJob
from weatherwork.streaming.station_means import StationMeansJob
from weatherwork.streaming.weekly_grid import WeeklyGridJob

DAY = date(1960, 1, 1)


def make_observation(measure, value, hours, day=DAY, sid="A"):
    return sid, day, measure, value, datetime(1960, 1, 2) + timedelta(hours=hours)


def crash_after_commits(job, stream, monkeypatch, count=2):
    """Crash the job after `count` table commits, before the batch is checkpointed."""
    publish = VersionedTable._publish
    remaining_commits = iter(range(count - 1, -1, -1))

    def publish_and_crash(*args):
        publish(*args)
        if not next(remaining_commits):
            raise InterruptedError

    expect_crash = pytest.raises(StreamingQueryException, match="InterruptedError")
    with monkeypatch.context() as patch, expect_crash:
        patch.setattr(VersionedTable, "_publish", publish_and_crash)
        job.run(stream)


@pytest.mark.parametrize(
    ("job_type", "streamed", "static", "sql"),
    [
        (
            StationMeansJob,
            "observations",
            "stations",
            streams.STREAM_STATION_MEAN_TEMPERATURE_SQL,
        ),
        (
            WeeklyGridJob,
            "observations",
            "stations",
            streams.STREAM_GRID_WEEKLY_WEATHER_SQL,
        ),
        (
            LatestRatesJob,
            "labor_data",
            "labor_series",
            streams.STREAM_LATEST_UNEMPLOYMENT_SQL,
        ),
    ],
    ids=["station means", "weekly grid", "rate board"],
)
def test_unordered_batches_match_sql_after_crash(
    spark, data_root, tmp_path, monkeypatch, job_type, streamed, static, sql
):
    data_dir = str(data_root / "sf0.001")
    input_dir = str(tmp_path / "inbox")
    source_df = read_table(spark, data_dir, streamed)

    def create_job():
        return job_type(
            spark, str(tmp_path / "job"), read_table(spark, data_dir, static)
        )

    for batch_id in range(3):
        source_df.where(F.pmod(F.hash("*"), F.lit(3)) == batch_id).write.mode(
            "append"
        ).parquet(input_dir)
        stream = table_feed(spark, input_dir, streamed)
        if batch_id == 1:
            crash_after_commits(create_job(), stream, monkeypatch, 1)
        if batch_id == 2 and job_type is StationMeansJob:
            crash_after_commits(create_job(), stream, monkeypatch, 2)
        result_df = create_job().run(stream)
    assert_matches_sql(result_df, sql, Path(data_dir))


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (DailyPairsJob, streams.STREAM_DAILY_TEMPERATURE_PAIRS_SQL),
        (RecordHighsJob, streams.STREAM_RECORD_HIGHS_SQL),
    ],
    ids=["daily pairs", "record highs"],
)
def test_ordered_batches_match_sql_after_crash(
    spark, data_root, tmp_path, monkeypatch, job_type, sql
):
    data_dir = data_root / "sf0.001"
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    source_df = read_table(spark, str(data_dir), "observations")
    cutoffs = ["2016-03-15", "2016-03-18", "2017-06-01"]
    batch_id_col = sum(
        (F.col("received_at") >= cutoff).cast("int") for cutoff in cutoffs
    )
    for batch_id in range(len(cutoffs) + 1):
        source_df.where(batch_id_col == batch_id).write.mode("append").parquet(
            input_dir
        )
        stream = read_ordered_stream(spark, input_dir, "observations")
        if batch_id == 2:
            crash_after_commits(job_type(spark, job_dir), stream, monkeypatch)
        result_df = job_type(spark, job_dir).run(stream)
    assert_matches_sql(result_df, sql, data_dir)


def test_record_highs_state_survives_crash(spark, stored, out, monkeypatch):
    def append_batch(*rows):
        return read_ordered_stream(
            spark, stored("observations", list(rows)), "observations"
        )

    next_day = DAY + timedelta(1)
    job = RecordHighsJob(spark, out.path)
    simultaneous_rows = [
        make_observation("TMAX", 1.0, 0),
        make_observation("TMAX", 5.0, 0, next_day),
        make_observation("TMAX", 5.0, 0),
    ]
    job.run(append_batch(*simultaneous_rows))
    stream = append_batch(
        *(
            make_observation("TMAX", v, 1 + i, next_day)
            for i, v in enumerate([5.0, 7.0, 6.0, 8.0])
        )
    )
    crash_after_commits(job, stream, monkeypatch)
    assert_same_rows(
        RecordHighsJob(spark, out.path).run(stream),
        [
            ("A", 1, DAY, 5.0, None),
            ("A", 2, next_day, 7.0, 5.0),
            ("A", 3, next_day, 8.0, 7.0),
        ],
    )


def test_pairing_window_is_exactly_one_week(spark, stored, out):
    batches = [
        [make_observation("TMIN", 0.0, 0), make_observation("TMIN", 0.0, 0)],
        [
            make_observation("TMAX", 100.0, 168),
            make_observation("TMIN", 9.0, 168, sid="B"),
        ],
        [make_observation("TMAX", None, 168), make_observation("TMAX", 300.0, 168.001)],
    ]
    for rows in batches:
        stream = read_ordered_stream(
            spark, stored("observations", rows), "observations"
        )
        pairs_df = DailyPairsJob(spark, out.path).run(stream)
    assert_same_rows(
        pairs_df.drop("sid", "date"), [(100.0, 0.0, 41.0), (None, 0.0, None)] * 2
    )


def test_same_date_readings_pair_by_arrival_time_and_expired_state_is_evicted(
    spark, stored, tmp_path, out
):
    hours = range(-1000, 2000, 7)
    rows = [
        make_observation(measure, float(hour), hour)
        for hour in hours
        for measure in ("TMAX", "TMIN")
    ]
    stream = read_ordered_stream(spark, stored("observations", rows), "observations")
    pairs_df = DailyPairsJob(spark, out.path).run(stream)
    assert_matches_sql(pairs_df, streams.STREAM_DAILY_TEMPERATURE_PAIRS_SQL, tmp_path)
    assert_same_rows(
        out.read("waiting"), [row for row in rows if row[3] >= hours[-1] - 8 * 24]
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (DailyPairsJob, streams.STREAM_DAILY_TEMPERATURE_PAIRS_SQL),
        (RecordHighsJob, streams.STREAM_RECORD_HIGHS_SQL),
    ],
    ids=["daily pairs", "record highs"],
)
def test_backlog_is_processed_in_steps(
    spark, stored, tmp_path, out, monkeypatch, job_type, sql
):
    for hours in ([200, 100], [0, 200], [100, 0]):
        rows = [
            make_observation(m, float(h + hours[0]), h)
            for h in hours
            for m in ("TMAX", "TMIN")
        ]
        input_dir = stored("observations", rows)
    stream = read_ordered_stream(spark, input_dir, "observations")
    crash_after_commits(
        job_type(spark, out.path, step_rows=1), stream, monkeypatch, count=5
    )
    assert_matches_sql(job_type(spark, out.path).run(stream), sql, tmp_path)
    assert (
        out.table("out_of_order").notes["step"] == 2
        and out.read("out_of_order").isEmpty()
    )


def test_small_batch_does_not_rewrite_buffered_readings(spark, stored, out):
    job = DailyPairsJob(spark, out.path)
    tmax_rows = [make_observation("TMAX", 1.0, 0, sid=str(n)) for n in range(200)]
    for rows in tmax_rows, [make_observation("TMIN", 0.0, 1, sid="7")]:
        pairs_df = job.run(
            read_ordered_stream(spark, stored("observations", rows), "observations")
        )
    assert pairs_df.count() == 1 and not out.table("waiting").unused_folders()


def test_clock_skew_is_isolated_per_station_and_logged(spark, stored, out, caplog):
    batches = [
        [
            make_observation("TMAX", 100.0, 0),
            make_observation("TMAX", 1.0, 400 * 24, sid="B"),
        ],
        [
            make_observation("TMIN", 0.0, 1),
            make_observation("TMIN", 2.0, 1, sid="B"),
            ("C", DAY, "TMIN", 3.0, None),
        ],
    ]
    for rows in batches:
        stream = read_ordered_stream(
            spark, stored("observations", rows), "observations"
        )
        pairs_df = DailyPairsJob(spark, out.path).run(stream)
    assert_same_rows(pairs_df, [("A", DAY, 100.0, 0.0, 41.0)])
    assert_same_rows(out.read("out_of_order"), batches[1][1:])
    assert "2 readings were set aside" in caplog.text


def test_record_highs_quarantines_out_of_order_readings_per_station(spark, stored, out):
    late_rows = [
        make_observation("TMAX", 2.0, 5),
        make_observation("TMAX", 3.0, 0, sid="B"),
    ]
    for rows in [make_observation("TMAX", 1.0, 5)], late_rows:
        stream = read_ordered_stream(
            spark, stored("observations", rows), "observations"
        )
        alerts_df = RecordHighsJob(spark, out.path).run(stream)
    assert_same_rows(alerts_df.select("sid", "value"), [("A", 1.0), ("B", 3.0)])
    assert_same_rows(out.read("out_of_order"), [make_observation("TMAX", 2.0, 5)])


def test_single_station_alerts_are_numbered_across_multiple_tasks(spark, stored, out):
    rows = [make_observation("TMAX", float(n), n) for n in range(2_000)]
    stream = read_ordered_stream(spark, stored("observations", rows), "observations")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        alerts_df = RecordHighsJob(spark, out.path).run(stream)
    expected = [(n + 1, float(n), n - 1.0 if n else None) for n in range(2_000)]
    assert_same_rows(alerts_df.drop("sid", "date"), expected)
    assert len(alerts_df.inputFiles()) > 2


@pytest.mark.parametrize(
    ("job_type", "streamed", "static", "row", "names"),
    [
        (
            StationMeansJob,
            "observations",
            "stations",
            lambda n, hours: make_observation(
                ["TMAX", "TMIN"][n % 2], hours, hours, sid=f"{n // 2}03"
            ),
            ["station_weeks", "station_totals", "station_means"],
        ),
        (
            LatestRatesJob,
            "labor_data",
            "labor_series",
            lambda n, hours: (
                f"{n}03",
                2016,
                "M01",
                1.0,
                make_observation("", 0, hours)[-1],
            ),
            ["board"],
        ),
    ],
    ids=["station means", "rate board"],
)
def test_single_row_batch_writes_one_row_per_table(
    spark, table, stored, out, job_type, streamed, static, row, names
):
    job = job_type(spark, out.path, table(static, [(f"{n}03",) for n in range(200)]))
    job.run(
        table_feed(spark, stored(streamed, [row(n, 0) for n in range(200)]), streamed)
    )
    existing_files = {path for name in names for path in out.read(name).inputFiles()}
    job.run(table_feed(spark, stored(streamed, [row(0, 1)]), streamed))
    for name in names:
        assert (
            spark.read.parquet(
                *set(out.read(name).inputFiles()) - existing_files
            ).count()
            == 1
        )


def test_station_means_handle_out_of_order_corrections(spark, table, stored, out):
    job = StationMeansJob(spark, out.path, table("stations", [("A", 1.0)]))
    later_day = DAY + timedelta(9)
    batches = [
        [
            make_observation("TMAX", 100.0, 5),
            make_observation("TMIN", 0.0, 5),
            make_observation("TMAX", 50.0, 5, later_day),
        ],
        [
            make_observation("TMAX", 900.0, 0),
            make_observation("TMAX", 200.0, 5),
            make_observation("TMIN", None, 9),
        ]
        + [make_observation("TMIN", -50.0, 0, later_day)] * 2
        + [
            make_observation("TMAX", 1.0, 0, sid="unlisted"),
            make_observation("TMIN", 1.0, 0, sid="unlisted"),
        ],
    ]
    for rows in batches:
        means_df = job.run(
            table_feed(spark, stored("observations", rows), "observations")
        )
    assert_same_rows(means_df, [("A", 2, (50.0 + 32.0) / 2, 1.0, None)])


def test_latest_rates_prefer_newer_month_over_later_revision(spark, table, stored, out):
    earlier_ts = datetime(2017, 1, 1)
    later_ts = datetime(2017, 2, 1)
    job = LatestRatesJob(
        spark, out.path, table("labor_series", [("A03", None, None, "Lake")])
    )
    batches = [
        [("A03 ", 2016, "M02", 4.0, earlier_ts), ("B03", 2016, "M01", 1.0, earlier_ts)],
        [("A03", 2016, "M01", 9.0, later_ts), ("A03", 2016, "M13", 9.0, later_ts)]
        + [("A03", 2017, "M01", None, later_ts), ("B03", 2016, "M01", 2.0, earlier_ts)]
        + [("A04", 2016, "M01", 9.0, later_ts)],
    ]
    for rows in batches:
        latest_rates_df = job.run(
            table_feed(spark, stored("labor_data", rows), "labor_data")
        )
    assert_same_rows(
        latest_rates_df, [("A03", 2016, 2, 4.0, "Lake"), ("B03", 2016, 1, 2.0, None)]
    )


def test_table_feed_rejects_table_with_superseded_versions(spark, text_file, out):
    for _ in range(2):
        loads.load_observations(
            spark, text_file("a.csv", "A,19600101,TMAX,1"), out.path
        )
    with pytest.raises(ValueError, match="superseded"):
        table_feed(spark, f"{out.path}/observations", "observations")


def test_new_text_files_are_ingested_exactly_once(spark, text_file, tmp_path, out):
    def run_ingest():
        return ObservationIngestJob(spark, out.path).run(
            read_line_stream(spark, str(tmp_path / "in"))
        )

    text_file("in/b.csv", "A,19600101,TMAX,1", "  ", "A,never,TMAX,1")
    run_ingest()
    text_file("in/a.csv", "A,19600101,TMAX,2", "B,19600101,TMAX,")
    run_ingest()
    assert_same_rows(run_ingest(), [(DAY, "TMAX", 3, 2, 2, 3.0)])
    rejected_df = ObservationIngestJob(spark, out.path).rejected()
    assert_same_rows(rejected_df, [("b.csv", "A,never,TMAX,1", "unreadable date")])


def test_running_job_quarantines_readings_past_lateness_threshold(
    spark, table, stored, out
):
    job = WeeklyGridJob(spark, out.path, table("stations", [("A", -0.5, 7.0)]))
    input_dir = stored("observations", [make_observation("PRCP", 4.0, 29 * 24 + 23)])
    query = job.start(
        table_feed(spark, input_dir, "observations"), every="100 milliseconds"
    )
    try:
        stored("observations", [make_observation("PRCP", 9.0, 30 * 24)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(-5, 5, date(1959, 12, 28), "PRCP", 1, 4.0, 4.0)])
    assert_same_rows(out.read("too_late").select("value"), [(9.0,)])


def test_table_feed_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table_feed(spark, str(tmp_path / "nothing"), "observations")
