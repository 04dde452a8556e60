"""Tests that job outputs are valid inputs for downstream jobs. All test data is synthetic."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows
from weatherwork.jobs import extensions, loads, upserts, weather_reports
from weatherwork.plans import daily
from weatherwork.sources.tables import read_as
from weatherwork.streaming.feeds import table_feed

RECEIVED_AT = datetime(2017, 1, 2)


def make_warming_trend_lines(degrees_per_year):
    yearly_tmax = [(1990 + n, 50 + n * degrees_per_year) for n in range(3)]
    return [
        f"1,{doy},1,x,{year},0,0,1,{tmax},1"
        for year, tmax in yearly_tmax
        for doy in range(1, 301)
    ]


def test_computes_trend_per_site_from_loaded_daily_records(
    spark, text_file, tmp_path, out
):
    text_file("in/north.csv", *make_warming_trend_lines(1))
    text_file("in/south.csv", *make_warming_trend_lines(-2))
    loads.load_days(spark, str(tmp_path / "in"), out.path)
    trends_df = daily.warming_trends(read_as(spark, f"{out.path}/days", "daily_temps"))
    assert_same_rows(
        trends_df.select("site", "trend_per_decade"), [("north", 10), ("south", -20)]
    )


def test_seeds_table_from_loaded_labor_data(spark, text_file, out):
    loads.load_figures(
        spark, text_file("state", "id\tyear", "A03 \t2016\tM07\t2.5"), out.path
    )
    seeded_df = upserts.seed_figures(spark, f"{out.path}/figures", out.path)
    assert_same_rows(seeded_df, [("A03", 2016, "M07", 2.5)])


@pytest.mark.parametrize("read", [read_as, table_feed])
def test_rejects_table_missing_required_columns(spark, table, tmp_path, read):
    invalid_df = table("labor_data", [("A03", 2016)]).selectExpr(
        "year", "1 AS period", "value"
    )
    invalid_df.write.parquet(str(tmp_path / "figures"))
    with pytest.raises(ValueError, match="lacks id string, period string, received_at"):
        read(spark, str(tmp_path / "figures"), "labor_data")


def test_extend_site_records_is_idempotent(spark, stored, text_file, out):
    history = [
        ("a", 1, doy, 1, 1990, 0.6, 0.0, 1.0, 10.0 * doy, 1.0) for doy in (1, 1, 2)
    ]
    input_path = text_file("a.csv", "1,1,1,x,1990,0.5,0,1,40,1", "cut off")
    for history_path in stored("daily_temps", history), f"{out.path}/daily_temps":
        sites_df = extensions.extend_site_records(
            spark, input_path, history_path, out.path, rain_min=0.5
        )
        assert_same_rows(sites_df, [("a", 2, 1, 2, 30.0, 0, None)])
    assert out.read("rejected").count() == 1


def test_area_panel_keeps_last_line_per_key_across_reruns(
    spark, stored, text_file, out
):
    input_paths = (
        text_file("area", "area_type\tcode\ttext", "F\tCN1\tNew name"),
        text_file(
            "state", "id\tyear", "LAUCN103\t2016\tM01\t7", "LAUCN103\t2016\tM01\t2"
        ),
        text_file("county", "LAUCN104\t2016\tM03\t50", "LAUCN104\t2016\tM04\t-"),
    )
    history = [
        ("LAUCN103 ", 2016, period, 9.0, RECEIVED_AT) for period in ("M01", "M02")
    ]
    history_paths = stored("labor_data", history), stored(
        "labor_areas", [("CN1", "Old name")]
    )
    for table_paths in history_paths, (
        f"{out.path}/labor_data",
        f"{out.path}/labor_areas",
    ):
        panel_df = extensions.area_panel(spark, *input_paths, *table_paths, out.path)
        assert_same_rows(
            panel_df, [("CN1", 2016, "New name", 3, 5.5, 50.0, None, None)]
        )
    assert_same_rows(out.read("rejected").select("reason"), [("unreadable value",)])


def test_temperature_job_accepts_screened_readings(spark, stored, out):
    stations_path = stored(
        "stations", [(sid, 0.0, float(n)) for n, sid in enumerate("ABCD")]
    )
    overrides = {
        ("A", 2, "TMAX"): 201.0,
        ("B", 2, "TMAX"): 200.0,
        ("C", 3, "TMIN"): 101.0,
    }
    rows = [
        (
            sid,
            date(2017, 1, day),
            measure,
            overrides.get((sid, day, measure), value),
            RECEIVED_AT,
        )
        for sid in "ABCD"
        for day in (1, 2, 3)
        for measure, value in (("TMAX", 100.0), ("TMIN", 100.0))
    ]
    weather_reports.screen_readings(
        spark, stored("observations", rows), stations_path, out.path
    )
    suspect_df = out.read("suspect").select("sid", "status")
    assert_same_rows(
        suspect_df, [("A", "outlier"), ("C", "inverted"), ("C", "inverted")]
    )
    screened_path = f"{out.path}/observations"
    means_df = weather_reports.station_temperatures_sql(
        spark, screened_path, stations_path, out.path
    )
    assert_same_rows(
        means_df.select("sid", "tave"), [("A", 50), ("B", 53), ("C", 50), ("D", 50)]
    )
