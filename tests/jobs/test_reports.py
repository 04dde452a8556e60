"""End-to-end report tests using small synthetic text files and hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from weatherwork.jobs import labor_reports, loads, weather_reports
from weatherwork.session import default_settings

DAILY_WEATHER_LINES = [
    "Day,DayOfYear,Month,Unused,Year,Precip,Snow,Tave,Tmax,Tmin",
    "1,1,1,x,1990,0,0,-25,-20,-30",
    "2,2,1,x,1990,.,T,5,11,-1",
    "3,3,1,x,1990,0.5,2,.,12,1",
    "1,182,7,x,1990,1.0,0,92,107,77",
    "4,4,1,x,1991,0,0,-28,-21,-35",
    "2,183,7,x,1991,2.5,.,80,89,71",
    "3,184,7,x,1991,0.99,0,90,107,74",
    "4,185,7,x,19",
]
STATIONS = [
    "STN00000001  45.0000  -93.0000  250.0 MN NORTH ONE",
    "STN00000002  46.0000  -94.0000  300.5 MN NORTH TWO",
    "STN00000003 -33.0000  151.0000    5.0    SOUTH ONE",
    "STN00000004 -34.0000  150.0000  -12.5    SOUTH TWO",
    "STN00000005",
]
OBSERVATIONS = [
    "STN00000001,20170101,TMAX,100,,,E,",
    "STN00000001,20170101,TMIN,0,,,E,",
    "STN00000001,20170102,TMAX,300,,,E,0700",
    "STN00000001,20170102,TMIN,100,,,E,0700",
    "STN00000001,20170103,TMAX,999,,,E,",
    "STN00000001,20170101,PRCP,5,,,E,",
    "STN00000002,20170101,TMAX,-400,,,E,",
    "STN00000002,20170101,TMIN,-400,,,E,",
    "STN00000003,20170101,SNOW,20,,,E,",
    "STN00000009,20170101,TMAX,50,,,E,",
    "STN00000009,20170101,TMIN,-50,,,E,",
]
AREAS = [
    "area_type\tarea_code\tarea_text",
    "F\tCN271\tLake, MN",
    "F\tCN272\tRed Lake, MN",
]
SERIES = [
    "series_id\tunused\tarea_code\tmeasure\tunused\tunused\ttitle",
    "LAUCN27103  \tF\tCN271\t03\tU\t27\tRate: Lake County, MN (U)",
    "LAUCN27104  \tF\tCN271\t04\tU\t27\tUnemployed: Lake County, MN (U)",
    "LAUCN27203  \tF\tCN999\t03\tU\t27\tRate: Red Lake County, MN (U)",
    "LAUCN27303  \tF",
]
SERIES_VALUES = [
    "series_id\tyear\tperiod\tvalue\tnotes",
    "LAUCN27103  \t1999\tM12\t   6.0\tx",
    "LAUCN27103  \t2000\tM01\t   4.0\tx",
    "LAUCN27103  \t2009\tM13\t   8.0\tx",
    "LAUCN27103  \t2016\tM10\t   5.0\tx",
    "LAUCN27104  \t2016\tM10\t   900\tx",
    "LAUCN27203  \t1990\tM01\t   3.0\tx",
    "LAUCN27203  \t2016\tM09\t   9.0\tx",
    "LAUCN27203  \t2016\tM10\t   7.0\tx",
]
ZIP_CODES = [
    "zip_code,latitude,longitude,city,state,county",
    "00001,47.0,-91.0,Alpha,MN,Lake",
    "00002,48.0,-92.0,Beta,MN,Lake",
    "00003,,,Gamma,MN,Lake",
    '00004,47.9,-96.1,Delta,MN,"Red Lake"',
    "00005,41.5,-87.4,Epsilon,IN,Lake",
]


def test_station_temperatures(spark, text_file, out, capsys):
    paths = text_file("2017.csv", *OBSERVATIONS), text_file("stations.txt", *STATIONS)
    assert_same_rows(
        weather_reports.station_temperatures(spark, *paths, out.path),
        [
            ("STN00000001", 54.5, 45.0, -93.0, "NORTH ONE", 22.95, 232.05, 0.0),
            ("STN00000002", -40.0, 46.0, -94.0, "NORTH TWO", 0.0, 0.0, 255.0),
        ],
    )
    assert_same_rows(
        out.read("rejected"), [("stations.txt", 5, "STN00000005", "unreadable lat")]
    )
    assert "NORTH ONE" in capsys.readouterr().out


def test_station_temperatures_sql_matches_file_based_report(spark, text_file, out):
    loads.load_observations(spark, text_file("2017.csv", *OBSERVATIONS), out.path)
    loads.load_stations(spark, text_file("stations.txt", *STATIONS), out.path)
    table_paths = f"{out.path}/observations", f"{out.path}/stations"
    means_df = weather_reports.station_temperatures_sql(spark, *table_paths, out.path)
    assert_same_rows(
        means_df.select("sid", "tave"), [("STN00000001", 54.5), ("STN00000002", -40.0)]
    )
    assert_same_rows(out.read("map_points").select("x", "b"), [(-93, 0), (-94, 255)])
    assert spark.table("stations").count() == 4


def test_climate_regions(spark, text_file, out):
    paths = text_file("2017.csv", *OBSERVATIONS * 7), text_file(
        "stations.txt", *STATIONS
    )
    regions_df = weather_reports.climate_regions(
        spark, *paths, out.path, k=2, list_members=True
    )
    (north,) = regions_df.collect()
    assert north.members == [("STN00000001", 45.0, -93.0), ("STN00000002", 46.0, -94.0)]
    assert (north.centre_lat, north.lat, north.tmin) == pytest.approx(
        (45.5, 45.25, -100)
    )
    assert north.tmax_amplitude > 0 and north.tmin_amplitude is None
    assert out.read("labelled_stations").count() == out.read("map_points").count() == 4


def test_daily_weather(spark, text_file, out):
    summary = weather_reports.daily_weather(
        spark, text_file("site.csv", *DAILY_WEATHER_LINES), out.path
    ).first()
    assert summary[:9] == pytest.approx(
        (6, 107, 2, 1990, 182, 2, 100 / 3, 98, 56.803), rel=1e-5
    )
    assert_same_rows(
        out.read("hottest_days").select("year", "doy"), [(1990, 182), (1991, 184)]
    )
    assert_same_rows(out.read("monthly_means"), [(1, 3, -10, -22), (7, 3, 101, 74)])
    assert_same_rows(out.read("yearly_means"), [(1990, 3, 98 / 3), (1991, 3, 175 / 3)])
    nonempty_bins_df = out.read("histogram").where("n > 0").select("lo", "n")
    assert_same_rows(nonempty_bins_df, [(-20, 1), (11, 1), (89, 1), (106, 2)])
    assert_same_rows(out.read("rejected").select("line_no"), [(9,)])


def test_rain_scatter(spark, text_file, out):
    points = weather_reports.rain_scatter(
        spark, text_file("site.csv", *DAILY_WEATHER_LINES), out.path
    ).collect()
    assert [point[:2] for point in points] == [
        (1, 1),
        (2, 4),
        (3, 184),
        (4, 182),
        (5, 183),
    ]
    assert (points[0][-3:], points[3][-3:]) == ((0, 0, 0), (0, 255, 0))


def test_preserves_draw_order_across_output_files(spark, text_file, out):
    lines = (f"1,1,1,x,1990,{n * 7 % 400},0,1,2,0" for n in range(400))
    input_path = text_file("site.csv", "header", *lines)
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": "30"}):
        weather_reports.rain_scatter(spark, input_path, out.path)
    assert len(out.read("points").inputFiles()) > 10
    assert [point.draw_order for point in out.read("points").collect()] == list(
        range(1, 401)
    )


def test_rain_threshold_and_measure_are_configurable(spark, text_file, out):
    summary_df = weather_reports.daily_weather(
        spark, text_file("a.csv", *DAILY_WEATHER_LINES), out.path, rain_min=2
    )
    assert_same_rows(summary_df.select("rainy_days", "rainy_mean_tmax"), [(1, 89.0)])
    paths = (
        text_file("area", *AREAS),
        text_file("series", *SERIES),
        text_file("state", *SERIES_VALUES),
    )
    peaks_df = labor_reports.peak_decades(spark, *paths, out.path, suffix="04")
    assert_same_rows(
        peaks_df.select("id", "decade", "avg_rate"), [("LAUCN27104", 2010, 900.0)]
    )


def test_skewed_many_to_many_join_is_split_across_tasks(spark, text_file, out):
    n_duplicates = 1_200
    areas_path = text_file("area", *AREAS[1:2] * n_duplicates)
    series_path = text_file("series", *SERIES[1:2] * n_duplicates)
    values_path = text_file(
        "county", SERIES_VALUES[0], *SERIES_VALUES[4:5] * n_duplicates
    )
    labor_reports.peak_decades(spark, areas_path, series_path, values_path, out.path)
    labor_reports.county_rates(
        spark, values_path, series_path, text_file("zips", "header"), out.path
    )
    for name in ("peaks", "rates"):
        rows_per_task = [
            n for _, n in out.read(name).groupBy(F.input_file_name()).count().collect()
        ]
        assert (
            sum(rows_per_task) == n_duplicates**2
            and max(rows_per_task) < 0.8 * n_duplicates**2
        )


def test_peak_decades(spark, text_file, out):
    paths = (
        text_file("area", *AREAS),
        text_file("series", *SERIES),
        text_file("state", *SERIES_VALUES),
    )
    peaks_df = labor_reports.peak_decades(spark, *paths, out.path)
    assert_same_rows(
        peaks_df.select("text", "decade", "avg_rate"),
        [("Lake, MN", 1990, 6), ("Red Lake, MN", 2010, 8)],
    )
    assert_same_rows(
        out.read("rejected").select("file_name", "line_no"), [("series", 5)]
    )


def test_county_rates_keeps_all_ambiguous_county_matches(spark, text_file, out):
    paths = (
        text_file("county", *SERIES_VALUES),
        text_file("series", *SERIES),
        text_file("z", *ZIP_CODES),
    )
    assert_same_rows(
        labor_reports.county_rates(spark, *paths, out.path).select(
            "value", "county", "lat", "lon"
        ),
        [
            (5.0, "Lake", 47.5, -91.5),
            (7.0, "Red Lake", 47.9, -96.1),
            (7.0, "Lake", 47.5, -91.5),
        ],
    )
    colors_df = out.read("map_points").where("value = 5").select("r", "g", "b")
    assert_same_rows(colors_df, [(63.75, 191.25, 0)])
