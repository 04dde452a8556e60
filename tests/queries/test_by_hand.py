"""Query tests on small inputs with hand-computed results, covering ties, nulls and thresholds."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df
from weatherwork.catalog import all_queries
from weatherwork.sources.lines import LINE_SCHEMA

DAY, NEXT_DAY = date(2017, 1, 1), date(2017, 1, 2)
EARLY = datetime(2017, 6, 1)
LATE = datetime(2017, 7, 1)
LAKE, RED_LAKE = "LAUCN27103", "LAUCN27203"
COUNTY_SERIES = [
    (LAKE, None, None, "Lake County, MN"),
    (RED_LAKE, None, None, "Red Lake, MN"),
]
ZIP_CODES = [
    ("1", 46.0, -91.0, None, "MN", "Lake"),
    ("2", 48.0, None, None, "MN", "Lake"),
    ("3", None, -10.0, None, "MN", "Lake"),
    ("4", 41.0, -96.0, None, "MN", "Red Lake"),
    ("5", 41.0, -87.0, None, "IN", "Lake"),
]


@pytest.fixture
def query(spark, stored, tmp_path):
    """Run a query against a data directory containing only the given rows."""

    def run(name, **tables):
        for table, rows in tables.items():
            stored(table, rows)
        return all_queries()[name].run(spark, str(tmp_path))

    return run


def day(site, year, doy, tmax=50.0, precip=0.0, snow=0.0):
    obs_date = date(year, 1, 1) + timedelta(doy - 1)
    return site, obs_date.day, doy, obs_date.month, year, precip, snow, 0.0, tmax, 0.0


def test_daily_file_audit(spark, query, tmp_path):
    lines = [
        "Day",
        "",
        "1,1,1,x,1990,0,0,1,.",
        "x,1,1,x,1990,0,0,1,.,1",
        "1,1,1,x,1990,0,0,1, .,1",
    ]
    lines += [
        "1,1,1,x,1990,T,0,1,1,1",
        "1, 01,1,x,1990,-1,0,1,1,1",
        "1,1,1,day,1995,0,0,1,1,1",
    ]
    rows = [("a", line_no, line) for line_no, line in enumerate(lines, 1)] + [
        ("b", 1, "Day")
    ]
    create_df(spark, LINE_SCHEMA, rows).write.parquet(
        str(tmp_path / "daily_lines.parquet")
    )
    assert_same_rows(
        query("daily_file_audit"),
        [
            ("a", 8, 1, 2, 1, 1, 3, 2, 1, 1990, 1995),
            ("b", 1, 1, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_observation_key_conflicts(query):
    values = {
        "same": [1.0, 1.0, None],
        "differ": [1.0, 3.0],
        "blank": [None] * 2,
        None: [1.0, 2.0],
    }
    rows = [(sid, DAY, "TMAX", value) for sid in values for value in values[sid]]
    assert_same_rows(
        query(
            "observation_key_conflicts",
            observations=[*rows, ("same", DAY, "tmax", 9.0)],
        ),
        [
            ("same", DAY, "TMAX", 3, 1, 1, 1.0, 1.0, False),
            ("differ", DAY, "TMAX", 2, 0, 2, 1.0, 3.0, True),
            ("blank", DAY, "TMAX", 2, 2, 0, None, None, False),
        ],
    )


def test_station_coverage(query):
    rows = [(sid, DAY, measure) for sid in "AB" for measure in ["TMAX", "TMIN"] * 20]
    rows += (
        [("A", None, "PRCP")] * 3
        + [("B", NEXT_DAY, "PRCP")] * 2
        + [(None, DAY, "TMAX")]
    )
    assert_same_rows(
        query("station_coverage", observations=rows, stations=[("A",), ("silent",)]),
        [
            ("A", True, 43, 20, 20, 3, 1, 1, DAY, DAY, True),
            ("B", False, 42, 20, 20, 2, 2, 1, DAY, NEXT_DAY, False),
            ("silent", True, 0, 0, 0, 0, 0, 0, None, None, False),
        ],
    )


def test_labor_catalog_audit(query):
    result = query(
        "labor_catalog_audit",
        labor_data=[(f"{LAKE}  ",), ("stray",), (" stray",), ("LAUCN27104",)],
        labor_series=[(LAKE, "CN271"), ("LAUCN27104", None), (RED_LAKE, "CN271")],
        labor_areas=[("CN271",)],
    )
    red_lake_problems = [
        (RED_LAKE, problem, 0) for problem in ("no_figures", "no_area", "area_mismatch")
    ]
    assert_same_rows(
        result,
        [
            ("stray", "no_series", 2),
            ("LAUCN27104", "area_mismatch", 1),
            *red_lake_problems,
        ],
    )


def test_county_unemployment_climate(query):
    labor_rows = [(LAKE, 2017, f"M0{month}", 10.0 - month) for month in range(1, 8)]
    highs = [
        ("near", date(2017, month, 1), "TMAX", 10.0 * month) for month in range(1, 7)
    ]
    highs += [
        ("five months", date(2017, month, 1), "TMAX", 1.0) for month in range(1, 6)
    ]
    result = query(
        "county_unemployment_climate",
        labor_data=labor_rows + [("LAUCN18103", *row[1:]) for row in labor_rows],
        labor_series=[COUNTY_SERIES[0], ("LAUCN18103", None, None, "Lake County, IN")],
        zip_codes=ZIP_CODES,
        observations=highs,
        stations=[("near", 45.0, -95.0), ("five months", 40.0, -90.0)],
    )
    assert_same_rows(result, [("Lake", "MN", 6, 6.5, 35.0, -1.0)])


def test_county_unemployment_history(query):
    labor_rows = [(RED_LAKE, 2016, "M01", value) for value in (2.0, 2.0, 5.0, None)]
    labor_rows += [(RED_LAKE, 2016, "M13", 50.0), (LAKE, None, "M01", 1.0)]
    tables = {
        "labor_data": labor_rows,
        "labor_series": COUNTY_SERIES,
        "zip_codes": ZIP_CODES,
    }
    assert_same_rows(
        query("county_unemployment_history", **tables).drop("id", "year", "state"),
        [("Lake", 47.0, -91.0, 3, 3.0), ("Red Lake", 41.0, -96.0, 3, 3.0)],
    )


def test_county_revised_map(query):
    releases = [(9.0, EARLY), (1.0, LATE), (2.0, LATE), (None, LATE + timedelta(1))]
    labor_rows = [(RED_LAKE, 2016, "M10", *release) for release in releases]
    tables = {
        "labor_data": labor_rows,
        "labor_series": COUNTY_SERIES,
        "zip_codes": ZIP_CODES,
    }
    assert_same_rows(
        query("county_revised_map", **tables),
        [(RED_LAKE, "Red Lake", "MN", -96.0, 41.0, 2.0, 0.0, 127.5, 127.5)],
    )


def test_hottest_stations_per_day(query):
    highs = [
        ("A", 9.0),
        ("A", 9.0),
        ("unlisted", 9.0),
        ("B", 8.0),
        ("B", None),
        (None, 99.0),
    ]
    rows = [(sid, DAY, "TMAX", value) for sid, value in highs] + [
        ("B", DAY, "TMIN", 99.0)
    ]
    assert_same_rows(
        query(
            "hottest_stations_per_day",
            observations=rows,
            stations=[("A", 1.0, 2.0, 3.0, "a ")],
        ),
        [(DAY, "A", 9.0, 1.0, 2.0, "a "), (DAY, "unlisted", 9.0, None, None, None)],
    )


def test_temperature_map_grid(query):
    rows = [(sid, DAY, "TMIN", 0.0) for sid in "ABC"] + [
        (sid, DAY, "TMAX", 0.0) for sid in "ABC"
    ]
    rows += [("A", DAY, "TMAX", 300.0)] * 2 + [("B", NEXT_DAY, "TMAX", 999.0)]
    stations = [("A", -0.5, 0.0), ("B", -1.0, 0.99), ("C", -0.5, None)]
    result = query("temperature_map_grid", observations=rows, stations=stations)
    assert_same_rows(result, [(-1, 0, 2, 41.0, 32.0, 50.0)])


def test_station_monthly_temperature(query):
    rows = [("A", DAY, "TMAX", 0.0)] * 2 + [("A", date(2016, 1, 31), "TMAX", 300.0)]
    rows += [("A", DAY, "TMIN", None), ("A", date(2017, 2, 1), "TMIN", -400.0)]
    assert_same_rows(
        query("station_monthly_temperature", observations=rows),
        [("A", 1, 3, 0, 50.0, None), ("A", 2, 0, 1, None, -40.0)],
    )


def test_site_yearly_precipitation(query):
    rows = [
        day("a", 1990, 1, precip=amount, snow=-1.0)
        for amount in (1.0, 1.0, 0.5, -1.0, None)
    ]
    rows.append(day("a", 1990, 2, tmax=None, precip=9.0))
    result = query("site_yearly_precipitation", daily_temps=rows)
    assert_same_rows(result, [("a", 1990, 5, 3, 2, 2.5, None)])


def test_extreme_outlier_adds_only_one_bin(query):
    rows = [day("a", 1990, 1, tmax) for tmax in (-0.5, 0.0, 0.9, 1e10)]
    edges = query("site_bin_edges", daily_temps=rows).select("edge")
    assert_same_rows(edges, [(-1.0,), (0.0,), (1.0,), (1e10,), (1e10 + 1,)])


def test_peak_decade_distribution(query):
    rows = [
        (LAKE, 1999, "M01", 5.0),
        (LAKE, 2000, "M13", 5.0 + 1e-12),
        (LAKE, 2010, "M01", None),
    ]
    rows += [
        (RED_LAKE, 1990, "M01", 8.0),
        ("LAUCT103", 2009, None, 2.0),
        ("X04", 1990, "M01", 1.0),
    ]
    assert_same_rows(
        query("peak_decade_distribution", labor_data=rows),
        [("CN", 1990, 2, 2, 6.5), ("CN", 2000, 1, 0, None), ("CT", 2000, 1, 1, 2.0)],
    )


def test_unemployment_seasonality(query):
    quarters = {"M03": 8.0, "M06": 1.0, "M09": 2.0, "M12": 9.0}
    rows = [("swing03", None, *quarter) for quarter in quarters.items()] * 5
    rows += [("flat03", 2016, period, 4.0) for period in quarters] * 5
    rows += [("few03", *row[1:]) for row in rows[:19]]
    rows += [("narrow03", 2016, period, 1.0) for period in ("M01", "M02")] * 10
    result = query("unemployment_seasonality", labor_data=rows)
    assert_same_rows(result, [("swing03", 20, 5.0, 5.0), ("flat03", 20, 4.0, 0.0)])


def test_seasonal_curve_fit(query):
    def curve(doy):
        return (
            3 * math.sin(2 * math.pi * doy / 365)
            + 4 * math.cos(2 * math.pi * doy / 365)
            + 10
        )

    rows = [
        ("equator", DAY + timedelta(doy - 1), "TMAX", curve(doy) + error)
        for doy in (1, 100, 200)
        for error in (-2, 2)
    ]
    rows += [
        ("south", obs_date, "TMIN", 1.0)
        for obs_date in (date(2016, 12, 31), DAY, NEXT_DAY)
    ]
    stations = [("equator", 0.0), ("south", -0.1)]
    assert_same_rows(
        query("seasonal_curve_fit", observations=rows, stations=stations),
        [
            ("north", "TMAX", 6, 3.0, 4.0, 10.0, 5.0, 2.0),
            ("south", "TMIN", 3, *[None] * 5),
        ],
    )


def test_heat_wave_spans_year_boundary(query):
    rows = [
        day("a", year, doy)
        for year in range(1950, 1990, 4)
        for doy in (364, 365, 1, 2, 3)
    ]
    rows += [
        day("a", 2001, 365, 60.0),
        day("a", 2002, 1, 70.0),
        day("a", 2002, 1, 10.0),
    ]
    rows += [day("a", 2002, 2, 55.0), day("a", 2002, 4, 80.0), day("a", 2002, 5, 80.0)]
    result = query("site_heat_waves", daily_temps=rows)
    assert_same_rows(
        result, [("a", date(2001, 12, 31), date(2002, 1, 2), 3, 70.0, 35.0)]
    )


def test_network_warming_series_is_independent_of_site_baselines(query):
    highs = [
        ("cold", 1990, 10.0),
        ("cold", 1991, 11.0),
        ("warm", 1991, 80.0),
        ("warm", 1992, 84.0),
    ]
    highs.append(("alone", 2000, 5.0))
    rows = [
        day(site, year, doy, high) for site, year, high in highs for doy in range(1, 21)
    ]
    rows += [day("cold", 1992, doy, 99.0) for doy in range(1, 20)] * 2
    assert_same_rows(
        query("network_warming_series", daily_temps=rows),
        [
            (1990, 1, 1, 1990, -2.0),
            (1991, 2, 2, 1990, -1.0),
            (1992, 1, 1, 1990, 3.0),
            (2000, 1, 1, 2000, 0.0),
        ],
    )


def test_network_warming_series_residuals_sum_to_zero_per_year(spark, data_root):
    data_dir = data_root / "sf0.001"
    series = (
        all_queries()["network_warming_series"].run(spark, str(data_dir)).toPandas()
    )
    daily = spark.read.parquet(str(data_dir / "daily_temps.parquet")).toPandas()
    monthly = daily.dropna(subset=["tave", "tmax", "tmin"]).groupby(
        ["site", "month", "year"]
    )
    monthly = monthly.agg(n=("day", "nunique"), high=("tmax", "mean")).query("n >= 20")
    monthly = monthly.reset_index().merge(series).eval("level = high - anomaly")
    residuals = monthly.level - monthly.groupby(["site", "month"])["level"].transform(
        "mean"
    )
    assert np.allclose(residuals.groupby(monthly.year).sum(), 0, atol=1e-7)
    assert np.allclose(series.groupby("group_year").anomaly.mean(), 0, atol=1e-7)


def test_reconcile_labor_figures(query):
    values = {"03": 5.2, "04": 50.0, "05": 948.0, "06": 1000.0}
    rows = [
        (f"A{suffix}", 2016, "M01", value, LATE) for suffix, value in values.items()
    ]
    within_tolerance = values | {"03": 5.1, "05": 949.0}
    rows += [
        (f"A{suffix}", 2016, "M02", value, LATE)
        for suffix, value in within_tolerance.items()
    ]
    rows += [("A06", 2016, "M02", 0.0, EARLY), ("A03", 2016, "M13", 99.0, LATE)]
    rows += [
        ("B03", 2016, f"M{month:02d}", float(month), LATE) for month in range(1, 14)
    ]
    assert_same_rows(
        query("reconcile_labor_figures", labor_data=rows).drop("year"),
        [
            ("A06", "M01", "sum", 1000.0, 998.0),
            ("A03", "M01", "rate", 5.2, 5.0),
            ("B03", "M13", "annual", 13.0, 6.5),
        ],
    )
