"""Tests for station temperatures, seasonal curves and climate profiles on synthetic readings."""

import math
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, create_df
from weatherwork.plans import climate, seasons, temperatures

MEMBERS_SCHEMA = "sid string, lat double, lon double, cluster int"


def readings(sid, measure, days, coefficients, year=2017):
    a, b, c = coefficients
    angles = {
        date(year, 1, 1) + timedelta(doy - 1): 2 * math.pi * doy / 365 for doy in days
    }
    return [
        (sid, day, measure, a * math.sin(t) + b * math.cos(t) + c)
        for day, t in angles.items()
    ]


def station(sid, n_highs, n_lows, n_precip):
    return (
        readings(sid, "TMAX", range(1, n_highs + 1), (30, -40, 100))
        + readings(sid, "TMIN", range(1, n_lows + 1), (5, 12, 0))
        + readings(sid, "PRCP", range(1, n_precip + 1), (0, 0, 10))
    )


def test_duplicate_readings_are_weighted_by_pair_count(table):
    first_day = date(2017, 1, 1)
    second_day = date(2017, 1, 2)
    observations = table(
        "observations",
        [("A", first_day, "TMAX", value) for value in (100.0, 300.0, None)]
        + [("A", first_day, "TMIN", 0.0)] * 2
        + [("A", second_day, "TMAX", 0.0), ("A", second_day, "TMIN", 0.0)]
        + [("B", first_day, "TMAX", 1.0), ("B", first_day, "TMIN", None)]
        + [
            ("C", first_day, "TMAX", 1.0),
            ("C", first_day, "tmin", 1.0),
            ("C", second_day, "TMIN", 1.0),
        ],
    )
    expected = [("A", (2 * 41 + 2 * 59 + 32) / 5), ("B", None)]
    assert_same_rows(temperatures.station_means(observations), expected)
    assert_same_rows(
        temperatures.daily_pairs(observations).groupBy("sid").avg("tave"), expected
    )


def test_working_set_applies_row_limit_per_measure(table):
    rows = [(sid, None, "TMAX", 1.0) for sid in ("C", "B", "B", None)] + [
        ("Z", None, "TMIN", 2.0)
    ]
    assert_same_rows(
        temperatures.working_set(table("observations", rows), max_rows=2), rows[2:]
    )


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        ([(10, 0), (-20, 500), (40, 100), (60, 900)], (4, 90.0, -0.5, -0.01, 0.0, 1.0)),
        ([(10, 100), (20, 200), (-30, 300), (5, -999.9)], (3, *[None] * 5)),
        ([(0.1, 5), (-0.1, 10), (0.1, 20)], (3, *[None] * 5)),
    ],
)
def test_temperature_model_requires_unique_solution(table, places, expected):
    stations = [
        (str(i), float(lat), None, float(elev)) for i, (lat, elev) in enumerate(places)
    ]
    rows = [
        (sid, date(2017, 1, 1), measure, (90 - abs(lat) / 2 - elev / 100 - 32) / 0.18)
        for sid, lat, _, elev in stations
        for measure in ("TMAX", "TMIN")
    ]
    model = temperatures.fit_temperature_model(
        table("observations", rows), table("stations", stations)
    )
    assert_same_rows(model, [expected])


def test_profiles_require_min_readings_and_three_days_for_amplitude(spark, table):
    counts = [(365, 365, 3), (20, 20, 3), (19, 20, 3), (20, 19, 3), (20, 20, 2)]
    rows = [row for i, count in enumerate(counts) for row in station(str(i), *count)]
    rows += station("5", 2, 2, 2) * 10
    members = create_df(
        spark, MEMBERS_SCHEMA, [(str(i), 45.1, -93.1, i) for i in range(6)]
    )
    sums = climate.station_sums(table("observations", rows))
    profiles = climate.build_profiles(sums, members, ["cluster"])
    assert_same_rows(
        profiles.select(
            "cluster", "latstd", "precip", "tmax_amplitude", "tmin_amplitude"
        ),
        [(0, 0, 10, 50, 13), (1, 0, 10, 50, 13), (5, 0, 10, None, None)],
    )


def test_profile_location_is_weighted_by_all_readings_and_duplicate_members(
    spark, table
):
    rows = station("A", 20, 20, 3) + [("B", None, None, None), ("B", None, "SNOW", 1.0)]
    members = create_df(
        spark, MEMBERS_SCHEMA, [("A", 0.0, 0.0, 0)] + [("B", 47.0, 0.0, 0)] * 2
    )
    sums = climate.station_sums(table("observations", rows))
    profile = climate.build_profiles(sums, members, ["cluster"]).first()
    assert profile.lat == pytest.approx(4.0)


def test_curves_impute_missing_highs_and_flag_only_true_outliers(table):
    rows = readings("exact", "TMAX", range(1, 300), (30, -40, 100))
    rows += readings("spiky", "TMAX", range(1, 300), (0, 0, 5))
    rows += readings("spiky", "TMAX", [9], (0, 0, 900))
    rows += readings("exact", "TMIN", [1, 365], (0, 0, 70))
    observations = table("observations", rows)
    outliers = seasons.fitted_highs(observations).where("outlier")
    assert_same_rows(outliers.select("sid", "doy", "value"), [("spiky", 9, 900.0)])
    assert_same_rows(
        seasons.impute_missing_highs(observations),
        [("exact", date(2017, 12, 31), 70, 60)],
    )


def test_backtest_does_not_leak_holdout_years_into_forecast(table):
    rows = readings("A", "TMAX", range(1, 366), (30, -40, 100), year=2015)
    rows += readings("A", "TMAX", range(1, 366), (30, -40, 110))
    rows += readings("B", "TMAX", range(1, 270), (0, 0, 1), year=2015) + station(
        "B", 5, 0, 0
    )
    backtest = seasons.backtest_curves(table("observations", rows))
    assert_same_rows(backtest, [("A", 365, 365, 10, -10, math.sqrt(50**2 / 2 + 10**2))])
