"""Tests for daily weather transformations, covering ties, missing data and boundary values."""

from datetime import date

from tests.support import assert_same_rows
from weatherwork.plans import charts, daily


def day(year, doy, tmax, precip=0.0, site="A", month=1):
    return site, 1, doy, month, year, precip, 0.0, 0.0, tmax, 0.0


def test_only_last_histogram_bin_includes_upper_bound(table):
    highs = [-20.5, -20.0, -1e-18, 0.0, 106.0, 107.0, 107.5]
    daily_df = table("daily_temps", [day(1990, 1, high) for high in highs])
    bins = daily.high_histogram(daily_df).collect()
    assert [row.bin for row in bins] == list(range(1, 128))
    assert {row.lo: row.n for row in bins if row.n} == {-20: 1, -1: 1, 0: 1, 106: 2}


def test_record_high_counts_ties_and_reports_earliest_date(table):
    rows = [
        day(1991, 5, 99.0),
        day(1990, 300, 99.0),
        day(1990, 300, 99.0),
        day(1980, 1, 5.0),
    ]
    daily_df = table("daily_temps", rows)
    assert daily.hottest_days(daily_df).count() == 3
    assert_same_rows(daily.record_high(daily_df, per=[]), [(99.0, 3, 1990, 300)])
    assert_same_rows(daily.first_hottest_day(daily_df), [("A", 1990, 300, 99.0)])


def test_summary_merges_partial_aggregates_without_losing_precision(table):
    # A naive sum of squares would lose the variance of lows of 1e8 ± 1 and ± 3.
    readings = [
        (1991, 5, 90.0, -3),
        (1990, 9, 90.0, -1),
        (1990, 7, 90.0, 3),
        (1980, 1, 50.0, 1),
    ]
    rows = [
        ("A", 1, doy, 1, year, float(low), 0.0, 7.0, high, 1e8 + low)
        for year, doy, high, low in readings
    ]
    tables = daily.build_report_tables(table("daily_temps", rows))
    assert tables["hottest_days"].count() == 3
    assert_same_rows(
        tables["summary"], [(4, 90.0, 3, 1990, 7, 2, 50.0, 70.0, 300**0.5, 5**0.5, 0.0)]
    )


def test_empty_input_produces_summary_row(table):
    tables = daily.build_report_tables(table("daily_temps", []))
    assert tables["hottest_days"].isEmpty()
    assert_same_rows(tables["summary"], [(0, None, 0, None, None, 0, *[None] * 5)])


def test_dry_spells_span_years_and_end_at_wet_unknown_or_missing_days(table):
    rows = [
        *(day(1990, 365, 30.0), day(1991, 1, None), day(1991, 1, 40.0, precip=-1.0)),
        *(day(1991, 2, 1.0), day(1991, 2, 1.0, precip=0.1)),
        *(
            day(1991, 3, None),
            day(1991, 4, 2.0, precip=None),
            day(1991, 5, 3.0),
            day(1991, 7, 4.0),
        ),
    ]
    assert_same_rows(
        daily.dry_spells(table("daily_temps", rows)).drop("site", "end_date"),
        [
            (date(1990, 12, 31), 2, 40.0),
            (date(1991, 1, 3), 1, None),
            (date(1991, 1, 5), 1, 3.0),
            (date(1991, 1, 7), 1, 4.0),
        ],
    )


def test_z_score_of_exactly_three_is_not_an_anomaly(table):
    at_threshold = [day(1990, 1, 0.1)] * 9 + [day(1990, 2, 10.0)]
    over_threshold = [day(1990, 1, 0.1, site="B")] * 10 + [
        day(1990, 2, -10.0, site="B")
    ]
    constant = [day(1990, 1, 0.1, site="C")] * 20
    anomalies = daily.high_anomalies(
        table("daily_temps", at_threshold + over_threshold + constant)
    )
    assert_same_rows(anomalies.select("site", "doy", "z"), [("B", 2, -(10**0.5))])


def test_trends_ignore_partial_years(table):
    full_years = [
        day(year, doy, year / 20)
        for year in (1950, 1951, 1990)
        for doy in range(1, 301)
    ]
    partial_year = [day(2000, doy, 500.0) for doy in range(1, 300)] * 2
    trends = daily.warming_trends(table("daily_temps", full_years + partial_year))
    assert_same_rows(trends.drop("mean_high"), [("A", 3, 1950, 1990, 0.5)])


def test_ordered_outputs_are_sorted(table):
    rows = [
        day(2000 - i, 1, 1.0, precip=i % 5 / 2, month=1 + i % 12) for i in range(40)
    ]
    daily_df = table("daily_temps", rows)
    for ordered_df in (
        daily.yearly_means(daily_df).select("year"),
        charts.monthly_series(daily.monthly_means(daily_df)).select("series", "x"),
        daily.sort_by_precipitation(daily_df).select("precip", "year"),
    ):
        rows = ordered_df.collect()
        assert rows == sorted(rows)
