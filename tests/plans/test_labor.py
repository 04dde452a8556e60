"""Tests for labor data transformations, covering revisions, ties and missing data."""

from datetime import datetime

from tests.support import assert_same_rows
from weatherwork.plans import counties, labor

EARLY = datetime(2017, 1, 1)
LATE = datetime(2017, 2, 1)


def test_peak_decade_ties_within_rounding_error_resolve_to_earliest(table):
    rows = [
        ("A03", 1995, "M01", 0.15),
        ("A03", 2001, "M01", 0.1),
        ("A03", 2009, "M13", 0.2),
    ]
    peaks = labor.peak_decades(labor.decade_means(table("labor_data", rows)))
    assert_same_rows(peaks, [("A03", 1990, 0.15)])


def test_year_over_year_changes_use_latest_revision_and_consecutive_years(table):
    rows = [
        ("A03", 2010, "M01", 9.0, EARLY),
        *(("A03", 2010, "M01", value, LATE) for value in (4.0, 5.0, None)),
        ("A03", 2011, "M01", 7.0, EARLY),
        ("A03", 2013, "M01", 8.0, EARLY),
        ("A03", 2012, "m01", 1.0, EARLY),
    ]
    assert_same_rows(
        labor.year_over_year_changes(table("labor_data", rows)).drop("id", "month"),
        [(2010, 5.0, None, None), (2011, 7.0, 5.0, 2.0), (2013, 8.0, None, None)],
    )


def test_state_rates_require_unemployed_and_labor_force_counts_per_county(table):
    values = {
        "901A04": 5.0,
        "901A06": 50.0,
        "901B04": 9.0,
        "902C04": 0.0,
        "902C06": 0.0,
    }
    rows = [
        (f"LAUCN{code}", 2016, "M02", value, EARLY) for code, value in values.items()
    ]
    assert_same_rows(
        labor.state_rates(table("labor_data", rows)),
        [("901", 2016, 2, 1, 5.0, 50.0, 10.0), ("902", 2016, 2, 1, 0.0, 0.0, None)],
    )


def test_equal_rates_are_ranked_by_id(table):
    rows = [
        (series_id, 2016, "M02", 5.0, EARLY)
        for series_id in ("LAUb03", "LAUC03", "LAUa03", "LASA03")
    ]
    top = labor.top_areas(
        table("labor_data", rows), table("labor_areas", [("a", "Alpha")]), 2
    )
    expected = [(1, "LAUC03", None), (2, "LAUa03", "Alpha")]
    assert_same_rows(top.select("place", "id", "area_text"), expected)


def test_longest_county_name_is_best_match(table):
    titles = {
        "LAUCN103": "Red Lake County, MN",
        "LAUCN203": "Lake County, MN",
        "LAUCN303": None,
    }
    catalog = table(
        "labor_series",
        [(series_id, None, None, title) for series_id, title in titles.items()],
    )
    zip_codes = table(
        "zip_codes",
        [("1", 1.0, None, None, "MN", county) for county in ("Lake", "Red Lake")],
    )
    assert_same_rows(
        counties.audit_matches(catalog, zip_codes),
        [
            ("LAUCN103", 2, "ambiguous", "Red Lake", "MN"),
            ("LAUCN203", 1, "single", "Lake", "MN"),
            ("LAUCN303", 0, "unmatched", None, None),
        ],
    )
