"""Expressions for parsing labour series IDs and period codes.

An ID consists of a three-letter prefix, an area code and a two-digit measure code, e.g.
`LAU` `CN9010000967000` `03`. An area code starts with the area type and a state code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherwork.functions.text import characters, strip_ends, to_integer

# Series ID suffixes (measure codes).
RATE = "03"
UNEMPLOYED = "04"
EMPLOYED = "05"
LABOR_FORCE = "06"

# ID prefixes for series that are not seasonally adjusted, and for their county-level subset.
UNADJUSTED = "LAU"
COUNTY = "LAUCN"

MONTHLY_PERIODS = [f"M{month:02d}" for month in range(1, 13)]
ANNUAL_PERIOD = "M13"


def is_rate(series_id: Column) -> Column:
    """Return whether the series is an unemployment rate."""
    return series_id.endswith(RATE)


def is_county_rate(series_id: Column) -> Column:
    """Return whether the series is a county's unadjusted unemployment rate."""
    return series_id.startswith(COUNTY) & is_rate(series_id)


def area_code(series_id: Column) -> Column:
    """Extract the area code from the series ID."""
    return strip_ends(series_id, 3, 2)


def area_type(series_id: Column) -> Column:
    """Extract the area type: CN for a county, CT for a city, MT for a metro area."""
    return characters(series_id, 4, 5)


def state_code(series_id: Column) -> Column:
    """Extract the three-digit state code from the series ID."""
    return characters(series_id, 6, 8)


def period_number(period: Column) -> Column:
    """Parse the integer after the period's letter (10 for M10), or return null if there is none."""
    return to_integer(strip_ends(period, 1, 0))


def valid_period_or_null(period: Column) -> Column:
    """Return the period if it is a monthly or annual code, otherwise null."""
    return F.when(period.isin(*MONTHLY_PERIODS, ANNUAL_PERIOD), period)
