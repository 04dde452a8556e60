"""Layouts and parsers for labor statistics and ZIP code files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.series import valid_period_or_null, period_number
from weatherwork.functions.text import is_blank, non_empty, to_integer, to_number
from weatherwork.sources.layout import (
    Field,
    Layout,
    ParseResult,
    as_written,
    delimited,
    quoted_csv,
    skip_headers,
)

# Substrings that identify header lines in area, series and state files.
AREA_HEADER = "area_type"
SERIES_HEADER = "area_code"
STATE_HEADER = "year"

AREA_LAYOUT = Layout(
    delimited("\t"),
    Field("code", 2, F.trim, required=True),
    Field("text", 3, F.trim, required=True),
)

SERIES_LAYOUT = Layout(
    delimited("\t"),
    Field("id", 1, F.trim, required=True),
    Field("area", 3, F.trim, required=True),
    Field("measure", 4, F.trim, required=True),
    Field("title", 7, F.trim, required=True),
)

STATE_LAYOUT = Layout(
    delimited("\t"),
    Field("id", 1, F.trim, required=True),
    Field("year", 2, to_integer, required=True),
    Field("period", 3, lambda text: period_number(F.trim(text)), required=True),
    Field("value", 4, to_number, required=True),
)

RELEASE_LAYOUT = Layout(
    delimited("\t"),
    Field("id", 1, F.trim, required=True),
    Field("year", 2, to_integer, required=True),
    Field("period", 3, lambda text: valid_period_or_null(F.trim(text)), required=True),
    Field("value", 4, to_number, required=True),
)

COUNTY_LAYOUT = Layout(
    delimited("\t"),
    Field("id", 1, lambda text: F.trim(non_empty(text))),
    Field("year", 2, to_integer),
    Field("period", 3, non_empty),
    Field("value", 4, to_number),
)

ZIP_LAYOUT = Layout(
    quoted_csv,
    Field("zip_code", 1, as_written),
    Field("lat", 2, to_number),
    Field("lon", 3, to_number),
    Field("city", 4, as_written),
    Field("state", 5, as_written),
    Field("county", 6, as_written),
)


def parse_areas(lines: DataFrame) -> ParseResult:
    """Parse the code and name of each area."""
    return AREA_LAYOUT.parse(skip_headers(lines, AREA_HEADER))


def parse_series(lines: DataFrame) -> ParseResult:
    """Parse the time series catalog."""
    return SERIES_LAYOUT.parse(skip_headers(lines, SERIES_HEADER))


def parse_state_records(
    lines: DataFrame, with_period_text: bool = False
) -> ParseResult:
    """Parse state files, rejecting lines with a missing or invalid field.

    The period is parsed as a number; `with_period_text` also includes it as a string.
    """
    period_text = Field("period_text", 3, F.trim)
    layout = STATE_LAYOUT.plus(period_text) if with_period_text else STATE_LAYOUT
    return layout.parse(skip_headers(lines, STATE_HEADER))


def parse_release(lines: DataFrame) -> ParseResult:
    """Parse state files into the stored labor data format, with periods M01 to M13."""
    return RELEASE_LAYOUT.parse(lines)


def parse_county_records(lines: DataFrame) -> ParseResult:
    """Parse one county record per non-blank data line. Invalid fields become null."""
    return COUNTY_LAYOUT.parse(_get_data_lines(lines))


def parse_zip_codes(lines: DataFrame) -> ParseResult:
    """Parse one ZIP code per non-blank data line. Invalid fields become null."""
    return ZIP_LAYOUT.parse(_get_data_lines(lines))


def _get_data_lines(lines: DataFrame) -> DataFrame:
    return skip_headers(lines, marker=None).where(~is_blank(F.col("line")))
