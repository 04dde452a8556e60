"""Layouts and parsers for observation, station and daily weather files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.text import (
    is_blank,
    non_empty,
    to_compact_date,
    to_integer,
    to_number,
    to_number_or,
)
from weatherwork.sources.layout import (
    Field,
    Layout,
    ParseResult,
    as_written,
    delimited,
    fixed_width,
    skip_headers,
)

# First and last character positions of sid, lat, lon, elev and name in a station line.
STATION_FIELD_RANGES = ((1, 11), (13, 20), (22, 30), (32, 37), (42, 71))

# For daily files: the header marker, the missing-value marker,
# and the sentinel for unknown precipitation or snow amounts.
DAILY_HEADER = "Day"
DAILY_MISSING = "."
UNKNOWN_AMOUNT = -1.0

DAILY_LAYOUT = Layout(
    delimited(","),
    Field("day", 1, to_integer, required=True),
    Field("doy", 2, to_integer, required=True),
    Field("month", 3, to_integer, required=True),
    Field("year", 5, to_integer, required=True),
    Field("precip", 6, partial(to_number_or, default=UNKNOWN_AMOUNT)),
    Field("snow", 7, partial(to_number_or, default=UNKNOWN_AMOUNT)),
    Field("tave", 8, to_number, required=True, missing_marker=DAILY_MISSING),
    Field("tmax", 9, to_number, required=True, missing_marker=DAILY_MISSING),
    Field("tmin", 10, to_number, required=True, missing_marker=DAILY_MISSING),
)


def build_observation_layout(require_key: bool = False) -> Layout:
    """Build the layout for headerless CSV readings, ignoring trailing flags and time of day."""
    return Layout(
        delimited(","),
        Field("sid", 1, non_empty, required=require_key),
        Field("date", 2, to_compact_date, required=require_key),
        Field("measure", 3, non_empty, required=require_key),
        Field("value", 4, to_number),
    )


def build_station_layout(require_elevation: bool = True) -> Layout:
    """Build the layout for headerless fixed-width station files."""
    return Layout(
        fixed_width(*STATION_FIELD_RANGES),
        Field("sid", 1, as_written),
        Field("lat", 2, to_number, required=True),
        Field("lon", 3, to_number, required=True),
        Field("elev", 4, to_number, required=require_elevation),
        Field("name", 5, as_written),
    )


def parse_observations(lines: DataFrame, require_key: bool = False) -> ParseResult:
    """Parse one reading per non-blank line, setting only the invalid fields to null.

    With `require_key`, lines missing a station, date or measure are rejected.
    """
    return build_observation_layout(require_key).parse(
        lines.where(~is_blank(F.col("line")))
    )


def parse_stations(lines: DataFrame, require_elevation: bool = True) -> ParseResult:
    """Parse stations, requiring numeric coordinates and, optionally, a numeric elevation."""
    return build_station_layout(require_elevation).parse(lines)


def parse_daily_weather(
    lines: DataFrame, header_marker: str | None = DAILY_HEADER
) -> ParseResult:
    """Parse daily weather records, requiring integer date fields and all three temperatures.

    Any line containing `header_marker` is skipped as a header. If it is None, the first
    line of each file is skipped instead.
    """
    return DAILY_LAYOUT.parse(skip_headers(lines, header_marker))


def site_from_file_name() -> Column:
    """Derive a daily weather file's site by stripping the `.csv` suffix from `file_name`."""
    return F.regexp_replace("file_name", r"\.csv\z", "")
