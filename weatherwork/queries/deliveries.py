"""Queries to inspect the lines, fields and records of raw input files without ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.queries import sql_parts as sql
from weatherwork.sources import labor_files, weather_files
from weatherwork.sources.layout import MISSING_VALUE, skip_headers
from weatherwork.sources.lines import LINE_POSITION, read_archive


def daily_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of daily weather files, dropping headers wherever they appear."""
    return skip_headers(
        read_archive(spark, data_dir, "daily_lines"), weather_files.DAILY_HEADER
    )


DAILY_DATA_LINES_SQL = "SELECT * FROM daily_lines WHERE NOT contains(line, 'Day')"


def daily_lines_without_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data lines with no temperature marked as missing."""
    lines = weather_files.parse_daily_weather(
        read_archive(spark, data_dir, "daily_lines")
    ).lines
    return lines.where(~F.col("reason").eqNullSafe(MISSING_VALUE)).select(
        *LINE_POSITION, "line"
    )


DAILY_LINES_WITHOUT_GAPS_SQL = f"""
    SELECT * EXCLUDE (f) FROM (SELECT *, string_split(line, ',') AS f FROM ({DAILY_DATA_LINES_SQL}))
    WHERE len(f) < 10 OR '.' NOT IN (f[8], f[9], f[10])
"""


def daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse precipitation and snow from each daily data line, using -1 for non-numeric values."""
    lines = weather_files.parse_daily_weather(
        read_archive(spark, data_dir, "daily_lines")
    ).lines
    return lines.select(*LINE_POSITION, "precip", "snow")


DAILY_AMOUNTS_SQL = f"""
    SELECT file_name, line_no, coalesce({sql.parse_double("f[6]")}, -1) AS precip,
           coalesce({sql.parse_double("f[7]")}, -1) AS snow
    FROM (SELECT *, string_split(line, ',') AS f FROM ({DAILY_DATA_LINES_SQL}))
"""


def daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse daily weather files into typed records."""
    return weather_files.parse_daily_weather(
        read_archive(spark, data_dir, "daily_lines")
    ).records


DAILY_RECORDS_SQL = f"SELECT * EXCLUDE (file_name, line_no) FROM {sql.DAILY_RECORDS}"


def observation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of each observation line, before type conversion."""
    lines = read_archive(spark, data_dir, "observation_lines")
    return weather_files.build_observation_layout().raw_fields(lines)


OBSERVATION_FIELDS_SQL = """
    SELECT file_name, line_no, f[1] AS sid, f[2] AS date, f[3] AS measure, f[4] AS value
    FROM (SELECT *, string_split(line, ',') AS f FROM observation_lines)
"""


def observation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse observation files into typed records."""
    lines = read_archive(spark, data_dir, "observation_lines")
    return weather_files.parse_observations(lines).records


OBSERVATION_RECORDS_SQL = (
    f"SELECT sid, date, measure, value FROM {sql.OBSERVATION_RECORDS}"
)


def observation_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation file's date range and count of readings without a parseable date."""
    lines = read_archive(spark, data_dir, "observation_lines")
    by_file = weather_files.parse_observations(lines).accepted.groupBy("file_name")
    return by_file.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("date").isNull()).alias("n_undated"),
    )


OBSERVATION_FILE_DATES_SQL = f"""
    SELECT file_name, min(date) AS first_date, max(date) AS last_date,
           count(*) - count(date) AS n_undated
    FROM {sql.OBSERVATION_RECORDS} GROUP BY file_name
"""


def station_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fixed-width fields of each station line, before type conversion."""
    return weather_files.build_station_layout().raw_fields(
        read_archive(spark, data_dir, "station_lines")
    )


STATION_FIELDS_SQL = """
    SELECT file_name, line_no, line[1:11] AS sid, line[13:20] AS lat, line[22:30] AS lon,
           line[32:37] AS elev, line[42:71] AS name
    FROM station_lines
"""


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse station files into records. Coordinates are required; elevation is optional."""
    lines = read_archive(spark, data_dir, "station_lines")
    return weather_files.parse_stations(lines, require_elevation=False).records


STATION_RECORDS_SQL = f"SELECT sid, lat, lon, elev, name FROM {sql.STATION_RECORDS}"


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed names from the station files for use as labels."""
    return station_records(spark, data_dir).select("sid", F.trim("name").alias("name"))


STATION_NAMES_SQL = f"SELECT sid, trim(name, ' ') AS name FROM {sql.STATION_RECORDS}"


def area_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labor area files into records."""
    return labor_files.parse_areas(
        read_archive(spark, data_dir, "labor_lines", "area")
    ).records


AREA_RECORDS_SQL = f"SELECT * FROM {sql.AREA_RECORDS}"


def series_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labor series files into catalog records."""
    return labor_files.parse_series(
        read_archive(spark, data_dir, "labor_lines", "series")
    ).records


SERIES_RECORDS_SQL = f"SELECT * FROM {sql.SERIES_RECORDS}"


def state_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year and value from each state file data line, using null for malformed values."""
    lines = read_archive(spark, data_dir, "labor_lines", "state")
    return labor_files.parse_state_records(lines).lines.select(
        *LINE_POSITION, "year", "value"
    )


STATE_LINE_NUMBERS_SQL = f"""
    SELECT file_name, line_no, {sql.parse_integer("f[2]")} AS year, {sql.parse_double("f[4]")} AS value
    FROM {sql.labor_fields("state", "NOT contains(line, 'year')")}
"""


def state_figure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse state labor files into records with numeric periods, dropping malformed lines."""
    lines = read_archive(spark, data_dir, "labor_lines", "state")
    return labor_files.parse_state_records(lines).records


STATE_FIGURE_RECORDS_SQL = f"SELECT * FROM {sql.STATE_RECORDS}"


def county_figure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse county labor files into records with string periods and null for malformed fields."""
    lines = read_archive(spark, data_dir, "labor_lines", "county")
    return labor_files.parse_county_records(lines).records


COUNTY_FIGURE_RECORDS_SQL = f"SELECT * FROM {sql.COUNTY_RECORDS}"


def zip_code_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ZIP code files into records."""
    return labor_files.parse_zip_codes(
        read_archive(spark, data_dir, "zip_lines")
    ).records


ZIP_CODE_RECORDS_SQL = f"SELECT * FROM {sql.ZIP_RECORDS}"
