"""Run load jobs on a data directory's raw line archives. Each reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.jobs import loads
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import table_path
from weatherwork.workspace import make_unique_path


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observation files into a typed table partitioned by year."""
    input_path = table_path(data_dir, "observation_lines")
    return loads.load_observations(spark, input_path, make_unique_path(spark, "load"))


LOAD_OBSERVATIONS_SQL = (
    f"SELECT sid, date, measure, value FROM {sql.OBSERVATION_RECORDS}"
)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fixed-width station files into a typed table."""
    input_path = table_path(data_dir, "station_lines")
    return loads.load_stations(spark, input_path, make_unique_path(spark, "load"))


LOAD_STATIONS_SQL = f"""
    SELECT sid, lat, lon, elev, name FROM {sql.STATION_RECORDS} WHERE elev IS NOT NULL
"""


def load_daily_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily weather files into one typed table, dropping rows missing any temperature."""
    return loads.load_days(
        spark, table_path(data_dir, "daily_lines"), make_unique_path(spark, "load")
    )


LOAD_DAILY_TEMPS_SQL = f"SELECT * EXCLUDE (line_no) FROM {sql.DAILY_RECORDS}"


def load_labor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-state labor files into one typed table with numeric periods."""
    return loads.load_figures(
        spark, table_path(data_dir, "labor_lines"), make_unique_path(spark, "load")
    )


LOAD_LABOR_DATA_SQL = f"SELECT * FROM {sql.STATE_RECORDS}"


def load_labor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load area and series files into two lookup tables and return their union."""
    input_path = table_path(data_dir, "labor_lines")
    return loads.load_catalog(
        spark,
        areas=input_path,
        series=input_path,
        output=make_unique_path(spark, "load"),
    )


LOAD_LABOR_CATALOG_SQL = f"""
    SELECT 'series' AS kind, id, area, measure, title AS label FROM {sql.SERIES_RECORDS}
    UNION ALL
    SELECT 'area', code, NULL, NULL, text FROM {sql.AREA_RECORDS}
"""


def load_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quoted ZIP code CSV files into a typed table."""
    return loads.load_zip_codes(
        spark, table_path(data_dir, "zip_lines"), make_unique_path(spark, "load")
    )


LOAD_ZIP_CODES_SQL = f"SELECT * FROM {sql.ZIP_RECORDS}"
