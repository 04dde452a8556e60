"""Jobs that load raw files into typed tables. Reruns overwrite, so they add no duplicates.

Each table has the columns of its stored counterpart, so every analysis and merge accepts it.
All rows of a load share one ingestion time: the ISO timestamp `received_at` (default: now).
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.jobs.output import Output
from weatherwork.sources.labor_files import (
    parse_areas,
    parse_series,
    parse_state_records,
    parse_zip_codes,
)
from weatherwork.sources.lines import read_lines_without_headers, read_lines
from weatherwork.sources.weather_files import (
    parse_daily_weather,
    parse_observations,
    parse_stations,
    site_from_file_name,
)


def load_observations(
    spark: SparkSession, files: str, output: str, received_at: str = ""
) -> DataFrame:
    """Load observation files into a table partitioned by `year` (null for undated readings)."""
    readings_df = parse_observations(read_lines(spark, files)).records
    table = Output(spark, output).table("observations")
    extra_cols = {
        "received_at": _resolve_received_at(received_at),
        "year": F.year("date"),
    }
    table.replace(readings_df.withColumns(extra_cols), "year")
    return table.read().select(readings_df.columns)


def load_stations(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load fixed-width station files, rejecting lines whose numeric fields can't be parsed."""
    parsed = parse_stations(read_lines(spark, files))
    out = Output(spark, output)
    out.publish(stations=parsed.records, rejected=parsed.rejected)
    return out.read("stations")


def load_days(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load daily weather files, each named for its site, dropping days that lack a temperature."""
    parsed = parse_daily_weather(read_lines(spark, files))
    days_df = parsed.accepted.drop("line_no")
    out = Output(spark, output)
    out.publish(
        days=days_df.withColumn("site", site_from_file_name()), rejected=parsed.rejected
    )
    return out.read("days").select(days_df.columns)


def load_figures(
    spark: SparkSession, files: str, output: str, received_at: str = ""
) -> DataFrame:
    """Load per-state labour files into `figures` and return the rows with numeric periods."""
    parsed = parse_state_records(
        read_lines(spark, files, kind="state"), with_period_text=True
    )
    column_renames = {"period": "period_number", "period_text": "period"}
    figures_df = parsed.records.withColumnsRenamed(column_renames)
    out = Output(spark, output)
    out.publish(
        figures=figures_df.withColumn("received_at", _resolve_received_at(received_at)),
        rejected=parsed.rejected,
    )
    return out.read("figures").select(
        "id", "year", F.col("period_number").alias("period"), "value"
    )


def load_catalog(
    spark: SparkSession, areas: str, series: str, output: str
) -> DataFrame:
    """Load area and series files into two lookup tables and return the union of their entries."""
    parsed_areas = parse_areas(read_lines(spark, areas, kind="area"))
    parsed_series = parse_series(read_lines(spark, series, kind="series"))
    out = Output(spark, output)
    out.publish(
        labor_areas=parsed_areas.records,
        labor_series=parsed_series.records,
        rejected=parsed_areas.rejected.union(parsed_series.rejected),
    )
    series_entries_df = out.read("labor_series").select(
        F.lit("series").alias("kind"),
        "id",
        "area",
        "measure",
        F.col("title").alias("label"),
    )
    area_entries_df = out.read("labor_areas").select(
        F.lit("area").alias("kind"),
        F.col("code").alias("id"),
        F.col("text").alias("label"),
    )
    return series_entries_df.unionByName(area_entries_df, allowMissingColumns=True)


def load_zip_codes(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load quoted ZIP code files; unparseable coordinates become null."""
    out = Output(spark, output)
    out.publish(
        zip_codes=parse_zip_codes(read_lines_without_headers(spark, files)).records
    )
    return out.read("zip_codes")


def _resolve_received_at(received_at: str) -> Column:
    return F.lit(received_at or datetime.now(timezone.utc).isoformat()).cast(
        "timestamp_ntz"
    )
