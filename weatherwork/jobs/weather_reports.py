"""Reports on station temperatures, climate regions and daily weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.jobs.output import Output
from weatherwork.operators.kmeans import DEFAULT_SEED
from weatherwork.plans import charts, climate, daily, nearby, regions, temperatures
from weatherwork.session import run_concurrently
from weatherwork.sources.lines import LINE_POSITION, read_lines
from weatherwork.sources.tables import read_as
from weatherwork.sources.weather_files import (
    parse_daily_weather,
    parse_observations,
    parse_stations,
)
from weatherwork.workspace import checkpoint


def station_temperatures(
    spark: SparkSession, observations: str, stations: str, output: str
) -> DataFrame:
    """Compute each station's mean Fahrenheit temperature and world map colour from raw files."""
    readings_df = parse_observations(read_lines(spark, observations)).records
    parsed_stations = parse_stations(
        read_lines(spark, stations), require_elevation=False
    )
    means_df = temperatures.station_temperatures(readings_df, parsed_stations.records)

    out = Output(spark, output)
    out.publish(
        station_temperatures=charts.with_rgb(
            means_df, "tave", charts.TEMPERATURE_COLORS
        ),
        rejected=parsed_stations.rejected,
    )
    out.report_rejected()
    out.preview("station_temperatures")
    return out.read("station_temperatures")


def station_temperatures_sql(
    spark: SparkSession, observations: str, stations: str, output: str
) -> DataFrame:
    """Compute each station's mean Fahrenheit temperature from stored tables using Spark SQL.

    The inputs remain registered as the temporary views `observations` and `stations`.
    """
    for name, path in {"observations": observations, "stations": stations}.items():
        read_as(spark, path, name, unneeded=["received_at"]).createOrReplaceTempView(
            name
        )

    out = Output(spark, output)
    out.publish(
        station_temperatures=spark.sql(temperatures.STATION_TEMPERATURES_STATEMENT)
    )
    means_df = out.read("station_temperatures")
    out.publish(map_points=charts.temperature_map(means_df))
    out.preview("station_temperatures")
    return means_df


def screen_readings(
    spark: SparkSession, observations: str, stations: str, output: str
) -> DataFrame:
    """Validate stored highs and lows against nearby stations and quarantine suspect readings.

    The remaining readings are written to `observations`, a valid input for the temperature jobs.
    """
    readings_df = read_as(spark, observations, "observations")
    flagged_df = checkpoint(
        nearby.flag_outlier_readings(readings_df, read_as(spark, stations, "stations"))
    )
    is_suspect = F.col("status").isin(nearby.OUTLIER, nearby.INVERTED)
    Output(spark, output).publish(
        observations=flagged_df.where(~is_suspect).select(readings_df.columns),
        suspect=flagged_df.where(is_suspect),
    )
    return flagged_df.drop("received_at")


def climate_regions(
    spark: SparkSession,
    observations: str,
    stations: str,
    output: str,
    k: int = regions.REGIONS,
    seed: int = DEFAULT_SEED,
    list_members: bool = False,
) -> DataFrame:
    """Cluster stations and profile each cluster's climate from observation and station files."""
    readings_df = parse_observations(read_lines(spark, observations)).records
    parsed_stations = parse_stations(read_lines(spark, stations))

    out = Output(spark, output)
    # Clustering runs many short jobs that leave cores idle, so aggregate the readings concurrently.
    sums_df, *_ = run_concurrently(
        spark,
        lambda: checkpoint(climate.station_sums(readings_df)),
        lambda: out.publish(
            labelled_stations=regions.cluster_stations(parsed_stations.records, k, seed)
        ),
        lambda: out.publish(rejected=parsed_stations.rejected),
    )
    labelled_df = out.read("labelled_stations")
    out.publish(
        profiles=climate.region_profiles(sums_df, labelled_df, list_members),
        map_points=charts.cluster_map(labelled_df),
    )
    out.report_rejected()
    out.preview("labelled_stations", "profiles")
    return out.read("profiles")


def daily_weather(
    spark: SparkSession, days: str, output: str, rain_min: float = daily.RAINY_INCHES
) -> DataFrame:
    """Summarise temperature, rain and spread from daily weather files, and write chart tables."""
    parsed = parse_daily_weather(read_lines(spark, days))

    out = Output(spark, output)
    out.publish(days=parsed.records, rejected=parsed.rejected)
    sort_orders = {
        "monthly_means": ["month"],
        "yearly_means": ["year"],
        "histogram": ["bin"],
    }
    out.publish(sort_orders, **daily.build_report_tables(out.read("days"), rain_min))
    out.report_rejected()
    out.preview("summary", "hottest_days")
    return out.read("summary")


def rain_scatter(spark: SparkSession, days: str, output: str) -> DataFrame:
    """Build scatter plot data of highs by day of year, coloured by rain, from daily files."""
    parsed = parse_daily_weather(read_lines(spark, days), header_marker=None)
    points_df = charts.rain_scatter(parsed.accepted, tie_break=LINE_POSITION)

    out = Output(spark, output)
    out.publish({"points": ["draw_order"]}, points=points_df, rejected=parsed.rejected)
    out.report_rejected()
    return points_df
