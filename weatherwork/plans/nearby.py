"""Spatial interpolation and outlier detection using same-day readings from nearby stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.functions.geo import POSITION_COLS, has_position
from weatherwork.operators.extremes import get_last_row_per_key
from weatherwork.operators.joins import lookup_join, repartition_by_row_count
from weatherwork.operators.neighbours import (
    leave_one_out_median,
    knn_join,
    inverse_distance_means,
)
from weatherwork.plans.counties import COUNTY, centroids
from weatherwork.plans.readings import (
    HIGH,
    LOW,
    RAIN,
    READING_KEY,
    STATION_DAY,
    when_measure,
    filter_valid_readings,
)
from weatherwork.workspace import checkpoint, checkpoint_to_parquet

NEIGHBOURS = 5
MIN_NEIGHBOURS = 3
# Distances are clamped to this minimum, in degrees, to cap the weight of very close stations.
MIN_DISTANCE = 0.001
# Outlier threshold for the difference between a reading's anomaly and its neighbours', in tenths of °C.
MAX_DEPARTURE = 100 + 1e-9

OK = "ok"
UNCHECKED = "unchecked"
INVERTED = "inverted"
OUTLIER = "outlier"
DAY_MEASURE = ["date", "measure"]


def interpolate_county_weather(
    zip_codes: DataFrame, stations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Interpolate daily county highs, lows and rain by inverse-square weighting of the nearest stations.

    Each county gets a row for every date on which any station with coordinates reported.
    """
    counties = checkpoint(
        repartition_by_row_count(
            centroids(zip_codes).select(*COUNTY, *POSITION_COLS).dropna(), COUNTY
        )
    )
    readings = checkpoint_to_parquet(
        _get_latest_readings(observations, HIGH, LOW, RAIN).drop("received_at"),
        "readings",
    )
    sites = checkpoint_to_parquet(
        lookup_join(readings, _placed(stations), ["sid"]), "sites"
    )
    # The array stays small because it has only one entry per distinct date.
    dates = sites.agg(F.collect_set("date")).scalar()
    county_dates = counties.withColumn("dates", dates).withColumn(
        "date", F.explode("dates")
    )
    measure_by_column = {"tmax": HIGH, "tmin": LOW, "precip": RAIN}
    weighted_means = inverse_distance_means(
        "value", "measure", measure_by_column, MIN_DISTANCE
    )
    weather = knn_join(
        county_dates.drop("dates"),
        sites,
        ["date"],
        "sid",
        NEIGHBOURS,
        summary=weighted_means,
    )
    return weather.drop(*POSITION_COLS)


def flag_outlier_readings(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the latest highs and lows with their `anomaly`, `neighbour_anomaly` and `status`.

    The anomaly is the difference from the station's monthly median. Readings are first
    deduplicated by station, date and measure, which bounds every window partition.
    """
    month_window = Window.partitionBy("sid", "measure", F.trunc("date", "month"))
    low, high = (
        F.max(when_measure(measure)).over(Window.partitionBy(STATION_DAY))
        for measure in (LOW, HIGH)
    )
    readings = checkpoint_to_parquet(
        repartition_by_row_count(
            _get_latest_readings(observations, HIGH, LOW), ["sid"], observations.count()
        )
        .join(_placed(stations), "sid", "left")
        .withColumn("anomaly", F.col("value") - F.median("value").over(month_window))
        .withColumn("is_inverted", low > high),
        "anomalies",
    )
    geolocated = readings.where(has_position())
    sites = geolocated.select(*DAY_MEASURE, *POSITION_COLS, "sid", "anomaly")
    median = leave_one_out_median(
        "anomaly", "neighbour_anomaly", "sid", MIN_NEIGHBOURS, NEIGHBOURS
    )
    # Request one extra neighbour, since the results usually include the station itself.
    with_neighbours = knn_join(
        geolocated, sites, DAY_MEASURE, "sid", NEIGHBOURS + 1, summary=median
    )
    neighbour_anomaly = F.col("neighbour_anomaly")
    status = (
        F.when(F.abs(F.col("anomaly") - neighbour_anomaly) > MAX_DEPARTURE, OUTLIER)
        .when(F.col("is_inverted"), INVERTED)
        .when(neighbour_anomaly.isNull(), UNCHECKED)
        .otherwise(OK)
    )
    return with_neighbours.unionByName(
        readings.where(~has_position()), allowMissingColumns=True
    ).select(
        *READING_KEY,
        "value",
        "received_at",
        "anomaly",
        neighbour_anomaly,
        status.alias("status")
    )


def _get_latest_readings(observations: DataFrame, *measures: str) -> DataFrame:
    return get_last_row_per_key(
        filter_valid_readings(observations, *measures),
        READING_KEY,
        ["received_at", "value"],
    )


def _placed(stations: DataFrame) -> DataFrame:
    return stations.where(has_position()).select("sid", *POSITION_COLS)
