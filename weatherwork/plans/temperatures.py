"""Station temperature aggregations from highs and lows stored as separate readings."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.geo import has_position, grid_cell
from weatherwork.functions.units import to_fahrenheit, midpoint_fahrenheit
from weatherwork.operators.extremes import get_max_rows
from weatherwork.operators.joins import lookup_join, skew_join
from weatherwork.operators.moments import (
    has_unique_plane_fit,
    fit_plane,
    moments,
    plane_rmse,
)
from weatherwork.operators.ordering import first_rows
from weatherwork.plans.readings import (
    HIGH,
    LOW,
    READING_KEY,
    STATION_DAY,
    has_complete_key,
    is_measure,
    when_measure,
    filter_valid_readings,
)
from weatherwork.session import run_concurrently

UNKNOWN_ELEVATION = -999.9
WORKING_SET_ROWS = 1_000_000

# Spark SQL equivalent of `station_temperatures`. Requires `observations` and `stations` views.
STATION_TEMPERATURES_STATEMENT = """
    SELECT sid, tave, lat, lon, name
    FROM (
        SELECT sid, try_divide(sum(pairs * ((high + low) / 20 * 1.8D + 32)), sum(pairs)) AS tave
        FROM (
            SELECT sid,
                   avg(value) FILTER (WHERE measure = 'TMAX') AS high,
                   avg(value) FILTER (WHERE measure = 'TMIN') AS low,
                   double(count(value) FILTER (WHERE measure = 'TMAX'))
                       * count(value) FILTER (WHERE measure = 'TMIN') AS pairs
            FROM observations
            WHERE measure IN ('TMAX', 'TMIN') AND date IS NOT NULL
            GROUP BY sid, date
            HAVING any(measure = 'TMAX') AND any(measure = 'TMIN')
        )
        GROUP BY sid
    )
    JOIN stations USING (sid)
"""


def select_measure(
    observations: DataFrame, measure: str, value_alias: str
) -> DataFrame:
    """Select station, date and value for one measure, renaming the value to `value_alias`."""
    readings = observations.where(is_measure(measure) & has_complete_key())
    return readings.select(*STATION_DAY, F.col("value").alias(value_alias))


def daily_pairs(observations: DataFrame) -> DataFrame:
    """Join highs to lows on station and date, and add each pair's midpoint in Fahrenheit."""
    highs = select_measure(observations, HIGH, "tmax")
    lows = select_measure(observations, LOW, "tmin")
    pairs = skew_join(highs, lows, STATION_DAY)
    return pairs.withColumn("tave", midpoint_fahrenheit(F.col("tmax"), F.col("tmin")))


def station_days(observations: DataFrame) -> DataFrame:
    """Return the pair count and mean `tave` per station and date with both a high and a low.

    The mean over a day's high/low pairs equals the midpoint of its mean high and mean low,
    so the pairs are counted without being materialized.
    """
    high, low = when_measure(HIGH), when_measure(LOW)
    return (
        observations.where(is_measure(HIGH, LOW) & has_complete_key())
        .groupBy(STATION_DAY)
        .agg(
            (F.count(high).cast("double") * F.count(low)).alias("pairs"),
            midpoint_fahrenheit(F.avg(high), F.avg(low)).alias("tave"),
            (F.bool_or(is_measure(HIGH)) & F.bool_or(is_measure(LOW))).alias("paired"),
        )
        .where("paired")
        .drop("paired")
    )


def station_means(observations: DataFrame) -> DataFrame:
    """Average `tave` over each station's high/low pairs; null if no pair has both values."""
    weighted_mean = F.try_divide(F.sum(F.col("pairs") * F.col("tave")), F.sum("pairs"))
    return station_days(observations).groupBy("sid").agg(weighted_mean.alias("tave"))


def station_temperatures(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return mean temperature, coordinates and name for the `stations` with a high/low pair."""
    station_metadata = stations.select("sid", "lat", "lon", "name")
    joined = lookup_join(station_metadata, station_means(observations), ["sid"])
    return joined.select("sid", "tave", "lat", "lon", "name")


def temperature_grid(
    observations: DataFrame, stations: DataFrame, degrees: int = 1
) -> DataFrame:
    """Aggregate station temperatures by grid cell, weighting all stations equally."""
    station_temps = station_temperatures(
        filter_valid_readings(observations, HIGH, LOW), stations.where(has_position())
    )
    return station_temps.groupBy(grid_cell(degrees)).agg(
        F.count("*").alias("n_stations"),
        F.avg("tave").alias("tave"),
        F.min("tave").alias("tave_min"),
        F.max("tave").alias("tave_max"),
    )


def fit_temperature_model(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the least-squares fit of station temperature on |lat| and elevation as one row."""
    valid_stations = stations.where(
        F.col("lat").isNotNull() & (F.col("elev") != UNKNOWN_ELEVATION)
    )
    stats, plane = F.col("m"), F.col("plane")
    return (
        station_means(filter_valid_readings(observations, HIGH, LOW))
        .join(valid_stations, "sid")
        .agg(moments(u=F.abs("lat"), v=F.col("elev"), y=F.col("tave")).alias("m"))
        .withColumn("plane", F.when(has_unique_plane_fit(stats), fit_plane(stats)))
        .withColumn("rmse", plane_rmse(plane, stats))
        .select(
            stats["n"].alias("n_stations"),
            plane["c"].alias("intercept"),
            plane["a"].alias("per_degree"),
            plane["b"].alias("per_metre"),
            "rmse",
            (1 - F.try_divide(F.col("rmse") ** 2, stats["cov_y_y"])).alias("r2"),
        )
    )


def monthly_temperatures(observations: DataFrame) -> DataFrame:
    """Return each station's mean high and mean low by calendar month, in Fahrenheit."""
    return (
        filter_valid_readings(observations, HIGH, LOW)
        .groupBy("sid", F.month("date").alias("month"))
        .agg(
            F.count(when_measure(HIGH)).alias("n_high"),
            F.count(when_measure(LOW)).alias("n_low"),
            to_fahrenheit(F.avg(when_measure(HIGH))).alias("avg_high"),
            to_fahrenheit(F.avg(when_measure(LOW))).alias("avg_low"),
        )
    )


def hottest_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations with each date's maximum high, including any not in `stations`."""
    highs = select_measure(observations, HIGH, "tmax")
    max_highs = get_max_rows(highs, "tmax", per=["date"]).distinct()
    return max_highs.join(stations, "sid", "left").select(
        "date", "sid", "tmax", "lat", "lon", "name"
    )


def working_set(observations: DataFrame, max_rows: int = WORKING_SET_ROWS) -> DataFrame:
    """Limit highs and lows to the first `max_rows` of each by station, date and value."""
    readings = observations.select(*READING_KEY, "value").where(is_measure(HIGH, LOW))
    counts = readings.groupBy("measure").count().where(F.col("count") > max_rows)
    measures_over_limit = [row.measure for row in counts.collect()]
    truncated_dfs = run_concurrently(
        observations.sparkSession,
        *(
            partial(first_rows, readings.where(is_measure(measure)), max_rows)
            for measure in measures_over_limit
        ),
    )
    return reduce(
        DataFrame.union,
        truncated_dfs,
        readings.where(~is_measure(*measures_over_limit)),
    )
