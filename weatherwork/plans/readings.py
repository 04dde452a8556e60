"""Shared constants and filters for station observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measures: daily high and low in tenths of °C, and precipitation in tenths of a millimetre.
HIGH = "TMAX"
LOW = "TMIN"
RAIN = "PRCP"

# Minimum readings per measure for station or region climate statistics.
MIN_READINGS = {HIGH: 20, LOW: 20, RAIN: 3}

STATION_DAY = ["sid", "date"]
READING_KEY = ["sid", "date", "measure"]


def is_measure(*measures: str) -> Column:
    """Return whether the `measure` column exactly matches one of `measures`."""
    return F.col("measure").isin(*measures)


def when_measure(measure: str, column: str = "value") -> Column:
    """Return `column` for rows matching `measure`, otherwise null, for conditional aggregation."""
    return F.when(is_measure(measure), F.col(column))


def filter_valid_readings(observations: DataFrame, *measures: str) -> DataFrame:
    """Keep readings of the given measures with a non-null station id, date and value."""
    return observations.where(
        is_measure(*measures) & has_complete_key() & F.col("value").isNotNull()
    )


def has_complete_key() -> Column:
    """Return whether the station id, date and measure are all non-null."""
    sid, date, measure = map(F.col, READING_KEY)
    return sid.isNotNull() & date.isNotNull() & measure.isNotNull()


def has_min_readings(n_highs: Column, n_lows: Column, n_rain: Column) -> Column:
    """Return whether all three counts meet their `MIN_READINGS` thresholds."""
    return (
        (n_highs >= MIN_READINGS[HIGH])
        & (n_lows >= MIN_READINGS[LOW])
        & (n_rain >= MIN_READINGS[RAIN])
    )
