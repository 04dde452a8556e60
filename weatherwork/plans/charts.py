"""Data preparation for charts. Rendering is left to downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.colors import (
    BLACK,
    BLUE,
    GREEN,
    RED,
    ColorScale,
    color_channels,
)
from weatherwork.operators.ordering import add_row_numbers

# Colour stops: degrees Fahrenheit, percent unemployed, inches of rain, cluster number.
TEMPERATURE_COLORS = {0: BLUE, 50: GREEN, 100: RED}
UNEMPLOYMENT_COLORS = {0: BLUE, 4: GREEN, 8: RED}
RAIN_COLORS = {0: BLACK, 1: GREEN, 10: BLUE}
CLUSTER_COLORS = {0: BLUE, 1000: RED, 2000: GREEN}


def with_rgb(df: DataFrame, value_col: str, scale: ColorScale) -> DataFrame:
    """Map `value_col` to a colour on `scale` and add it as `r`, `g` and `b` columns."""
    return df.select("*", *color_channels(F.col(value_col), scale))


def map_points(
    df: DataFrame, label_cols: list[str], value_cols: list[str], scale: ColorScale
) -> DataFrame:
    """Convert rows to points at (`x`, `y`) = (lon, lat), coloured by the first of `value_cols`."""
    points = df.select(
        *label_cols, F.col("lon").alias("x"), F.col("lat").alias("y"), *value_cols
    )
    return with_rgb(points, value_cols[0], scale)


def temperature_map(temperatures: DataFrame) -> DataFrame:
    """Return station map points coloured by mean temperature."""
    return map_points(temperatures, ["sid"], ["tave"], TEMPERATURE_COLORS)


def unemployment_map(geocoded_rates: DataFrame) -> DataFrame:
    """Return county map points coloured by unemployment rate."""
    return map_points(
        geocoded_rates, ["id", "county", "state"], ["value"], UNEMPLOYMENT_COLORS
    )


def cluster_map(labelled_stations: DataFrame) -> DataFrame:
    """Return station map points coloured by cluster."""
    value_cols = ["cluster", "centre_lat", "centre_lon"]
    return map_points(labelled_stations, ["sid"], value_cols, CLUSTER_COLORS)


def monthly_series(monthly_means: DataFrame) -> DataFrame:
    """Unpivot mean highs (red) and mean lows (blue) into two series, each ordered by month."""
    return (
        monthly_means.withColumnsRenamed(
            {"month": "x", "avg_tmax": "high", "avg_tmin": "low"}
        )
        .unpivot(["x", "n_days"], ["high", "low"], "series", "y")
        .withColumn("color", F.when(F.col("series") == "high", "red").otherwise("blue"))
        .select("series", "x", "y", "n_days", "color")
        .orderBy("series", "x")
    )


def rain_scatter(daily_weather: DataFrame, tie_break: list[str]) -> DataFrame:
    """Return scatter points of highs by day of year, ordered so the wettest days are drawn last.

    Days with unknown precipitation are excluded. The `tie_break` columns uniquely
    identify a day and order days with equal precipitation.
    """
    points = (
        daily_weather.where(F.col("precip") >= 0)
        .select("doy", "tmax", "precip", *tie_break)
        .withColumnsRenamed({"doy": "x", "tmax": "y", "precip": "value"})
    )
    ordered = add_row_numbers(points, ["value", *tie_break], "draw_order")
    return with_rgb(
        ordered.select("draw_order", "x", "y", "value"), "value", RAIN_COLORS
    )
