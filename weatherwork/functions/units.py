"""Temperature unit conversions. Stations report tenths of a degree Celsius."""

from pyspark.sql import Column


def to_fahrenheit(tenths_celsius: Column) -> Column:
    """Convert a reading from tenths of a degree Celsius to degrees Fahrenheit."""
    return tenths_celsius / 10 * 1.8 + 32


def midpoint_fahrenheit(high: Column, low: Column) -> Column:
    """Return the midpoint of raw high and low readings, converted to degrees Fahrenheit."""
    return (high + low) / 20 * 1.8 + 32
