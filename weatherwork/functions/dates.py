"""Calendar arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual curves also use this period in leap years, so day 366 wraps around to day 1.
DAYS_PER_YEAR = 365
MONTHS_PER_YEAR = 12


def decade(year: Column) -> Column:
    """Return the first year of the decade."""
    return year - F.pmod(year, F.lit(10))


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def date_from_day_of_year(year: Column, day_of_year: Column) -> Column:
    """Convert a year and day of year to a date; excess days roll over into the next year."""
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day_of_year - 1)


def harmonics(position: Column, period: int = DAYS_PER_YEAR) -> tuple[Column, Column]:
    """Return the sine and cosine encoding of a cyclical value, such as day of year."""
    angle = position * (2 * math.pi / period)
    return F.sin(angle), F.cos(angle)
