"""String slicing and parsing expressions. Malformed input returns null instead of raising."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation only: Spark's casts alone would also accept "NaN", "1e3" and "1d".
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# yyyyMMdd, excluding 0000, which is not a valid calendar year.
COMPACT_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"


def to_number(text: Column) -> Column:
    """Parse a plain decimal string as a finite double."""
    number = text.try_cast("double")
    is_finite = (F.octet_length(text) <= sys.float_info.max_10_exp) | (
        F.abs(number) < math.inf
    )
    return F.when(text.rlike(NUMBER_PATTERN) & is_finite, number)


def to_number_or(text: Column, default: float) -> Column:
    """Parse with `to_number`, falling back to `default` for null or malformed input."""
    return F.coalesce(to_number(text), F.lit(default))


def to_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return F.trim(text) == ""


def characters(text: Column, start: int, end: int) -> Column:
    """Return the substring from `start` to `end` (1-based, inclusive), clipped to the input."""
    return text.substr(start, end - start + 1)


def strip_ends(text: Column, leading: int, trailing: int) -> Column:
    """Remove the first `leading` and last `trailing` characters; the result may be empty."""
    return text.substr(F.lit(leading + 1), F.length(text) - (leading + trailing))
