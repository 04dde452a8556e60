"""Bitmap encoding for sets of integers.

Grouping by `bit_word_index` and aggregating `bit_mask` with `bit_or` produces an exact
bitmap with 64 consecutive integers per row, so distinct days can be counted without
shuffling one row per day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def bit_word_index(number: Column) -> Column:
    """Return the index of the 64-bit word that holds the number's bit."""
    return F.shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return the mask for the number's bit within its 64-bit word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(WORD_BITS - 1)
    )
