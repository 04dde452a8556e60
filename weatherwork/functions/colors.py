"""Colour scales for chart points."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

Color = tuple[int, int, int]
ColorScale = Mapping[float, Color]

BLACK = (0, 0, 0)
RED = (255, 0, 0)
GREEN = (0, 255, 0)
BLUE = (0, 0, 255)

# Snap near-zero channels to 0 so a value within rounding error of a stop gets its pure colour.
CHANNEL_EPSILON = 1e-9


def color_channels(value: Column, scale: ColorScale) -> list[Column]:
    """Map a value to `r`, `g` and `b` columns in the range 0 to 255.

    Channels are linearly interpolated between the scale's stops and clamped outside
    its range. A null value produces null channels.
    """
    return [
        _interpolate_channel(
            value, [(stop, float(scale[stop][index])) for stop in sorted(scale)]
        ).alias(name)
        for index, name in enumerate("rgb")
    ]


def _interpolate_channel(value: Column, stops: list[tuple[float, float]]) -> Column:
    (first, first_level), (last, last_level) = stops[0], stops[-1]
    channel = F.when(value <= first, first_level).when(value >= last, last_level)
    for (start, start_level), (end, end_level) in pairwise(stops):
        level = (value - start) / (end - start) * (
            end_level - start_level
        ) + start_level
        channel = channel.when(
            value < end, F.when(level < CHANNEL_EPSILON, 0.0).otherwise(level)
        )
    return channel
