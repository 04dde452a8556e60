"""Fit annual curves, value = a*sin(t) + b*cos(t) + c, to every group in one aggregation.

A *step* is an integer position in the year, such as a day or a month. The fit has
a unique solution if and only if the values cover at least three distinct steps.
This is checked by counting steps, because no threshold on the determinant can
distinguish three consecutive days from two days plus rounding error.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.bits import WORD_BITS, bit_mask, bit_word_index
from weatherwork.functions.dates import DAYS_PER_YEAR, MONTHS_PER_YEAR, harmonics
from weatherwork.operators.moments import fit_plane, moments

MIN_STEPS = 3


@dataclass(frozen=True)
class SeasonalCycle:
    """A year divided into `period` steps."""

    period: int

    def sums(
        self,
        df: DataFrame,
        keys: list[str],
        step: Column,
        value: Column,
        *extra_aggs: Column
    ) -> DataFrame:
        """Compute each group's sufficient statistics for the fit, plus any `extra_aggs`.

        The statistics are the moments `m` and the bitmap of observed `steps`. Both have
        a fixed size and cover only rows with a non-null step and value.
        """
        valid_step = F.col("step")
        sine, cosine = harmonics(valid_step, self.period)
        terms = df.withColumn(
            "step", F.when(value.isNotNull(), F.pmod(step, F.lit(self.period)))
        ).withColumns(
            {"u": sine, "v": cosine, "y": F.when(valid_step.isNotNull(), value)}
        )
        word_index = bit_word_index(valid_step)
        mask = bit_mask(valid_step)
        masks = (F.bit_or(F.when(word_index == index, mask)) for index in self._words)
        return terms.groupBy(keys).agg(
            moments(u=F.col("u"), v=F.col("v"), y=F.col("y")).alias("m"),
            F.array(*masks).alias("steps"),
            *extra_aggs,
        )

    def merge_steps(self, steps: Column) -> Column:
        """Return an aggregate expression for the union of step bitmaps."""
        return F.array(*(F.bit_or(steps[index]) for index in self._words))

    def is_determined(self, steps: Column) -> Column:
        """Check whether there are enough distinct steps for a unique fit."""
        counts = (
            F.coalesce(F.bit_count(steps[index]), F.lit(0)) for index in self._words
        )
        return sum(counts) >= MIN_STEPS

    def fit(self, group_moments: Column, steps: Column) -> Column:
        """Return the least-squares coefficients as a struct (a, b, c), or null if underdetermined."""
        return F.when(self.is_determined(steps), fit_plane(group_moments))

    def with_curve(self, stats: DataFrame) -> DataFrame:
        """Add `n_values` and the fitted `curve` to the output of `sums`."""
        curve = self.fit(F.col("m"), F.col("steps"))
        return stats.withColumns({"n_values": F.col("m.n"), "curve": curve})

    def value_at(self, curve: Column, step: Column) -> Column:
        """Evaluate the curve at the given step."""
        sine, cosine = harmonics(step, self.period)
        return curve["a"] * sine + curve["b"] * cosine + curve["c"]

    @property
    def _words(self) -> range:
        return range(math.ceil(self.period / WORD_BITS))


BY_DAY = SeasonalCycle(DAYS_PER_YEAR)
BY_MONTH = SeasonalCycle(MONTHS_PER_YEAR)


def amplitude(curve: Column) -> Column:
    """Return the curve's amplitude, which is half its peak-to-peak range."""
    return F.hypot(curve["a"], curve["b"])
