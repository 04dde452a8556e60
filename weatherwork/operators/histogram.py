"""Histograms with equal-width bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_edges(value: Column, width: float) -> Column:
    """Return the value's bin edges as a [lower, upper] array. Edges are multiples of `width`."""
    nearest_edge = F.rint(value / width) * width
    lower_edge = F.when(nearest_edge > value, nearest_edge - width).otherwise(
        nearest_edge
    )
    return F.array(lower_edge, lower_edge + width)


def histogram(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    n_bins: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row (bin, lo, hi, n) per bin, sorted by bin and including empty bins.

    Bins include `lo` and exclude `hi`, except that the last bin also includes `high`.
    Out-of-range values are ignored. Rows are weighted by `weight_col`, or 1 by default.
    """
    width = (high - low) / n_bins

    def upper_edge(bin_id: Column) -> Column:
        return bin_id * width + low

    # Floating-point error can push the quotient across an edge, so compare with the nearest edge.
    value = F.col(column)
    edge_index = F.floor((value - low) / width + 0.5)
    bin_id = F.least(
        edge_index + (value >= upper_edge(edge_index)).cast("int"), F.lit(n_bins)
    )
    weight = F.col(weight_col) if weight_col else F.lit(1)
    binned_df = df.where(value.between(low, high)).select(
        bin_id.alias("bin"), weight.alias("n")
    )
    all_bins_df = df.sparkSession.range(1, n_bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .select(
            "bin",
            upper_edge(F.col("bin") - 1).alias("lo"),
            upper_edge(F.col("bin")).alias("hi"),
            "n",
        )
        .orderBy("bin")
    )
