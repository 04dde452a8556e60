"""Select maximum and latest rows, with explicit tie handling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.operators.joins import lookup_join


def get_max_rows(df: DataFrame, column: str, per: list[str] | None = None) -> DataFrame:
    """Return all rows with the maximum `column` value, globally or within each `per` group.

    The maxima are aggregated first, so no single task has to process a whole group or its ties.
    """
    if not per:
        return df.where(F.col(column) == df.agg(F.max(column)).scalar())
    max_df = df.groupBy(per).agg(F.max(column).alias(column))
    return lookup_join(df, max_df, [*per, column]).select(df.columns)


def mark_peaks(
    df: DataFrame, per: list[str], step_col: str, value_col: str, tolerance: float
) -> DataFrame:
    """Add `is_peak`, true for each group's earliest step within `tolerance` of its maximum value.

    `df` must be pre-aggregated to one row per group and step, with few steps per group.
    """
    window = Window.partitionBy(per)
    is_near_max = F.col(value_col) >= F.max(value_col).over(window) - tolerance
    peak_step = F.min(F.when(F.col("is_peak"), F.col(step_col))).over(window)
    return df.withColumn("is_peak", is_near_max).withColumn(
        "is_peak", F.col(step_col) == peak_step
    )


def latest_value(among: Column | None = None) -> Column:
    """Return an aggregate expression for the `value` with the latest `received_at`.

    Ties resolve to the highest value, with nulls ranked lowest. `among` is an optional
    condition that filters the rows being aggregated.
    """
    version = F.struct("received_at", "value")
    return F.max(version if among is None else F.when(among, version))["value"]


def get_last_row_per_key(
    df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the last row per key by ascending `order_cols`, using map-side aggregation."""
    other_cols = [name for name in df.columns if name not in keys + order_cols]
    last_df = df.groupBy(keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("last")
    )
    return last_df.select(*keys, "last.*").select(df.columns)
