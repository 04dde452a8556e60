"""Upserts of delivered rows into stored data. Both sides are deduplicated by key before the join.

Delivered rows are ordered by `file_name` and `line_no`, and the last row per key is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.series import valid_period_or_null
from weatherwork.operators.extremes import latest_value, get_last_row_per_key
from weatherwork.plans.readings import READING_KEY, has_complete_key
from weatherwork.sources.lines import LINE_POSITION

FIGURE_KEY = ["id", "year", "period"]
STATION_MONTH = ["sid", "year", "month", "measure"]

UNCHANGED = "unchanged"


def current_readings(observations: DataFrame) -> DataFrame:
    """Return the latest value for each station, date and measure."""
    return (
        observations.where(has_complete_key())
        .groupBy(READING_KEY)
        .agg(latest_value().alias("value"))
    )


def deduplicate_delivered_readings(readings: DataFrame) -> DataFrame:
    """Keep the last delivered row per station, date and measure, even if its value is null."""
    return _keep_last_line_per_key(readings, READING_KEY)


def merge_readings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert already deduplicated readings; `change` is inserted, updated or unchanged."""
    update_type = F.when(_has_changed("value"), "updated")
    return _upsert(stored, delivered, READING_KEY, ["value"], update_type).drop("old")


def upsert_stations(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Deduplicate and upsert stations; `change` is inserted, moved, edited or unchanged."""
    update_type = F.when(_has_changed("lat") | _has_changed("lon"), "moved").when(
        _has_changed("elev") | _has_changed("name"), "edited"
    )
    value_cols = ["lat", "lon", "elev", "name"]
    return _upsert(
        stored,
        _keep_last_line_per_key(delivered, ["sid"]),
        ["sid"],
        value_cols,
        update_type,
    ).drop("old")


def current_figures(figures: DataFrame) -> DataFrame:
    """Return the latest non-null value for each series, year and valid period."""
    is_valid = (
        F.col("year").isNotNull()
        & F.col("value").isNotNull()
        & valid_period_or_null(F.col("period")).isNotNull()
    )
    return (
        figures.where(is_valid).groupBy(FIGURE_KEY).agg(latest_value().alias("value"))
    )


def deduplicate_released_figures(figures: DataFrame) -> DataFrame:
    """Keep the last released row per series, year and period."""
    return _keep_last_line_per_key(figures, FIGURE_KEY)


def merge_figures(stored: DataFrame, released: DataFrame) -> DataFrame:
    """Upsert deduplicated figures, adding `old_value`; `change` is inserted, revised or unchanged."""
    update_type = F.when(_has_changed("value"), "revised")
    merged = _upsert(stored, released, FIGURE_KEY, ["value"], update_type)
    return merged.select(
        *FIGURE_KEY, "value", F.col("old.value").alias("old_value"), "change"
    )


def month_totals(readings: DataFrame, are_new: bool) -> DataFrame:
    """Compute mergeable aggregates (count, sum, min, max) per station, month and measure."""
    n_values = F.count("*")
    return (
        readings.where(has_complete_key() & F.col("value").isNotNull())
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy(STATION_MONTH)
        .agg(
            n_values.alias("n_values"),
            (n_values * int(are_new)).alias("n_new"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def merge_month_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Merge two sets of `month_totals` aggregates."""
    return (
        totals.unionByName(other_totals)
        .groupBy(STATION_MONTH)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_values", "n_new", "total")),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def month_means(totals: DataFrame) -> DataFrame:
    """Replace `total` with `mean_value` in the output of `month_totals`."""
    means = totals.withColumn("total", F.col("total") / F.col("n_values"))
    return means.withColumnRenamed("total", "mean_value")


def _keep_last_line_per_key(delivered: DataFrame, keys: list[str]) -> DataFrame:
    return get_last_row_per_key(delivered, keys, LINE_POSITION).drop(*LINE_POSITION)


def _upsert(
    stored: DataFrame,
    delivered: DataFrame,
    keys: list[str],
    value_cols: list[str],
    update_type: Column,
) -> DataFrame:
    """Upsert on `keys`, returning the latest `value_cols`, an `old` struct and the `change` type."""
    old, new = F.col("old"), F.col("new")
    change_type = F.when(old.isNull(), "inserted").when(new.isNotNull(), update_type)
    return (
        stored.select(*keys, F.struct(*value_cols).alias("old"))
        .join(delivered.select(*keys, F.struct(*value_cols).alias("new")), keys, "full")
        .select(
            *keys,
            *(F.coalesce(new, old)[name].alias(name) for name in value_cols),
            "old",
            F.coalesce(change_type, F.lit(UNCHANGED)).alias("change"),
        )
    )


def _has_changed(col_name: str) -> Column:
    return ~F.col("old")[col_name].eqNullSafe(F.col("new")[col_name])
