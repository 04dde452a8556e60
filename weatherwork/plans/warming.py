"""Per-site heat waves and network-wide temperature anomalies. Both expect complete daily records."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.functions.dates import DAYS_PER_YEAR, date_from_day_of_year
from weatherwork.plans.daily import ROUNDING_TOLERANCE
from weatherwork.workspace import checkpoint

# A day is hot if its high exceeds this percentile of highs within SEASON_DAYS of its day of year.
HOT_PERCENTILE = 90
SEASON_DAYS = 7
MIN_PERCENTILE_SAMPLES = 20
MIN_WAVE_DAYS = 3

MIN_MONTH_DAYS = 20
# Bounds the size of the years-by-years matrix used to solve for the yearly effects.
MAX_YEARS = 1_000


def find_heat_waves(days: DataFrame) -> DataFrame:
    """Find each site's runs of three or more days with highs above the seasonal 90th percentile.

    Rows are first aggregated to one per site and date, which bounds the window partition size.
    """
    highs = days.groupBy(
        "site", date_from_day_of_year(F.col("year"), F.col("doy")).alias("date")
    )
    highs = highs.agg(F.max("tmax").alias("tmax"))
    by_doy = highs.groupBy("site", (F.dayofyear("date") % DAYS_PER_YEAR).alias("step"))
    highs_by_doy = by_doy.agg(F.collect_list(F.struct("date", "tmax")).alias("days"))

    # Copy days near the year boundary one year back or forward so that the window wraps around.
    doy = F.col("step")
    wrapped_doys = F.array(doy - DAYS_PER_YEAR, doy, doy + DAYS_PER_YEAR)
    wrapped_doys = F.filter(
        wrapped_doys, lambda x: x.between(-SEASON_DAYS, DAYS_PER_YEAR + SEASON_DAYS)
    )
    season_window = (
        Window.partitionBy("site")
        .orderBy("place")
        .rangeBetween(-SEASON_DAYS, SEASON_DAYS)
    )
    threshold_rank = F.ceil(F.size("pool") * HOT_PERCENTILE / 100).cast("int")
    hot_dates = (
        highs_by_doy.withColumn("place", F.explode(wrapped_doys))
        .withColumn("pool", F.flatten(F.collect_list("days.tmax").over(season_window)))
        .where((F.col("place") == doy) & (F.size("pool") >= MIN_PERCENTILE_SAMPLES))
        .select(
            "site",
            "days",
            F.element_at(F.sort_array("pool"), threshold_rank).alias("threshold"),
        )
        .select("site", "threshold", F.inline("days"))
        .where(F.col("tmax") > F.col("threshold"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    wave_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("site").orderBy("date")
    )
    by_wave = hot_dates.withColumn("wave", wave_id).groupBy("site", "wave")
    return (
        by_wave.agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.max("tmax").alias("max_tmax"),
            F.sum(F.col("tmax") - F.col("threshold")).alias("excess"),
        )
        .where(F.col("n_days") >= MIN_WAVE_DAYS)
        .drop("wave")
    )


def fit_yearly_anomalies(days: DataFrame) -> DataFrame:
    """Estimate each year's `anomaly` by least squares: monthly high = level(site, month) + anomaly.

    The levels are fixed effects that absorb each site's baseline temperature, so sites that
    open, close or miss months don't bias the result. Anomalies are only comparable within a
    group of years connected by shared (site, month) keys, and have mean 0 in each group.
    The fixed effects are eliminated in Spark, leaving a system with one unknown per year.
    """
    monthly_highs = (
        days.groupBy("site", "month", "year")
        .agg(F.count_distinct("day").alias("n_days"), F.avg("tmax").alias("high"))
        .where(F.col("n_days") >= MIN_MONTH_DAYS)
    )
    baselines = checkpoint(
        monthly_highs.groupBy("site", "month").agg(
            F.avg("high").alias("level"),
            F.collect_list(F.struct("year", "high")).alias("months"),
        )
    )
    by_year = baselines.select("site", "level", F.inline("months")).groupBy("year")
    yearly_stats = by_year.agg(
        F.count_distinct("site").alias("n_sites"),
        F.count("*").alias("n_months"),
        F.sum(F.col("high") - F.col("level")).alias("departure"),
    )
    yearly_stats = yearly_stats.limit(MAX_YEARS + 1).toArrow().sort_by("year")
    if len(yearly_stats) > MAX_YEARS:
        raise ValueError(f"the record has more than {MAX_YEARS} years")
    edges = (
        baselines.groupBy(F.sort_array("months.year").alias("years"))
        .count()
        .withColumn("one", F.explode("years"))
        .withColumn("other", F.explode("years"))
        .groupBy("one", "other")
        .agg(F.sum(F.col("count") / F.size("years")))
        .toArrow()
    )
    years = yearly_stats["year"].to_numpy()
    weights = np.zeros((len(yearly_stats), len(yearly_stats)))
    src_years, dst_years, edge_weights = (column.to_numpy() for column in edges.columns)
    weights[years.searchsorted(src_years), years.searchsorted(dst_years)] = edge_weights
    components, anomalies = _solve_yearly_effects(
        weights, yearly_stats["departure"].to_numpy()
    )
    result = yearly_stats.drop_columns("departure").append_column(
        "group_year", pa.array(years[components])
    )
    return days.sparkSession.createDataFrame(
        result.append_column("anomaly", pa.array(anomalies))
    )


def _solve_yearly_effects(
    weights: np.ndarray, departures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each year's connected component and fitted effect.

    A component is labeled with the index of its first year, and its effects have mean 0.
    """
    components = np.arange(len(weights))
    previous = None
    while not np.array_equal(components, previous):
        neighbor_labels = np.where(weights > 0, components, len(weights))
        components, previous = (
            neighbor_labels.min(axis=1, initial=len(weights)),
            components,
        )
    # The normal equations only determine differences. Adding each component's sum constrains it to 0.
    normal_matrix = np.diag(weights.sum(axis=1)) - weights
    normal_matrix += (components[:, None] == components) * weights.sum(axis=1)[
        components
    ]
    effects = np.linalg.solve(normal_matrix, departures)
    return components, np.where(np.abs(effects) < ROUNDING_TOLERANCE, 0.0, effects)
