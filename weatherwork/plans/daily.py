"""Long-term daily weather records per site: temperatures in °F, rain and snow in inches.

Except for `dry_spells`, these transformations expect all three temperatures to be non-null,
as guaranteed by `filter_complete_days` and the daily file reader.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.functions.bits import bit_mask, bit_word_index
from weatherwork.functions.dates import date_from_day_of_year
from weatherwork.operators.extremes import get_max_rows
from weatherwork.operators.histogram import bin_edges, histogram
from weatherwork.operators.joins import lookup_join
from weatherwork.operators.seasonal import BY_DAY, amplitude
from weatherwork.workspace import checkpoint_with_metrics

TEMPERATURES = ["tmax", "tmin", "tave"]

RAINY_INCHES = 1.0
# The histogram of highs has one-degree bins over this range.
HISTOGRAM_MIN_HIGH = -20
HISTOGRAM_MAX_HIGH = 107

FULL_YEAR_DAYS = 300
MIN_TREND_YEARS = 3
ANOMALY_STDDEVS = 3
MIN_CURVE_DAYS = 20
# Differences below this are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-9


def filter_complete_days(days: DataFrame) -> DataFrame:
    """Keep days with non-null mean, high and low temperatures."""
    tmax, tmin, tave = map(F.col, TEMPERATURES)
    return days.where(tmax.isNotNull() & tmin.isNotNull() & tave.isNotNull())


def is_rainy(rain_threshold: float = RAINY_INCHES) -> Column:
    """Return whether precipitation is at least `rain_threshold` inches."""
    return F.col("precip") >= rain_threshold


def null_if_negative(col_name: str) -> Column:
    """Replace negative rain or snow amounts, which mark missing data, with null."""
    return F.when(F.col(col_name) >= 0, F.col(col_name))


def hottest_days(days: DataFrame) -> DataFrame:
    """Return all days tied for the maximum `tmax`."""
    return get_max_rows(days, "tmax")


def first_hottest_day(days: DataFrame) -> DataFrame:
    """Return the site, date and high of the earliest day with the maximum `tmax`."""
    highs = days.select("site", "year", "doy", "tmax")
    return highs.orderBy(F.desc("tmax"), "year", "doy", "site").limit(1)


def temperature_ranges(days: DataFrame) -> DataFrame:
    """Return each day's `high` and `daily_range` (high minus low)."""
    high = F.col("tmax")
    daily_range = (high - F.col("tmin")).alias("daily_range")
    return days.select("site", "year", "doy", high.alias("high"), daily_range)


def sort_by_precipitation(days: DataFrame) -> DataFrame:
    """Sort by precipitation, site and date, dropping days with missing precipitation."""
    return days.where(F.col("precip") >= 0).orderBy("precip", "site", "year", "doy")


def record_high(days: DataFrame, per: list[str]) -> DataFrame:
    """Return each group's record high, its number of occurrences and its earliest date."""
    # Ordering by one number instead of a struct lets Spark aggregate without sorting.
    date_key = F.shiftleft(F.col("year").cast("long"), 32) + F.col("doy")
    counts_by_high = days.groupBy(*per, "tmax").agg(
        F.count("*").alias("n"),
        F.min_by("year", date_key).alias("year"),
        F.min_by("doy", date_key).alias("doy"),
    )
    return counts_by_high.groupBy(per).agg(
        F.max("tmax").alias("max_tmax"),
        F.coalesce(F.max_by("n", "tmax"), F.lit(0)).alias("n_hottest"),
        F.max_by("year", "tmax").alias("hottest_year"),
        F.max_by("doy", "tmax").alias("hottest_doy"),
    )


def rain_and_temperature_stats(
    days: DataFrame, per: list[str], rain_threshold: float = RAINY_INCHES
) -> DataFrame:
    """Compute rainy-day statistics and population standard deviations of temperature per group.

    Days with missing precipitation count towards `n_days` but are never rainy.
    """
    n_days = F.count("*")
    n_rainy = F.count_if(is_rainy(rain_threshold))
    return days.groupBy(per).agg(
        n_days.alias("n_days"),
        n_rainy.alias("rainy_days"),
        F.try_divide(100.0 * n_rainy, n_days).alias("rainy_pct"),
        F.avg(F.when(is_rainy(rain_threshold), F.col("tmax"))).alias("rainy_mean_tmax"),
        *(F.stddev_pop(name).alias(f"std_{name}") for name in TEMPERATURES),
    )


def site_summaries(days: DataFrame, rain_threshold: float = RAINY_INCHES) -> DataFrame:
    """Summarise each site's hottest day, rainy days and temperature standard deviations."""
    record_highs = record_high(days, per=["site"]).drop("n_hottest")
    site_stats = rain_and_temperature_stats(days, ["site"], rain_threshold)
    return site_stats.join(record_highs, "site").select(
        "site", "n_days", *record_highs.columns[1:], *site_stats.columns[2:]
    )


def monthly_means(days: DataFrame) -> DataFrame:
    """Compute the mean high and low per calendar month, sorted by month."""
    means = days.groupBy("month").agg(
        F.count("*").alias("n_days"),
        F.avg("tmax").alias("avg_tmax"),
        F.avg("tmin").alias("avg_tmin"),
    )
    return means.orderBy("month")


def yearly_means(days: DataFrame) -> DataFrame:
    """Compute the mean high per year, sorted by year."""
    means = days.groupBy("year").agg(
        F.count("*").alias("n_days"), F.avg("tmax").alias("avg_tmax")
    )
    return means.orderBy("year")


def high_histogram(days: DataFrame, weight: str | None = None) -> DataFrame:
    """Count daily highs in one-degree bins, optionally weighted by the `weight` column."""
    return histogram(
        days,
        "tmax",
        HISTOGRAM_MIN_HIGH,
        HISTOGRAM_MAX_HIGH,
        HISTOGRAM_MAX_HIGH - HISTOGRAM_MIN_HIGH,
        weight,
    )


def build_report_tables(
    days: DataFrame, rain_threshold: float = RAINY_INCHES
) -> dict[str, DataFrame]:
    """Build the `summary`, `hottest_days`, `monthly_means`, `yearly_means` and `histogram` tables.

    A single pass pre-aggregates by year, month and high. Only `hottest_days` rereads the
    input, using a filter that is pushed down to the scan.
    """

    def weighted_mean(value: Column, weight: str = "n") -> Column:
        return F.try_divide(F.sum(value * F.col(weight)), F.sum(weight))

    def compute_group_means(per: str, *col_names: str) -> DataFrame:
        averages = (
            weighted_mean(F.col(name)).alias(f"avg_{name}") for name in col_names
        )
        return partial_aggs.groupBy(per).agg(F.sum("n").alias("n_days"), *averages)

    def combined_stddev(name: str) -> Column:
        mean_diff = F.col(name) - F.lit(metrics[name])
        return F.sqrt(
            weighted_mean(F.col(f"var_{name}") + mean_diff * mean_diff)
        ).alias(f"std_{name}")

    partial_aggs, metrics = checkpoint_with_metrics(
        days.groupBy("year", "month", "tmax").agg(
            F.count("*").alias("n"),
            F.count_if(is_rainy(rain_threshold)).alias("n_rainy"),
            F.min("doy").alias("doy"),
            *(F.var_pop(name).alias(f"var_{name}") for name in TEMPERATURES),
            *(F.avg(name).alias(name) for name in ("tmin", "tave")),
        ),
        record=F.max("tmax"),
        **{name: weighted_mean(F.col(name)) for name in TEMPERATURES},
    )
    is_record_high = F.col("tmax") == F.lit(metrics["record"])
    first_record_date = F.min(F.when(is_record_high, F.struct("year", "doy")))
    summary = partial_aggs.agg(
        F.zeroifnull(F.sum("n")).alias("n_days"),
        F.max("tmax").alias("max_tmax"),
        F.zeroifnull(F.sum(F.when(is_record_high, F.col("n")))).alias("n_hottest"),
        first_record_date["year"].alias("hottest_year"),
        first_record_date["doy"].alias("hottest_doy"),
        F.zeroifnull(F.sum("n_rainy")).alias("rainy_days"),
        F.try_divide(100.0 * F.sum("n_rainy"), F.sum("n")).alias("rainy_pct"),
        weighted_mean(F.col("tmax"), weight="n_rainy").alias("rainy_mean_tmax"),
        *map(combined_stddev, TEMPERATURES),
    )
    return {
        "summary": summary,
        "hottest_days": days.where(is_record_high),
        "monthly_means": compute_group_means("month", "tmax", "tmin"),
        "yearly_means": compute_group_means("year", "tmax"),
        "histogram": high_histogram(partial_aggs, weight="n"),
    }


def high_bin_edges(days: DataFrame, bin_width: float = 1.0) -> DataFrame:
    """Return the distinct edges of the non-empty `tmax` bins, one row per site and `edge`."""
    highs = days.select("site", "tmax").distinct()
    return highs.select(
        "site", F.explode(bin_edges(F.col("tmax"), bin_width)).alias("edge")
    ).distinct()


def seasonal_amplitudes(days: DataFrame) -> DataFrame:
    """Return the annual `tmax` curve coefficients and amplitude for sites with enough days."""
    curves = BY_DAY.with_curve(BY_DAY.sums(days, ["site"], F.col("doy"), F.col("tmax")))
    curve = F.col("curve")
    terms = {name: curve[name] for name in "abc"} | {"amplitude": amplitude(curve)}
    return curves.where(F.col("n_values") >= MIN_CURVE_DAYS).select(
        "site",
        F.col("n_values").alias("n_days"),
        *(
            F.when(F.abs(x) < ROUNDING_TOLERANCE, 0.0).otherwise(x).alias(name)
            for name, x in terms.items()
        ),
    )


def yearly_precipitation(
    days: DataFrame, rain_threshold: float = RAINY_INCHES
) -> DataFrame:
    """Sum non-missing rain and snow per site and year, and count measured and rainy days."""
    return days.groupBy("site", "year").agg(
        F.count("*").alias("n_days"),
        F.count(null_if_negative("precip")).alias("known_days"),
        F.count_if(is_rainy(rain_threshold)).alias("rainy_days"),
        F.sum(null_if_negative("precip")).alias("precip_total"),
        F.sum(null_if_negative("snow")).alias("snow_total"),
    )


def warming_trends(days: DataFrame) -> DataFrame:
    """Fit each site's trend in yearly mean high, excluding partial years to avoid seasonal bias."""
    return _trends_of_full_years(days).where(F.col("n_years") >= MIN_TREND_YEARS)


def rain_and_trend_stats(
    days: DataFrame, rain_threshold: float = RAINY_INCHES
) -> DataFrame:
    """Return each site's rainy-day statistics, full-year count and trend (null if too few years)."""
    n_years = F.coalesce("n_years", F.lit(0))
    trend = F.when(n_years >= MIN_TREND_YEARS, F.col("trend_per_decade"))
    return (
        rain_and_temperature_stats(days, ["site"], rain_threshold)
        .join(_trends_of_full_years(days), "site", "left")
        .withColumns({"n_years": n_years, "trend_per_decade": trend})
        .select(
            "site",
            "n_days",
            "rainy_days",
            "rainy_mean_tmax",
            "n_years",
            "trend_per_decade",
        )
    )


def high_anomalies(days: DataFrame, z_threshold: float = ANOMALY_STDDEVS) -> DataFrame:
    """Find highs whose absolute z-score, by site and calendar month, exceeds `z_threshold`."""

    def z_score(high: Column) -> Column:
        return F.try_divide(high - F.col("month_mean"), F.col("month_std"))

    def is_anomaly(col_name: str) -> Column:
        return F.abs(z_score(F.col(col_name))) > z_threshold + ROUNDING_TOLERANCE

    monthly_stats = days.groupBy("site", "month").agg(
        F.avg("tmax").alias("month_mean"),
        F.stddev_pop("tmax").alias("month_std"),
        F.min("tmax").alias("coldest"),
        F.max("tmax").alias("hottest"),
    )
    has_variance = F.col("coldest") < F.col("hottest")
    months_with_anomalies = monthly_stats.where(
        has_variance & (is_anomaly("coldest") | is_anomaly("hottest"))
    )
    highs = days.select("site", "year", "doy", "month", "tmax")
    return (
        lookup_join(
            highs, months_with_anomalies.drop("coldest", "hottest"), ["site", "month"]
        )
        .where(is_anomaly("tmax"))
        .select(
            *highs.columns, "month_mean", "month_std", z_score(F.col("tmax")).alias("z")
        )
    )


def dry_spells(days: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive dates with a recorded precipitation of zero.

    Rows are first aggregated by site and date, so the date range bounds each window partition.
    """
    dry_dates = (
        days.groupBy(
            "site", date_from_day_of_year(F.col("year"), F.col("doy")).alias("date")
        )
        .agg(F.max("precip").alias("precip"), F.max("tmax").alias("tmax"))
        .where(F.col("precip") == 0)
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("site").orderBy("date"))
    return (
        dry_dates.withColumn("spell", F.unix_date("date") - row_number)
        .groupBy("site", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.max("tmax").alias("max_tmax"),
        )
        .drop("spell")
    )


def _trends_of_full_years(days: DataFrame) -> DataFrame:
    doy = F.col("doy")
    full_years = (
        days.groupBy("site", "year", bit_word_index(doy))
        .agg(
            F.bit_count(F.bit_or(bit_mask(doy))).alias("n_dates"),
            F.sum("tmax").alias("total"),
            F.count("*").alias("n"),
        )
        .groupBy("site", "year")
        .agg(
            F.sum("n_dates").alias("n_dates"),
            (F.sum("total") / F.sum("n")).alias("high"),
        )
        .where(F.col("n_dates") >= FULL_YEAR_DAYS)
    )
    return full_years.groupBy("site").agg(
        F.count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("high").alias("mean_high"),
        (10 * F.regr_slope("high", "year")).alias("trend_per_decade"),
    )
