"""Unemployment time series analysis.

*Figures* are rows of (id, year, period, value) with trimmed ids. The analyses
that resolve revisions also need `received_at`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.functions import series
from weatherwork.functions.dates import decade
from weatherwork.functions.text import strip_ends
from weatherwork.operators.extremes import latest_value, mark_peaks
from weatherwork.operators.joins import lookup_join
from weatherwork.operators.seasonal import BY_MONTH, amplitude
from weatherwork.plans.merges import current_figures

# Default month for snapshots and maps.
SNAPSHOT_YEAR = 2016
SNAPSHOT_PERIOD = "M10"

# Rate differences below this are treated as floating-point error.
RATE_TOLERANCE = 1e-9
TOP_AREAS = 10
MIN_SEASONAL_VALUES = 20

# Maps each area panel column to its series id suffix.
PANEL_MEASURES = {
    "rate": series.RATE,
    "unemployed": series.UNEMPLOYED,
    "employed": series.EMPLOYED,
    "labor_force": series.LABOR_FORCE,
}

FIGURE_COLUMNS = ["id", "year", "period", "value"]
SERIES_MONTH = ["id", "year", "month"]


def trim_ids(labor_data: DataFrame) -> DataFrame:
    """Trim series ids, which are stored with the padding from the source files."""
    return labor_data.withColumn("id", F.trim("id"))


def filter_rates(figures: DataFrame, suffix: str = series.RATE) -> DataFrame:
    """Keep figures whose series id ends in `suffix` (unemployment rates by default)."""
    return figures.where(F.col("id").endswith(suffix))


def filter_monthly(figures: DataFrame) -> DataFrame:
    """Keep monthly figures with a non-null value and add a numeric `month` column."""
    monthly_figures = figures.where(
        F.col("period").isin(series.MONTHLY_PERIODS) & F.col("value").isNotNull()
    )
    return monthly_figures.withColumn(
        "month", strip_ends(F.col("period"), 1, 0).try_cast("int")
    )


def filter_monthly_with_year(figures: DataFrame) -> DataFrame:
    """Apply `filter_monthly` and drop rows with a null year."""
    return filter_monthly(figures).where(F.col("year").isNotNull())


def current_rates(figures: DataFrame) -> DataFrame:
    """Return the latest revision of the `rate` for each series and month."""
    return (
        filter_monthly_with_year(filter_rates(figures))
        .groupBy(SERIES_MONTH)
        .agg(latest_value().alias("rate"))
    )


def rate_snapshot(
    figures: DataFrame,
    year: int = SNAPSHOT_YEAR,
    period: str = SNAPSHOT_PERIOD,
    suffix: str = series.RATE,
) -> DataFrame:
    """Return all rates published for one period, including revisions and null values."""
    in_period = (F.col("year") == year) & (F.col("period") == period)
    return filter_rates(figures, suffix).where(in_period).select(FIGURE_COLUMNS)


def with_series_records(figures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join figures to the catalog, returning each match as `figure` and `series` structs."""
    return lookup_join(figures, catalog, ["id"]).select(
        F.struct(*figures.columns).alias("figure"),
        F.struct(*catalog.columns).alias("series"),
    )


def decade_means(figures: DataFrame, suffix: str = series.RATE) -> DataFrame:
    """Average each rate series by decade, including annual figures and all revisions."""
    return (
        filter_rates(figures, suffix)
        .where(F.col("year").isNotNull() & F.col("value").isNotNull())
        .groupBy("id", decade(F.col("year")).alias("decade"))
        .agg(F.count("*").alias("n_values"), F.avg("value").alias("avg_rate"))
    )


def peak_decades(means: DataFrame) -> DataFrame:
    """Select each series' highest-rate decade from `decade_means`, taking the earliest on ties."""
    return _with_peaks(means).where("is_peak").select("id", "decade", "avg_rate")


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the series `title` by joining to the catalog on `id`."""
    return lookup_join(catalog.select("id", "title"), df, ["id"])


def with_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the area `code` and `text`, joining on the code embedded in the series id."""
    return lookup_join(
        df.withColumn("code", series.area_code(F.col("id"))), areas, ["code"]
    )


def named_peak_decades(
    means: DataFrame, catalog: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return each series' peak decade with its title and area, dropping series missing either."""
    enriched = with_areas(with_titles(peak_decades(means), catalog), areas)
    return enriched.select("id", "code", "text", "title", "decade", "avg_rate")


def peak_distribution(means: DataFrame) -> DataFrame:
    """Count the series in `decade_means` that peaked in each decade, by area type."""
    return (
        _with_peaks(means)
        .groupBy(series.area_type(F.col("id")).alias("area_type"), "decade")
        .agg(
            F.count("*").alias("n_series"),
            F.count_if("is_peak").alias("n_peaks"),
            F.avg(F.when(F.col("is_peak"), F.col("avg_rate"))).alias("mean_peak_rate"),
        )
    )


def top_areas(
    figures: DataFrame, areas: DataFrame, top_n: int = TOP_AREAS
) -> DataFrame:
    """Return the `top_n` highest unadjusted rates per month, using the latest revisions.

    Spark applies the rank limit in every task before the shuffle, so each window
    partition receives at most `top_n` rows per task.
    """
    unadjusted = figures.where(F.col("id").startswith(series.UNADJUSTED))
    rank_window = Window.partitionBy("year", "month").orderBy(F.desc("rate"), "id")
    return (
        current_rates(unadjusted)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .withColumn("code", series.area_code(F.col("id")))
        .join(areas, "code", "left")
        .select(
            "year", "month", "place", "id", "rate", F.col("text").alias("area_text")
        )
    )


def year_over_year_changes(figures: DataFrame) -> DataFrame:
    """Compute the year-over-year change in each monthly rate, using the latest revisions."""
    yoy_window = Window.partitionBy("id", "month").orderBy("year")
    has_prior_year = F.lag("year").over(yoy_window) + 1 == F.col("year")
    return (
        current_rates(figures)
        .withColumn(
            "prior_rate", F.when(has_prior_year, F.lag("rate").over(yoy_window))
        )
        .withColumn("change", F.col("rate") - F.col("prior_rate"))
    )


def state_rates(figures: DataFrame) -> DataFrame:
    """Compute monthly state rates from counties with both unemployed and labor force counts."""
    series_id = F.col("id")
    is_unemployed = series_id.endswith(series.UNEMPLOYED)
    is_labor_force = series_id.endswith(series.LABOR_FORCE)
    counties = (
        filter_monthly_with_year(figures)
        .where(series_id.startswith(series.COUNTY) & (is_unemployed | is_labor_force))
        .groupBy(strip_ends(series_id, 0, 2).alias("county"), "year", "month")
        .agg(
            latest_value(among=is_unemployed).alias("unemployed"),
            latest_value(among=is_labor_force).alias("labor_force"),
        )
        .dropna()
    )
    return (
        counties.groupBy(
            series.state_code(F.col("county")).alias("state_no"), "year", "month"
        )
        .agg(
            F.count("*").alias("n_counties"),
            F.sum("unemployed").alias("unemployed"),
            F.sum("labor_force").alias("labor_force"),
        )
        .withColumn(
            "rate", F.try_divide(100 * F.col("unemployed"), F.col("labor_force"))
        )
    )


def seasonality(figures: DataFrame) -> DataFrame:
    """Estimate the level and seasonal amplitude of each rate series with enough monthly figures."""
    sums = BY_MONTH.sums(
        filter_monthly(filter_rates(figures)), ["id"], F.col("month"), F.col("value")
    )
    curve_amplitude = amplitude(F.col("curve"))
    return (
        BY_MONTH.with_curve(sums)
        .where((F.col("n_values") >= MIN_SEASONAL_VALUES) & F.col("curve").isNotNull())
        .select(
            "id",
            "n_values",
            F.col("curve.c").alias("level"),
            F.when(curve_amplitude < RATE_TOLERANCE, 0.0)
            .otherwise(curve_amplitude)
            .alias("amplitude"),
        )
    )


def area_panel(
    figures: DataFrame, areas: DataFrame, measures: Mapping[str, str] = PANEL_MEASURES
) -> DataFrame:
    """Average the latest unadjusted monthly figures by area and year, one column per measure."""
    series_id = F.col("id")
    suffix = F.right("id", F.lit(2))
    is_panel_series = series_id.startswith(series.UNADJUSTED) & suffix.isin(
        *measures.values()
    )
    monthly_figures = filter_monthly_with_year(
        figures.where(is_panel_series & (series.area_code(series_id) != ""))
    )
    monthly_figures = monthly_figures.groupBy(SERIES_MONTH).agg(
        latest_value().alias("value")
    )
    means = monthly_figures.groupBy(
        series.area_code(series_id).alias("code"), "year"
    ).agg(
        F.size(F.collect_set("month")).cast("long").alias("n_months"),
        *(
            F.avg(F.when(suffix == measures[name], F.col("value"))).alias(name)
            for name in measures
        ),
    )
    enriched = means.join(areas, "code", "left")
    return enriched.select(
        "code", "year", F.col("text").alias("area_text"), "n_months", *measures
    )


def find_inconsistencies(figures: DataFrame) -> DataFrame:
    """Find current figures that differ from their expected value by over the published precision.

    `problem` is `sum` for a labor force count, `rate` for a rate and `annual` for a yearly
    figure. Deduplicating to the latest revision per period first bounds the window partitions.
    """
    suffix = F.right("id", F.lit(2))
    value = F.col("value")
    is_annual = F.col("period") == series.ANNUAL_PERIOD
    area_period_window = Window.partitionBy("stem", "year", "period")
    series_year_window = Window.partitionBy("stem", "year", "id")

    def get_measure(measure_suffix: str) -> Column:
        return F.max(F.when(suffix == measure_suffix, value)).over(area_period_window)

    unemployed = get_measure(series.UNEMPLOYED)
    monthly_value = F.when(~is_annual, value)
    has_all_months = F.count(monthly_value).over(series_year_window) == len(
        series.MONTHLY_PERIODS
    )
    rate = F.try_divide(100 * unemployed, get_measure(series.LABOR_FORCE))
    expected_values = {
        "sum": F.when(
            suffix == series.LABOR_FORCE, unemployed + get_measure(series.EMPLOYED)
        ),
        "rate": F.when(suffix == series.RATE, rate),
        "annual": F.when(
            is_annual & has_all_months, F.avg(monthly_value).over(series_year_window)
        ),
    }
    precision = F.when(suffix == series.RATE, 0.1).otherwise(1.0)
    return (
        current_figures(figures)
        .withColumn("stem", strip_ends(F.col("id"), 0, 2))
        .repartition("stem", "year")
        .withColumns(expected_values)
        .unpivot(FIGURE_COLUMNS, list(expected_values), "problem", "expected")
        .where(F.abs(value - F.col("expected")) > precision + RATE_TOLERANCE)
        .select("id", "year", "period", "problem", "value", "expected")
    )


def _with_peaks(means: DataFrame) -> DataFrame:
    return mark_peaks(means, ["id"], "decade", "avg_rate", RATE_TOLERANCE)
