"""Unemployment queries over the stored labor data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weatherwork.functions import series
from weatherwork.plans import labor
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table, read_tables


def typed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform stored labor data to the ingest schema, trimming IDs and dropping `received_at`."""
    schema = StructType.fromDDL("id string, year int, period string, value double")
    return _read_figures(spark, data_dir).to(schema)


TYPED_FIGURES_SQL = f"SELECT id, year, period, value FROM {sql.FIGURES}"


def rate_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the labor data to unemployment rate records."""
    return labor.filter_rates(typed_figures(spark, data_dir))


RATE_FIGURES_SQL = f"{TYPED_FIGURES_SQL} WHERE id LIKE '%03'"


def series_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the area code, area type and state code from each series ID."""
    series_id = F.col("id")
    return read_table(spark, data_dir, "labor_series").select(
        "id",
        series.area_code(series_id).alias("code"),
        series.area_type(series_id).alias("area_type"),
        series.state_code(series_id).alias("state_no"),
    )


SERIES_ID_PARTS_SQL = f"""
    SELECT id, {sql.AREA_CODE} AS code, id[4:5] AS area_type, id[6:8] AS state_no FROM labor_series
"""


def rate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unemployment rates for October 2016."""
    return labor.rate_snapshot(_read_figures(spark, data_dir))


RATE_SNAPSHOT_SQL = f"{RATE_FIGURES_SQL} AND year = 2016 AND period = 'M10'"


def rate_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join October 2016 rates to the series catalog, returning each side as a struct."""
    catalog_df = labor.filter_rates(read_table(spark, data_dir, "labor_series"))
    return labor.with_series_records(rate_snapshot(spark, data_dir), catalog_df)


RATE_SNAPSHOT_RECORDS_SQL = f"""
    SELECT figure, series FROM ({RATE_SNAPSHOT_SQL}) figure
    JOIN labor_series series ON figure.id = series.id
"""


def titled_rate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return October 2016 rates with their series area and title as a flat table."""
    return rate_snapshot_records(spark, data_dir).select(
        "figure.*", "series.area", "series.title"
    )


TITLED_RATE_SNAPSHOT_SQL = f"""
    SELECT id, year, period, value, area, title
    FROM ({RATE_SNAPSHOT_SQL}) JOIN labor_series USING (id)
"""


def decade_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean unemployment rate per series and decade."""
    return labor.decade_means(_read_figures(spark, data_dir))


DECADE_MEAN_RATES_SQL = f"SELECT * FROM {sql.decade_means(sql.FIGURES)}"


def peak_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade with the highest mean unemployment rate for each series."""
    return labor.peak_decades(decade_mean_rates(spark, data_dir))


PEAK_DECADES_SQL = f"SELECT * FROM {sql.peak_decades(sql.FIGURES)}"


def titled_peak_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak decade and title of each rate series in the catalog."""
    catalog_df = read_table(spark, data_dir, "labor_series")
    return labor.with_titles(peak_decades(spark, data_dir), catalog_df)


TITLED_PEAK_DECADES_SQL = f"""
    SELECT id, title, decade, avg_rate FROM ({PEAK_DECADES_SQL}) JOIN labor_series USING (id)
"""


def area_peak_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's peak unemployment decade, with one row per rate series."""
    catalog_df, areas_df = read_tables(spark, data_dir, "labor_series", "labor_areas")
    return labor.named_peak_decades(
        decade_mean_rates(spark, data_dir), catalog_df, areas_df
    )


AREA_PEAK_DECADES_SQL = f"""
    SELECT id, code, text, title, decade, avg_rate
    FROM ({TITLED_PEAK_DECADES_SQL}) JOIN labor_areas ON code = {sql.AREA_CODE}
"""


def peak_decade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that peak in each decade by area type (e.g. county, city, metro area)."""
    return labor.peak_distribution(decade_mean_rates(spark, data_dir))


PEAK_DECADE_DISTRIBUTION_SQL = f"""
    SELECT id[4:5] AS area_type, decade, count(*) AS n_series,
           count(peaks.avg_rate) AS n_peaks, avg(peaks.avg_rate) AS mean_peak_rate
    FROM ({DECADE_MEAN_RATES_SQL}) LEFT JOIN ({PEAK_DECADES_SQL}) peaks USING (id, decade)
    GROUP BY ALL
"""

_CURRENT_FIGURES = f"""(
    SELECT DISTINCT ON (id, year, month) * FROM {sql.MONTHLY_FIGURES} WHERE year IS NOT NULL
    ORDER BY received_at DESC, value DESC)"""


def top_unemployment_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 areas by unemployment rate, using the latest revisions."""
    return labor.top_areas(
        _read_figures(spark, data_dir), read_table(spark, data_dir, "labor_areas")
    )


TOP_UNEMPLOYMENT_AREAS_SQL = f"""
    SELECT year, month,
           (row_number() OVER (PARTITION BY year, month ORDER BY value DESC, id))::INTEGER AS place,
           id, value AS rate, text AS area_text
    FROM {_CURRENT_FIGURES} LEFT JOIN labor_areas ON code = {sql.AREA_CODE}
    WHERE id LIKE 'LAU%03' QUALIFY place <= 10
"""


def unemployment_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each monthly rate, using the latest revisions."""
    return labor.year_over_year_changes(_read_figures(spark, data_dir))


UNEMPLOYMENT_YEARLY_CHANGE_SQL = f"""
    WITH rates AS (SELECT * FROM {_CURRENT_FIGURES} WHERE id LIKE '%03')
    SELECT r.id, r.year, r.month, r.value AS rate, p.value AS prior_rate,
           r.value - p.value AS change
    FROM rates r LEFT JOIN rates p ON p.id = r.id AND p.month = r.month AND p.year = r.year - 1
"""


def state_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly state unemployment rates from the latest revisions of county counts."""
    return labor.state_rates(_read_figures(spark, data_dir))


STATE_UNEMPLOYMENT_SQL = f"""
    WITH counts AS (SELECT *, id[:-3] AS county FROM {_CURRENT_FIGURES} WHERE id LIKE 'LAUCN%')
    SELECT county[6:8] AS state_no, year, month, count(*) AS n_counties,
           sum(u.value) AS unemployed, sum(f.value) AS labor_force,
           100 * unemployed / nullif(labor_force, 0) AS rate
    FROM counts u JOIN counts f USING (county, year, month)
    WHERE u.id LIKE '%04' AND f.id LIKE '%06' GROUP BY state_no, year, month
"""


def unemployment_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the level and seasonal amplitude of each rate series to find the most seasonal areas."""
    return labor.seasonality(_read_figures(spark, data_dir))


UNEMPLOYMENT_SEASONALITY_SQL = f"""
    SELECT id, n_values, c AS level, if(amplitude < 1e-9, 0, amplitude) AS amplitude
    FROM {sql.seasonal_curves(sql.MONTHLY_FIGURES, "id", position="month", period=12)}
    WHERE id LIKE '%03' AND n_values >= 20 AND a IS NOT NULL
"""


def reconcile_labor_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records inconsistent with their area's labor counts or their 12-month average."""
    return labor.find_inconsistencies(
        labor.trim_ids(read_table(spark, data_dir, "labor_data"))
    )


RECONCILE_LABOR_FIGURES_SQL = f"""
    WITH f AS (
        SELECT DISTINCT ON (id, year, period) *, left(id, -2) AS stem, right(id, 2) AS suffix
        FROM {sql.FIGURES}
        WHERE regexp_full_match(period, 'M(0[1-9]|1[0-3])') AND value + year IS NOT NULL
        ORDER BY received_at DESC, value DESC),
    implied AS (
        SELECT stem || '06' AS id, year, period, 'sum' AS problem, a.value + b.value AS expected
        FROM f a JOIN f b USING (stem, year, period) WHERE a.suffix = '04' AND b.suffix = '05'
        UNION ALL
        SELECT stem || '03', year, period, 'rate', 100 * a.value / nullif(b.value, 0)
        FROM f a JOIN f b USING (stem, year, period) WHERE a.suffix = '04' AND b.suffix = '06'
        UNION ALL
        SELECT id, year, 'M13', 'annual', avg(value)
        FROM f WHERE period <> 'M13' GROUP BY id, year HAVING count(*) = 12)
    SELECT id, year, period, problem, value, expected
    FROM f JOIN implied USING (id, year, period)
    WHERE abs(value - expected) > if(suffix = '03', 0.1, 1) + 1e-9
"""


def _read_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.trim_ids(read_table(spark, data_dir, "labor_data"))
