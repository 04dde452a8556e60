"""Sampling and approximate aggregation queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.plans import estimates, labor
from weatherwork.sources.tables import read_table


def sample_labor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of the labor data for exploratory analysis."""
    return estimates.sample_figures(
        labor.trim_ids(read_table(spark, data_dir, "labor_data"))
    )


def sampled_yearly_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly mean unemployment rate and its standard error from a 10% sample."""
    return estimates.sampled_yearly_rates(
        labor.trim_ids(read_table(spark, data_dir, "labor_data"))
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly TMAX and TMIN quantiles for outlier-resistant color stops."""
    return estimates.temperature_quantiles(read_table(spark, data_dir, "observations"))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct station counts per measure, by month and by year."""
    return estimates.reporting_stations(read_table(spark, data_dir, "observations"))
