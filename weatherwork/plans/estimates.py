"""Approximate statistics for large tables, using sampling and sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.plans import labor
from weatherwork.plans.readings import HIGH, LOW, has_complete_key, is_measure

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# HyperLogLog sketches with 2**15 buckets estimate distinct counts with a 0.6% standard error.
SKETCH_LG_CONFIG_K = 15


def sample_figures(
    figures: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample figures with probability `fraction`; reproducible for the same seed and files."""
    return figures.select(labor.FIGURE_COLUMNS).sample(fraction=fraction, seed=seed)


def sampled_yearly_rates(
    figures: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Estimate each year's mean unemployment rate and its standard error from a sample."""
    return (
        labor.filter_rates(figures)
        .where(F.col("year").isNotNull() & F.col("value").isNotNull())
        .select("year", F.when(F.rand(seed) < fraction, F.col("value")).alias("drawn"))
        .groupBy("year")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("drawn").alias("n_sampled"),
            F.avg("drawn").alias("est_rate"),
            F.try_divide(F.stddev_samp("drawn"), F.sqrt(F.count("drawn"))).alias(
                "std_error"
            ),
        )
    )


def temperature_quantiles(observations: DataFrame) -> DataFrame:
    """Compute approximate quantiles of raw highs and lows per calendar month."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        observations.where(is_measure(HIGH, LOW))
        .where(F.col("date").isNotNull() & F.col("value").isNotNull())
        .groupBy("measure", F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def reporting_stations(observations: DataFrame) -> DataFrame:
    """Estimate distinct stations per measure, year and month, with yearly rollups as month 0.

    Yearly rollups merge the monthly sketches, so the readings are sketched only once.
    """
    monthly_sketches = (
        observations.where(has_complete_key())
        .groupBy(
            "measure", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("sid"), SKETCH_LG_CONFIG_K).alias("stations"),
        )
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit(0))))
        .groupBy("measure", "year", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("n_stations"),
        )
    )
