"""Check that sample and sketch estimates are within their error bounds of the exact results."""

import math
from collections import Counter

import pandas as pd
import pytest

from weatherwork.queries import estimates, labor


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def observations(data_dir):
    df = pd.read_parquet(f"{data_dir}/observations.parquet").dropna(subset=["date"])
    dates = pd.to_datetime(df.date).dt
    return df.assign(year=dates.year, month=dates.month)


def is_approx_ten_percent(sample_size, total):
    return abs(sample_size - total / 10) <= 6 * math.sqrt(0.09 * total) + 1


def test_sample_is_deterministic_and_about_ten_percent(spark, data_dir):
    population = Counter(labor.typed_figures(spark, data_dir).collect())
    sample = Counter(estimates.sample_labor_data(spark, data_dir).collect())
    assert sample <= population
    assert is_approx_ten_percent(sample.total(), population.total())
    assert sample == Counter(estimates.sample_labor_data(spark, data_dir).collect())


def test_sampled_rates_are_within_error_bounds(spark, data_dir):
    rates = (
        labor.rate_figures(spark, data_dir).dropna(subset=["year", "value"]).toPandas()
    )
    result = estimates.sampled_yearly_unemployment(spark, data_dir).collect()
    assert {
        row.year: row.n_rows for row in result
    } == rates.year.value_counts().to_dict()
    for row in result:
        exact = rates.value[rates.year == row.year]
        assert is_approx_ten_percent(row.n_sampled, row.n_rows)
        if row.n_sampled >= 30:
            std_error = exact.std(ddof=0) / math.sqrt(row.n_sampled)
            assert abs(row.est_rate - exact.mean()) <= 6 * std_error
            assert std_error / 2 < row.std_error < std_error * 2


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, data_dir, observations
):
    groups = observations.dropna(subset=["value"]).groupby(["measure", "month"]).value
    result = estimates.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(result) == 24
    for row in result:
        values = groups.get_group((row.measure, row.month))
        assert row.n_values == len(values)
        for quantile, estimate in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_monthly_and_yearly_station_counts_are_within_tolerance(
    spark, data_dir, observations
):
    monthly_and_yearly = pd.concat([observations, observations.assign(month=0)]).dropna(
        subset=["sid"]
    )
    exact = monthly_and_yearly.groupby(["measure", "year", "month"]).sid.agg(
        ["size", "nunique"]
    )
    result = estimates.approx_reporting_stations(spark, data_dir).collect()
    assert len(result) == len(exact)
    for row in result:
        n_rows, n_stations = exact.loc[(row.measure, row.year, row.month)]
        assert row.n_rows == n_rows
        assert abs(row.n_stations - n_stations) <= max(2, 0.05 * n_stations)
