"""Tests for the physical plan properties that determine the main queries' performance."""

import pytest

from tests.support import get_physical_plan
from weatherwork.queries import labor, seasons, stations
from weatherwork.session import default_settings


@pytest.fixture
def plan_of(spark, data_root):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query: get_physical_plan(query(spark, str(data_root / "sf0.001")))


def test_station_means_use_single_scan_and_no_join(plan_of):
    plan = plan_of(stations.station_means)
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "In(measure, [TMAX,TMIN])" in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "query", [seasons.station_seasonal_amplitude, seasons.seasonal_forecast_check]
)
def test_all_curves_are_fitted_in_one_shuffle(plan_of, query):
    assert plan_of(query).count("Exchange") == 1


def test_snapshot_filter_is_pushed_down(plan_of):
    assert "EqualTo(year,2016), EqualTo(period,M10)" in plan_of(labor.rate_snapshot)


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(labor.top_unemployment_areas)
