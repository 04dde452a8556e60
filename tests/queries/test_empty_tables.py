"""Check that queries with data-dependent plans handle empty input tables."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql
from weatherwork.catalog import all_queries

QUERY_NAMES = [
    "climate_regions",
    "climate_types",
    "county_unemployment_climate",
    "daily_weather_summary",
    "high_temperature_histogram",
    "overall_high_curve",
    "rain_scatter",
    "refine_grid_regions",
    "refresh_station_months",
    "station_temperature_model",
    "stream_load_observations",
    "stream_record_highs",
    "upsert_observations",
]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table_path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), directory / table_path.name
        )
    return directory


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_handles_empty_tables(spark, data_dir, name):
    query = all_queries()[name]
    result = query.run(spark, str(data_dir))
    if query.sql:
        assert_matches_sql(result, query.sql, data_dir)
    else:
        assert result.isEmpty()
