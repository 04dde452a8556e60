"""Check that every query with reference SQL matches DuckDB and has a scalable physical plan."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_rows import write_edge_case_tables
from tests.support import assert_matches_sql, get_physical_plan
from weatherwork.catalog import all_queries
from weatherwork.jobs import labor_reports

QUERIES = {name: query for name, query in all_queries().items() if query.sql}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    directory = tmp_path_factory.mktemp("data")
    write_edge_case_tables(data_root / "sf0.001", directory)
    return directory


@pytest.fixture
def unscalable_steps(spark, monkeypatch):
    """Find unscalable operators in the plans of a result and of its checkpoints and writes."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda result: {
        operator
        for plan in [*plans, get_physical_plan(result)]
        for operator in UNSCALABLE_OPERATORS
        if operator in plan
    }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_with_scalable_plan(spark, data_dir, unscalable_steps, name):
    result = QUERIES[name].run(spark, str(data_dir))
    assert not unscalable_steps(result)
    assert_matches_sql(result, QUERIES[name].sql, data_dir)


def test_detects_cross_join_inside_job(spark, data_dir, unscalable_steps, monkeypatch):
    def cross_join(facts, lookup, keys):
        return facts.crossJoin(lookup.drop(*keys))

    monkeypatch.setattr(labor_reports, "lookup_join", cross_join)
    assert unscalable_steps(QUERIES["county_unemployment"].run(spark, str(data_dir)))
