"""Test skew joins and lookup joins against standard Spark joins."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, get_physical_plan
from weatherwork.operators import joins
from weatherwork.operators.joins import Lookup, lookup_join, skew_join


@pytest.fixture
def sides(spark):
    left_rows = (
        [("hot", i % 40) for i in range(90)]
        + [("tall", 1)] * 30
        + [("rare", 1), (None, 1)]
    )
    right_rows = [("hot", i) for i in range(50)] + [
        ("tall", None),
        ("rare", 2),
        ("lone", 3),
        (None, 4),
    ]
    return create_df(spark, "key string, x int", left_rows), create_df(
        spark, "key string, y int", right_rows
    )


def test_skew_join_matches_standard_join_and_balances_partitions(sides):
    left_df, right_df = sides
    joined_df = skew_join(left_df, right_df, ["key"], band_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 90 * 50 / 2


def test_skew_join_works_without_broadcast(sides, no_broadcasts):
    left_df, right_df = sides
    joined_df = skew_join(left_df, right_df, ["key"], band_rows=10)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_skew_join_skips_salting_without_hot_keys(sides):
    plan = get_physical_plan(skew_join(*sides, ["key"]))
    assert "band" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize("n_crowded", [0, 500])
def test_skew_join_scales_partition_count_to_bound_partition_size(
    spark, monkeypatch, n_crowded
):
    monkeypatch.setattr(joins, "TASK_ROWS", 200, raising=False)
    left_df = spark.range(4_000).select(
        F.greatest("id", F.lit(n_crowded)).alias("key"), "id"
    )
    right_df = spark.range(4_000).select(F.col("id").alias("key"))
    joined_df = skew_join(left_df, right_df, ["key"], band_rows=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 200


def test_small_lookup_is_broadcast(sides):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(*sides, ["key"]))


def test_large_lookup_is_shuffled(sides, no_broadcasts):
    left_df, right_df = sides
    joined_df = lookup_join(left_df, right_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_lookup_size_includes_nested_strings(spark):
    df = spark.range(10).select(
        F.struct(F.lit("é" * 500).alias("text")).alias("record")
    )
    assert 10_000 < Lookup.measure(df).n_bytes < 11_000
