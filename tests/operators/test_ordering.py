"""Tests for global row numbering and limits against a local sort."""

import random

import pytest

from tests.support import assert_same_rows, create_df
from weatherwork.operators.ordering import first_rows, add_row_numbers
from weatherwork.session import default_settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbers_are_consecutive_and_ordered(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0.0, 0.0, rng.random()]), i) for i in range(500)]
    numbered = add_row_numbers(
        create_df(spark, "value double, line int", rows), ["value", "line"], "n"
    )
    assert numbered.rdd.getNumPartitions() > 1
    assert numbered.collect() == [
        (*row, n) for n, row in enumerate(sorted(rows), start=1)
    ]


@pytest.mark.parametrize("limit", [3, 150, 1000])
def test_first_rows_handles_nulls_and_duplicates(spark, limit):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, "B", "a", "a", "a", "é"]), rng.choice([None, 1, 1, 2, 3]))
        for _ in range(300)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    assert_same_rows(
        first_rows(create_df(spark, "sid string, x int", rows), limit),
        sorted_rows[:limit],
    )
