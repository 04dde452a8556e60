"""Test moments and annual curve fitting against NumPy reference results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from weatherwork.operators.moments import (
    moments,
    plane_rmse,
    merge_moments,
    sample_stddev,
)
from weatherwork.operators.seasonal import BY_DAY

DAYS = {
    "year": list(range(1, 367)),
    "three weeks": list(range(170, 191)),
    "three days": [1, 2, 3] * 7,
    "across words": [63, 64, 127, 128] * 5,
}
UNDERDETERMINED_DAYS = {"two days": [10, 200] * 10, "leap day": [1, 2, 366] * 7}


def fit_least_squares(days, values):
    angle = 2 * np.pi * np.array(days) / 365
    design_matrix = np.column_stack([np.sin(angle), np.cos(angle), np.ones(len(days))])
    weights = np.linalg.lstsq(design_matrix, values)[0]
    return *weights.tolist(), float(
        np.sqrt(np.mean((design_matrix @ weights - values) ** 2))
    )


@pytest.mark.parametrize("pooled", [False, True])
def test_curves_match_least_squares(spark, pooled):
    rng = np.random.default_rng(1)
    rows, expected = [], []
    for name, days in (DAYS | UNDERDETERMINED_DAYS).items():
        values = rng.normal(100, 30, len(days))
        rows += [(name, int(rng.integers(4)), *point) for point in zip(days, values)]
        expected.append(
            (name, *(fit_least_squares(days, values) if name in DAYS else [None] * 4))
        )
    points_df = create_df(spark, "name string, part int, day int, y double", rows)

    sums_df = BY_DAY.sums(
        points_df, ["name", "part"] if pooled else ["name"], F.col("day"), F.col("y")
    )
    if pooled:
        sums_df = merge_moments(
            sums_df, ["name"], ["m"], BY_DAY.merge_steps(F.col("steps")).alias("steps")
        )
    rmse = plane_rmse(F.col("curve"), F.col("m"))
    assert_same_rows(
        BY_DAY.with_curve(sums_df).select("name", "curve.*", rmse), expected
    )


def test_merged_stddev_is_stable_with_large_offset_and_zero_for_equal_values(spark):
    close_values = [1e6 + 0.01 * i for i in range(30)]
    rows = [("close", i % 7, x) for i, x in enumerate(close_values)]
    rows += [("equal", i % 7, 0.1) for i in range(30)] + [
        ("one", 0, 5.0),
        ("one", 1),
        ("none", 0),
    ]
    grouped = create_df(spark, "name string, part int, x double", rows).groupBy(
        "name", "part"
    )
    merged_df = merge_moments(
        grouped.agg(moments(x=F.col("x")).alias("m")), ["name"], ["m"]
    )
    assert dict(merged_df.select("name", sample_stddev(F.col("m"))).collect()) == {
        "close": pytest.approx(np.std(close_values, ddof=1), rel=1e-7),
        "equal": 0.0,
        "one": None,
        "none": None,
    }
