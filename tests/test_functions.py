"""Tests for column expressions on typical values and edge cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from weatherwork.functions import dates, series, text
from weatherwork.functions.colors import BLACK, BLUE, GREEN, color_channels
from weatherwork.functions.geo import grid_cell

VALID_NUMBERS = {"1": 1.0, " -2.50 ": -2.5, "+007": 7.0}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "T",
    "NaN",
    "Infinity",
    "1e3",
    "1d",
    "1.",
    ".5",
    "1 2",
    "\t1",
    "1\r",
]


@pytest.mark.parametrize(
    ("function", "input_type", "cases"),
    [
        (
            text.to_number,
            "string",
            VALID_NUMBERS | dict.fromkeys([*INVALID_NUMBERS, "9" * 400, None]),
        ),
        (
            text.to_integer,
            "string",
            {" +12 ": 12, "-2147483648": -(2**31), "2147483648": None},
        ),
        (text.to_integer, "string", dict.fromkeys([*INVALID_NUMBERS, "1.0"])),
        (
            text.to_compact_date,
            "string",
            {"20160229": date(2016, 2, 29), "20170229": None},
        ),
        (
            text.to_compact_date,
            "string",
            dict.fromkeys(["2017-01-01", " 20170101", "00000101"]),
        ),
        (
            series.area_code,
            "string",
            {"LAUCN27003": "CN270", "LAU03": "", "03": "", None: None},
        ),
        (series.period_number, "string", {"M10": 10, "Q1": 1, "M": None, "": None}),
        (dates.decade, "int", {1990: 1990, 1999: 1990, -1: -10}),
        (dates.week_start, "date", {date(2017, 1, 1): date(2016, 12, 26)}),
        (dates.week_start, "date", {date(2017, 1, 2): date(2017, 1, 2)}),
    ],
)
def test_expressions_return_expected_values(spark, function, input_type, cases):
    input_df = create_df(spark, f"x {input_type}", [(value,) for value in cases])
    assert dict(input_df.select("x", function(F.col("x"))).collect()) == cases


def test_grid_cell_floors_to_southwest_corner(spark):
    positions_df = create_df(
        spark, "lat double, lon double", [(-0.5, 4.99), (5.0, -5.0)]
    )
    assert_same_rows(positions_df.select(grid_cell(5)), [(-5, 0), (5, -5)])


def test_colors_interpolate_between_stops_and_clamp_out_of_range(spark):
    expected = [
        (-3.0, 0, 0, 0),
        (0.5, 0, 127.5, 0),
        (1.0, 0, 255, 0),
        (4.0, 0, 170, 85),
        (11.0, 0, 0, 255),
        (None, None, None, None),
    ]
    channels = color_channels(F.col("x"), {0: BLACK, 1: GREEN, 10: BLUE})
    assert_same_rows(
        create_df(spark, "x double", expected).select("x", *channels), expected
    )
