"""Tests for the substring join against a nested-loop reference implementation."""

import random

from tests.support import assert_same_rows, create_df
from weatherwork.operators.substring_join import substring_join


def assert_join_matches_reference(spark, titles, places):
    expected = [
        (title, county, state)
        for title in titles
        for county, state in places
        if None not in (title, county, state) and county in title and state in title
    ]
    titles_df = create_df(spark, "title string", [(title,) for title in titles])
    places_df = create_df(spark, "county string, state string", places)
    assert_same_rows(
        substring_join(titles_df, "title", places_df, ["county", "state"]), expected
    )
    return expected


def generate_random_case():
    rng = random.Random(1)

    def random_string(max_length):
        return "".join(rng.choices("aab é🌧\n", k=rng.randint(0, max_length)))

    return [random_string(40) for _ in range(150)], [
        (random_string(9), random_string(2)) for _ in range(200)
    ]


def test_random_texts(spark):
    assert len(assert_join_matches_reference(spark, *generate_random_case())) > 1000


def test_random_texts_without_broadcasts(spark, no_broadcasts):
    assert_join_matches_reference(spark, *generate_random_case())


def test_edge_case_names(spark):
    long_name = "Great " * 50 + "Lake"
    titles = ["Red Lake County, MN"] * 2 + [
        "x" * 5000 + f"{long_name}, MN",
        "St. (A) MN",
        "",
        None,
    ]
    counties = [
        "Lake",
        "Lake",
        "Red Lake",
        "LAKE",
        "Lake ",
        "St. (A)",
        "S.. ",
        "",
        None,
        long_name,
    ]
    assert_join_matches_reference(
        spark,
        titles,
        [(county, state) for county in counties for state in ("MN", "", None)],
    )


def test_empty_lookup_table(spark):
    assert_join_matches_reference(spark, ["Lake County, MN"], [])
