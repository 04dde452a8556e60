"""Test the nearest-neighbour join against a brute-force search."""

import math
import random

from tests.support import assert_same_rows, create_df
from weatherwork.operators.nearest import nearest_join

TIE_TOLERANCE = 1e-12


def assert_nearest_matches_reference(spark, points, sites):
    expected = []
    for point_id, point in enumerate(points if sites else []):
        distances = [math.dist(point, site) for site in sites]
        min_distance = min(distances)
        site_id = next(
            i
            for i, distance in enumerate(distances)
            if distance <= min_distance + TIE_TOLERANCE
        )
        expected.append((point_id, site_id, distances[site_id]))

    def create_indexed_df(id_col, rows):
        schema = f"{id_col} int, lat double, lon double"
        return create_df(
            spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)]
        )

    actual_df = nearest_join(
        create_indexed_df("id", points),
        ["id"],
        create_indexed_df("site", sites),
        "site",
        TIE_TOLERANCE,
    )
    assert_same_rows(actual_df, expected)


def generate_gaussian_points(seed, n, centre, stddev):
    rng = random.Random(seed)
    return [
        (rng.gauss(centre[0], stddev), rng.gauss(centre[1], stddev)) for _ in range(n)
    ]


def test_dense_regions_and_outliers(spark):
    sites = generate_gaussian_points(
        1, 1500, (45, -93), 0.05
    ) + generate_gaussian_points(2, 100, (0, 0), 50)
    points = generate_gaussian_points(3, 60, (45, -93), 0.1) + generate_gaussian_points(
        4, 60, (0, 0), 200
    )
    assert_nearest_matches_reference(spark, points, sites)


def test_nearest_join_works_without_broadcast(spark, no_broadcasts):
    assert_nearest_matches_reference(
        spark,
        generate_gaussian_points(1, 30, (0, 0), 20),
        generate_gaussian_points(2, 200, (0, 0), 20),
    )


def test_breaks_ties_by_lowest_id_across_grid_cells(spark):
    sites = [(0.0, 4.0 + 1e-13), (-4.0, 0.0), (4.0, 0.0), (4.0, 0.0), (64.0, -64.0)]
    assert_nearest_matches_reference(
        spark, [(0.0, 0.0), (4.0, 0.0), (500.0, -500.0)], sites
    )


def test_single_site_at_origin_and_empty_sites(spark):
    assert_nearest_matches_reference(spark, [(3.0, 4.0)], [(0.0, 0.0)])
    assert_nearest_matches_reference(spark, [(3.0, 4.0)], [])
