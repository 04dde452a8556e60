"""Tests for the k-nearest-neighbour join against a brute-force search."""

import math
import random
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_matches_sql, create_df
from weatherwork.operators import nearest_in_tile, neighbours
from weatherwork.operators.neighbours import TILE_PAIRS, knn_join
from weatherwork.queries import nearby

SCHEMA = "day int, lat double, lon double, name string"


@pytest.mark.parametrize("tile_pairs", [TILE_PAIRS, 6_000])
def test_knn_join_handles_skew_ties_remote_points_and_small_groups(spark, tile_pairs):
    rng = random.Random(1)
    sites = [
        (1, float(rng.randint(0, 9)), rng.gauss(0, 3) // 1, f"é{n}") for n in range(300)
    ]
    sites += [(1, 0.0, 0.0, f"stacked{n}") for n in range(100)] + [
        (2, 5.0, 5.0, "alone")
    ]
    points = {
        (1, rng.uniform(0, 9) // 0.5 / 2, rng.uniform(-9, 9) // 1) for _ in range(200)
    }
    points |= {(1, -20.0, 30.0), (2, 0.0, 0.0), (3, 0.0, 0.0)}

    def brute_force_knn(point):
        same_day_sites = [site for site in sites if site[0] == point[0]]
        ranked = sorted(
            (round(math.dist(point[1:], site[1:3]), 9), site[3])
            for site in same_day_sites
        )
        return [name for _, name in ranked[:3]]

    tables = create_df(spark, SCHEMA, points), create_df(
        spark, SCHEMA, [*sites, (4, 0.0, 0.0, "unasked")]
    )
    result = knn_join(*tables, ["day"], "name", 3, tile_pairs).collect()
    assert sorted(
        (*row[:3], [site.name for site in row.nearest]) for row in result
    ) == sorted((*point, brute_force_knn(point)) for point in points if point[0] != 3)


def test_large_tile_search_is_exact_without_computing_all_distances(monkeypatch):
    rng = np.random.default_rng(1)
    point_coords, site_coords = (
        rng.standard_t(2, (2, 20_001)).round(1) for _ in range(2)
    )
    points = pa.table({"lat": point_coords[0], "lon": point_coords[1]})
    sites = pa.table(
        {"lat": site_coords[0], "lon": site_coords[1], "id": np.arange(20_001)}
    )
    original = nearest_in_tile._squared_distances
    sizes = []

    def distance_spy(*positions):
        squared_distances = original(*positions)
        sizes.append(squared_distances.size)
        return squared_distances

    def extract_ids(_, nearest):
        return [pa.array(nearest[None].numbers("id").tolist())]

    monkeypatch.setattr(nearest_in_tile, "_squared_distances", distance_spy)
    schema = points.schema.append(pa.field("ids", pa.list_(pa.int64())))
    result = nearest_in_tile.rank_sites(
        "id", 5, None, extract_ids, schema, points, sites
    )["ids"]
    assert sum(sizes) < len(points) * len(sites) / 20
    for i in range(0, len(points), 50):
        distances = np.hypot(*(site_coords - point_coords[:, i, None])).round(9)
        assert result[i].as_py() == distances.argsort(kind="stable")[:5].tolist()


def test_quadrant_split_keeps_remote_stations_for_sparse_measure(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 700)
    grid = [(f"s{n}", float(n // 20), float(n % 20)) for n in range(400)]
    day = date(2017, 1, 1)
    received_at = datetime(2017, 1, 3)
    readings = [(sid, day, "TMAX", lat * lon, received_at) for sid, lat, lon in grid]
    readings += [
        ("far", day, "PRCP", 7.0, received_at),
        ("s0", date(2017, 1, 2), "TMIN", 1.0, received_at),
    ]
    stored("observations", readings)
    stored("stations", [*grid, ("far", -60.0, 170.0)])
    stored(
        "zip_codes",
        [(sid, lat + 0.5, lon // 2 * 2, "", "ZZ", sid) for sid, lat, lon in grid],
    )
    weather = nearby.county_daily_weather(spark, str(tmp_path))
    assert_matches_sql(weather, nearby.COUNTY_DAILY_WEATHER_SQL, tmp_path)
