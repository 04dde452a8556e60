"""Clustering has no unique correct result, so these tests check invariants and fit quality."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows
from weatherwork.queries import climate, deliveries, reports

POSITION = ["lat", "lon"]
CENTRE = ["centre_lat", "centre_lon"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def stations(data_dir):
    return pd.read_parquet(f"{data_dir}/stations.parquet").dropna(subset=POSITION)


def squared_distances(points, centroids):
    return np.square(np.asarray(points)[:, None] - np.asarray(centroids)[None]).sum(
        axis=2
    )


def assert_valid_centroids(stations, centroids, k):
    distances = squared_distances(stations[POSITION], centroids)
    labels = distances.argmin(axis=1)
    cost = distances.min(axis=1).sum()
    means = stations[POSITION].groupby(labels).transform("mean")
    assert k / 2 <= len(set(labels)) <= k
    assert np.square(stations[POSITION] - means).to_numpy().sum() >= 0.99 * cost
    return labels, cost


def assert_assigned_to_nearest_centroid(assignments):
    assigned_distances = np.square(
        assignments[POSITION].to_numpy() - assignments[CENTRE].to_numpy()
    ).sum(axis=1)
    min_distances = squared_distances(
        assignments[POSITION], assignments[CENTRE].drop_duplicates()
    ).min(axis=1)
    assert assigned_distances == pytest.approx(min_distances)


def compute_expected_profile(readings):
    """Compute a group's statistics from its raw readings, or return None if there are too few."""
    highs, lows, precip = (
        readings[readings.measure == name] for name in ("TMAX", "TMIN", "PRCP")
    )
    if len(highs) < 20 or len(lows) < 20 or len(precip) < 3:
        return None
    values = [
        *readings[POSITION].mean(),
        *readings[POSITION].std(),
        *(highs.value.mean(), lows.value.mean(), highs.value.std(), lows.value.std()),
        *(precip.value.mean(), fit_amplitude(highs), fit_amplitude(lows)),
    ]
    return [None if np.isnan(value) else float(value) for value in values]


def fit_amplitude(readings):
    readings = readings.dropna(subset=["date", "value"])
    days = pd.to_datetime(readings.date).dt.dayofyear.to_numpy()
    if len(set(days % 365)) < 3:
        return np.nan
    angle = 2 * np.pi * days / 365
    design_matrix = np.column_stack([np.sin(angle), np.cos(angle), np.ones(len(days))])
    return np.hypot(*np.linalg.lstsq(design_matrix, readings.value)[0][:2])


def compute_cluster_profiles(observations, members):
    profiles = {
        cluster: compute_expected_profile(rows)
        for cluster, rows in observations.merge(members).groupby("cluster")
    }
    return [(cluster, *values) for cluster, values in profiles.items() if values]


def test_cluster_centroids(spark, data_dir, stations):
    centroids = climate.station_cluster_centres(spark, data_dir).toPandas()
    labels, cost = assert_valid_centroids(stations, centroids[POSITION], 2000)
    assert centroids.n_stations.tolist() == np.bincount(labels).tolist()
    assert centroids.cost.sum() == pytest.approx(cost)


def test_cost_decreases_as_k_increases(spark, data_dir, stations):
    fits = climate.cluster_count_sweep(spark, data_dir).toPandas().groupby("k")
    costs = [
        assert_valid_centroids(stations, centroids[POSITION], k)[1]
        for k, centroids in fits
    ]
    assert fits.n_stations.sum().to_dict() == dict.fromkeys(
        [20, 100, 500, 2000], len(stations)
    )
    assert fits.total_cost.first().tolist() == pytest.approx(costs)
    assert costs == sorted(costs, reverse=True)


def test_cluster_map(spark, data_dir, stations):
    points = climate.station_cluster_map(spark, data_dir).toPandas()
    assert sorted(points.sid) == sorted(stations.sid)
    assert_assigned_to_nearest_centroid(points.rename(columns={"x": "lon", "y": "lat"}))
    assert points.r.tolist() == pytest.approx(
        (255 - abs(points.cluster - 1000) * 0.255).tolist()
    )


def test_new_stations_are_assigned_to_existing_clusters(spark, data_dir, stations):
    assignments = climate.assign_new_stations(spark, data_dir).toPandas()
    n_delivered = deliveries.station_records(spark, data_dir).count()
    counts = assignments.source.value_counts().to_dict()
    assert counts == {"stored": len(stations), "delivered": n_delivered}
    assert_assigned_to_nearest_centroid(assignments)
    assert_valid_centroids(stations, assignments[CENTRE].drop_duplicates(), 2000)


def test_refined_regions_match_twenty_lloyd_iterations(spark, data_dir, stations):
    cells = (np.floor(stations[POSITION] / 10) * 10).astype(int)
    initial_centroids = stations[POSITION].groupby([cells.lat, cells.lon]).mean()
    centroids = initial_centroids.reset_index(drop=True)
    for _ in range(20):
        labels = squared_distances(stations[POSITION], centroids).argmin(axis=1)
        centroids.update(stations[POSITION].groupby(labels).mean())
    sizes = np.bincount(labels, minlength=len(centroids)).tolist()
    expected = zip(
        initial_centroids.index.tolist(), centroids.to_numpy().tolist(), sizes
    )
    assert_same_rows(climate.refine_grid_regions(spark, data_dir), expected)


def test_region_profiles_match_member_observations(spark, data_dir):
    regions = reports.climate_regions(spark, data_dir)
    members = regions.selectExpr("cluster", *CENTRE, "inline(members)").toPandas()
    observations = deliveries.observation_records(spark, data_dir).toPandas()
    assert len(members) > 0
    assert_assigned_to_nearest_centroid(members)
    assert_same_rows(
        regions.drop("members", *CENTRE),
        compute_cluster_profiles(observations, members),
    )


def test_profiles_match_cluster_assignments_with_same_seed(spark, data_dir):
    members = climate.station_clusters(spark, data_dir).toPandas()
    observations = pd.read_parquet(f"{data_dir}/observations.parquet")
    result = climate.cluster_climate_profile(spark, data_dir).drop(*CENTRE)
    assert_same_rows(result, compute_cluster_profiles(observations, members))


def test_climate_types(spark, data_dir):
    values = (
        pd.read_parquet(f"{data_dir}/observations.parquet")
        .groupby(["sid", "measure"])
        .value
    )
    n, mean, std = (values.agg(name).unstack() for name in ("count", "mean", "std"))
    expected = pd.concat([mean.TMAX, mean.TMIN, std.TMAX, mean.PRCP], axis=1)
    expected = expected[(n.TMAX >= 20) & (n.TMIN >= 20) & (n.PRCP >= 3)]

    features = climate.climate_types(spark, data_dir).toPandas().set_index("sid")
    labels = features.pop("climate_type")
    assert_same_rows(features.itertuples(), expected.itertuples())
    z_scores = (features - features.mean()) / features.std()
    centroids = z_scores.groupby(labels).mean()
    assert 6 <= len(centroids) <= 8
    assert (
        np.mean(
            centroids.index[squared_distances(z_scores, centroids).argmin(axis=1)]
            == labels
        )
        >= 0.95
    )
