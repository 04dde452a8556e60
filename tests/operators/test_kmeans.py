"""Test k-means against brute-force distance calculations."""

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df
from weatherwork.operators import kmeans
from weatherwork.operators.nearest_centre import nearest_centres

SCHEMA = "lat double, lon double"


@pytest.mark.parametrize("n_points", [0, 1, 5000])
@pytest.mark.parametrize("decimals", [0, 6])
def test_pruning_keeps_nearest_centre_and_breaks_ties_by_lowest_index(
    n_points, decimals
):
    rng = np.random.default_rng(1)
    points = rng.normal(0, 9, (2, n_points)).round(decimals)
    centres = rng.normal(0, 5, (2, 400)).round(decimals)
    sq_distances = np.square(points[:, :, None] - centres[:, None, :]).sum(axis=0)
    assert (nearest_centres(points, centres) == sq_distances.argmin(axis=1)).all()


def test_finds_separated_clusters_and_counts_duplicate_points(spark):
    rows = [(45.0, -93.0)] * 3 + [(46.0, -94.0), (-33.0, 151.0), (-34.0, 150.0)]
    centres_df = kmeans.fit_kmeans(create_df(spark, SCHEMA, rows), k=2).table(spark)
    assert_same_rows(
        centres_df.drop("cluster"), [(45.25, -93.25, 4, 1.5), (-33.5, 150.5, 2, 1.0)]
    )


def test_distinct_points_become_centres_when_fewer_than_k(spark):
    points_df = create_df(spark, SCHEMA, [(1.0, 2.0), (1.0, 2.0), (0.0, 0.0)])
    centres_df = kmeans.fit_kmeans(points_df, k=2000).table(spark)
    assert_same_rows(centres_df, [(0, 0.0, 0.0, 1, 0.0), (1, 1.0, 2.0, 2, 0.0)])


def test_dense_points_leave_few_empty_clusters(spark):
    dense_points = np.random.default_rng(2).normal(45, 0.01, (70_000, 2)).tolist()
    clustering = kmeans.fit_kmeans(
        create_df(spark, SCHEMA, [*dense_points, (-60.0, 170.0)]), k=30
    )
    assert clustering.sizes.sum() == 70_001
    assert np.count_nonzero(clustering.sizes) >= 25
    assert clustering.gain <= kmeans.SETTLED_GAIN * clustering.costs.sum()


def test_distributed_aggregation_matches_driver_aggregation(spark, monkeypatch):
    points_df = create_df(
        spark, SCHEMA, np.random.default_rng(3).normal(0, 20, (500, 2)).tolist()
    )
    expected_df = kmeans.fit_kmeans(points_df, k=4).table(spark)
    monkeypatch.setattr(kmeans, "MAX_FETCHED_TOTALS", 0)
    assert_same_rows(kmeans.fit_kmeans(points_df, k=4).table(spark), expected_df)


def test_labels_use_cluster_ids_from_centres_table(spark):
    centres_df = create_df(
        spark, f"cluster int, {SCHEMA}", [(7, 10.0, 0.0), (3, -10.0, 0.0)]
    )
    labelled_df = kmeans.label(
        create_df(spark, SCHEMA, [(1.0, 0.0), (0.0, 5.0)]), centres_df
    )
    assert_same_rows(labelled_df, [(1.0, 0.0, 7, 10.0, 0.0), (0.0, 5.0, 3, -10.0, 0.0)])
    assert kmeans.label(labelled_df.select("lat", "lon"), centres_df.limit(0)).isEmpty()


def test_warns_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.warns(UserWarning, match="not settled"):
        kmeans.fit_kmeans(
            create_df(spark, SCHEMA, [(n**2 / 9, 0.0) for n in range(20)]), k=2
        )


@pytest.mark.parametrize("n_points, k", [(1, 2), (5, 5), (3_001, 400)])
@pytest.mark.parametrize("in_grid_order", [True, False])
def test_kmeans_plus_plus_init_matches_brute_force(n_points, k, in_grid_order):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2, n_points)) * rng.choice([1, 30], n_points)
    weights = rng.integers(1, 50, n_points)
    if in_grid_order:
        points = points[:, points[0].argsort()]
    centre_indices = []
    sampling_weights = weights
    min_sq_distances = np.inf
    for random_value in np.random.default_rng(7).random(k):
        centre_indices.append(
            sampling_weights.cumsum().searchsorted(
                random_value * sampling_weights.sum()
            )
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            np.square(points - points[:, centre_indices[-1:]]).sum(axis=0),
        )
        sampling_weights = weights * min_sq_distances
    assert np.array_equal(
        kmeans._init_kmeans_plus_plus(points, weights, k, seed=7),
        points[:, centre_indices],
    )
