import math

import numpy as np
import pyarrow as pa

from tests.llm.support import compute_expected_components, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from weatherwork.llm import embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def run_embedding_components(spark, rows, **options):
    vectors_df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    return embeddings.embedding_components(vectors_df, label_col="label", **options)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_edge_counts_in_tiled_dense_cluster_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 100)
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(500, 16)))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[0], (350, 1)), 0.988, rng)
    above_threshold = make_vectors_at_cosine(base_vectors[:80], 0.9801, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[80:160], 0.9799, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            above_threshold,
            below_threshold,
            cluster[:20],
            cluster[:20],
        ]
    )
    labels = np.ones(len(vectors), dtype=int)
    labels[::7] = 2
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = compute_expected_components(
        range(len(vectors)), np.argwhere(adjacency)
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert_same_rows(
        run_embedding_components(
            spark,
            rows,
            settings=embeddings.ForestSettings(leaf_size=32, trees_at_once=3),
        ),
        [
            (n, int(adjacency[n].sum()) - 1, component_id, n == component_id)
            for n, component_id in enumerate(component_ids)
        ],
    )


def test_recall_at_threshold_with_forest_sized_for_billion_vectors():
    rng = np.random.default_rng(1)
    sample = normalize_vectors(rng.normal(size=(4_000, 64)))
    vectors = normalize_vectors(rng.normal(size=(500, 64)))
    forest = embeddings.Forest.fit(
        pa.array(list(sample)), 10**9, 0.98, embeddings.ForestSettings()
    )
    leaves, neighbour_leaves = (
        forest.leaves(pa.array(list(batch))).to_pylist()
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert (
        np.mean(
            [
                not set(left).isdisjoint(right)
                for left, right in zip(leaves, neighbour_leaves)
            ]
        )
        > 0.97
    )
    assert np.mean(list(map(len, leaves))) < 5 * forest.settings.trees


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(31, [1e300, 0.0], 1), (31, [1e300, -0.0], 1), (30, [1e-300, 0.0], 1)]
    rows.append((None, [1.0, 0.0], 1))
    expected_connected = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    assert_same_rows(
        run_embedding_components(spark, rows), expected_singletons + expected_connected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_components(spark, []).count() == 0
