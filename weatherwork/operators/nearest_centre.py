"""Executor-side k-means routines that process one Arrow batch at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Blocks of points are halved until their distance matrix has at most about this many entries.
BLOCK_DISTANCES = 30_000


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Both arrays have one row per axis. A compact block of points has few candidate
    centres, so blocks are split repeatedly and the other centres pruned by bounding box.
    """
    labels = np.empty(points.shape[1], dtype=np.int32)
    stack = (
        [(np.arange(len(labels)), np.arange(centres.shape[1]))] if len(labels) else []
    )
    while stack:
        indices, candidates = stack.pop()
        block = points.take(indices, axis=1)
        candidate_coords = centres.take(candidates, axis=1)
        low = block.min(axis=1, keepdims=True)
        high = block.max(axis=1, keepdims=True)
        lower_bounds = np.square(
            candidate_coords - candidate_coords.clip(low, high)
        ).sum(axis=0)
        upper_bounds = np.square(
            np.maximum(candidate_coords - low, high - candidate_coords)
        ).sum(axis=0)
        candidates = candidates[lower_bounds <= upper_bounds.min()]
        if len(indices) == 1 or len(indices) * len(candidates) <= BLOCK_DISTANCES:
            deltas = block[:, :, None] - centres.take(candidates, axis=1)[:, None, :]
            labels[indices] = candidates[np.square(deltas).sum(axis=0).argmin(axis=1)]
        else:
            middle = len(indices) // 2
            order = np.argpartition(block[(high - low).argmax()], middle)
            stack += [
                (indices[order[:middle]], candidates),
                (indices[order[middle:]], candidates),
            ]
    return labels


def label_batches(
    clusters: np.ndarray, centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add `cluster`, `centre_lat` and `centre_lon` to batches with `lat` and `lon` columns."""
    for batch in batches:
        labels = nearest_centres(to_coordinate_array(batch), centres)
        yield pa.record_batch(
            [*batch.columns, clusters[labels], *centres.take(labels, axis=1)],
            names=[*batch.schema.names, "cluster", "centre_lat", "centre_lon"],
        )


def total_batches(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's weighted positions to one row per cluster.

    Each row holds the total `weight` and the weighted sums of `lat`, `lon` and
    squared distance to the centre (`cost`).
    """
    totals = np.zeros((4, centres.shape[1]))
    for batch in batches:
        points = to_coordinate_array(batch)
        weights = batch["weight"].to_numpy()
        labels = nearest_centres(points, centres)
        costs = np.square(points - centres.take(labels, axis=1)).sum(axis=0)
        for total, values in zip(totals, (1, *points, costs)):
            total += np.bincount(labels, weights * values, minlength=len(total))
    non_empty = np.flatnonzero(totals[0]).astype(np.int32)
    yield pa.record_batch(
        [non_empty, *totals.take(non_empty, axis=1)],
        names=["cluster", "weight", "lat", "lon", "cost"],
    )


def to_coordinate_array(data: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the `lat` and `lon` columns as a (2, n) array."""
    return np.stack([data["lat"].to_numpy(), data["lon"].to_numpy()])
