"""Executor-side k-nearest-neighbour search that processes one tile at a time.

A tile's points are repeatedly split into four blocks, pruning each block's candidate sites,
so every point is compared with only a few dozen sites regardless of how many the tile has.
"""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TIE_DECIMALS = 9
DISTANCES_AT_ONCE = 100_000
BLOCK_POINTS = 16
# Margin added to the pruning radius to allow for ties and rounding errors.
REACH_MARGIN = 1e-6


class KnnResult(NamedTuple):
    """Nearest neighbours: `chosen[i]` indexes the `sites` nearest to point `i`, closest first."""

    sites: pa.Table
    chosen: np.ndarray
    distances: np.ndarray

    def numbers(self, column: str) -> np.ndarray:
        """Return the neighbours' values for a numeric column, in the same shape as `chosen`."""
        return self.sites[column].to_numpy()[self.chosen]


# Results for each site kind in a tile. The key is `None` if sites aren't grouped by kind.
KnnResultsByKind = dict[Any, KnnResult]
SummaryFn = Callable[[pa.Table, KnnResultsByKind], list[pa.Array]]


class Candidates(NamedTuple):
    """A ragged array: `sites` concatenates `counts[i]` sorted site indices for each `blocks[i]`."""

    blocks: np.ndarray
    counts: np.ndarray
    sites: np.ndarray


def rank_sites(
    site_id: str,
    k: int,
    kind: str | None,
    summarise: SummaryFn,
    schema: pa.Schema,
    points: pa.Table,
    sites: pa.Table,
) -> pa.Table:
    """Find each point's `k` nearest sites per kind and append the columns from `summarise`."""
    if not len(points) or not len(sites):
        return schema.empty_table()
    sites = sites.combine_chunks().sort_by(site_id)
    sites_by_kind = {None: sites}
    if kind:
        kinds = sites[kind].unique()
        sites_by_kind = {
            value.as_py(): sites.filter(pc.equal(sites[kind], value)) for value in kinds
        }
    coords = _to_coordinate_array(points)
    blocks = _build_kd_blocks(coords)
    results = {
        name: _find_k_nearest(coords, blocks, group, k)
        for name, group in sites_by_kind.items()
    }
    summary_cols = summarise(points, results)
    return pa.table(
        [*points.select(schema.names[: -len(summary_cols)]).columns, *summary_cols],
        schema=schema,
    )


def listing(
    details: list[str], points: pa.Table, found: KnnResultsByKind
) -> list[pa.Array]:
    """Return each point's neighbours as an array of structs with `details` and `distance`."""
    ((sites, indices, distances),) = found.values()
    columns = [sites[name].combine_chunks().take(indices.ravel()) for name in details]
    entries = pa.StructArray.from_arrays(
        [*columns, distances.ravel()], [*details, "distance"]
    )
    offsets = pa.array(np.arange(len(points) + 1) * indices.shape[1], pa.int32())
    return [pa.ListArray.from_arrays(offsets, entries)]


def weighted_means(
    column: str,
    kinds: list,
    min_distance: float,
    points: pa.Table,
    found: KnnResultsByKind,
) -> list[pa.Array]:
    """Return the mean of `column` per kind, weighted by inverse squared distance.

    A final array holds the distance to each point's farthest neighbour.
    """

    def weighted_mean(neighbours: KnnResult) -> pa.Array:
        sq_dists = np.maximum(neighbours.distances, min_distance) ** 2
        return pa.array(
            (neighbours.numbers(column) / sq_dists).sum(axis=1)
            / (1 / sq_dists).sum(axis=1)
        )

    nulls = pa.nulls(len(points), pa.float64())
    max_distances = pa.array(
        np.max(
            [neighbours.distances.max(axis=1) for neighbours in found.values()], axis=0
        )
    )
    return [
        *(weighted_mean(found[kind]) if kind in found else nulls for kind in kinds),
        max_distances,
    ]


def median_of_others(
    column: str,
    site_id: str,
    fewest: int,
    most: int,
    points: pa.Table,
    found: KnnResultsByKind,
) -> list[pa.Array]:
    """Return the leave-one-out median of `column` over up to `most` neighbours.

    Sites with the point's own id are excluded. The result is null if fewer than `fewest` remain.
    """
    (neighbours,) = found.values()
    ids = neighbours.sites[site_id]
    other_id_masks = [
        pc.not_equal(ids.take(indices), points[site_id])
        for indices in neighbours.chosen.T
    ]
    is_used = np.stack([mask.to_numpy() for mask in other_id_masks], axis=1)
    is_used &= is_used.cumsum(axis=1) <= most
    sorted_values = np.sort(np.where(is_used, neighbours.numbers(column), np.nan))
    rows = np.arange(len(points))
    counts = is_used.sum(axis=1)
    median = (
        sorted_values[rows, (counts - 1) // 2] + sorted_values[rows, counts // 2]
    ) / 2
    return [pa.array(median, mask=counts < fewest)]


def _to_coordinate_array(table: pa.Table) -> np.ndarray:
    return np.stack([table[axis].to_numpy() for axis in ("lat", "lon")]).astype(
        np.float64
    )


def _build_kd_blocks(at: np.ndarray) -> np.ndarray:
    """Return one row of point indices per k-d tree leaf, splitting each block on its longer axis.

    A few points are repeated to pad the rows to equal length.
    """
    n_points = at.shape[1]
    depth = ((n_points - 1) // BLOCK_POINTS).bit_length()
    blocks = np.arange(n_points + -n_points % 2**depth)[None] % n_points
    for _ in range(depth):
        lat, lon = at.take(blocks, axis=1)
        split_coords = np.where(
            (np.ptp(lat, axis=1) > np.ptp(lon, axis=1))[:, None], lat, lon
        )
        half = blocks.shape[1] // 2
        blocks = np.take_along_axis(
            blocks, split_coords.argpartition(half), axis=1
        ).reshape(-1, half)
    return blocks


def _find_k_nearest(
    at: np.ndarray, blocks: np.ndarray, sites: pa.Table, k: int
) -> KnnResult:
    site_coords = _to_coordinate_array(sites)
    eligible_indices = _limit_sites_per_position(site_coords, k)
    k = min(k, len(eligible_indices))
    # Append a sentinel site at infinity for the -1 padding in candidate rows.
    site_coords = np.append(
        site_coords.take(eligible_indices, axis=1), [[np.inf], [np.inf]], axis=1
    )
    block_coords = at.take(blocks, axis=1)
    neighbour_indices = np.empty((k, at.shape[1]), dtype=np.int64)
    distances = np.empty((k, at.shape[1]))
    for block_ids, candidates in _iter_padded_batches(
        _prune_candidates(block_coords, site_coords, k)
    ):
        n_candidates = candidates.shape[1]
        exact_dists = _squared_distances(
            block_coords[:, block_ids], site_coords.take(candidates, axis=1)
        )
        exact_dists = np.sqrt(exact_dists, out=exact_dists).ravel()
        rounded_dists = exact_dists.round(TIE_DECIMALS)
        point_indices = blocks[block_ids].ravel()
        rows = np.arange(len(point_indices))
        point_offsets = rows * n_candidates
        block_offsets = rows // blocks.shape[1] * n_candidates
        for rank in range(k):
            nearest = rounded_dists.reshape(-1, n_candidates).argmin(axis=1)
            neighbour_indices[rank][point_indices] = candidates.take(
                block_offsets + nearest
            )
            nearest += point_offsets
            distances[rank][point_indices] = exact_dists[nearest]
            rounded_dists[nearest] = np.inf
    return KnnResult(sites, eligible_indices[neighbour_indices].T, distances.T)


def _limit_sites_per_position(at: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first `k` sites at each distinct position."""
    positions = at[0] + 1j * at[1]
    order = positions.argsort(kind="stable")
    positions = positions[order]
    return np.delete(np.arange(len(order)), order[k:][positions[k:] == positions[:-k]])


def _prune_candidates(
    block_coords: np.ndarray, site_at: np.ndarray, k: int
) -> Candidates:
    """Find each leaf block's candidate sites by pruning its ancestors' candidates top-down.

    If k sites lie within d of a block's centre and its points within r, then every point has
    k sites within d + r, so sites farther than d + 2r from the centre can be pruned.
    """
    n_sites = site_at.shape[1] - 1
    n_leaves = block_coords.shape[1]
    leaf_mins = block_coords.min(axis=2)
    leaf_maxes = block_coords.max(axis=2)
    remaining = Candidates(np.array([0]), np.array([n_sites]), np.arange(n_sites))
    while (n_blocks := len(remaining.blocks)) < n_leaves:
        n_children = min(4, n_leaves // n_blocks)
        low = leaf_mins.reshape(2, n_blocks, n_children, -1).min(axis=3)
        high = leaf_maxes.reshape(2, n_blocks, n_children, -1).max(axis=3)
        centres = (low + high) / 2
        diameters = np.hypot(*(high - low))
        child_batches = []
        for block_ids, candidates in _iter_padded_batches(remaining):
            sq_dists = _squared_distances(
                centres[:, block_ids], site_at.take(candidates, axis=1)
            )
            radii = (
                np.sqrt(np.partition(sq_dists, k - 1)[..., k - 1])
                + diameters[block_ids]
            )
            in_radius = ~(sq_dists > (radii[..., None] + REACH_MARGIN) ** 2)
            child_ids = block_ids[:, None] * n_children + np.arange(n_children)
            child_candidates = np.broadcast_to(candidates[:, None], in_radius.shape)[
                in_radius
            ]
            child_batches.append(
                (child_ids.ravel(), in_radius.sum(axis=2).ravel(), child_candidates)
            )
        remaining = Candidates(*map(np.concatenate, zip(*child_batches)))
    return remaining


def _iter_padded_batches(
    candidates: Candidates,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (block ids, site indices padded with -1), batched by similar candidate count."""
    offsets = np.cumsum(candidates.counts) - candidates.counts
    size_buckets = np.ceil(3 * np.log2(candidates.counts))
    for bucket in np.unique(size_buckets):
        bucket_rows = np.flatnonzero(size_buckets == bucket)
        col_indices = np.arange(candidates.counts[bucket_rows].max())
        batch_size = DISTANCES_AT_ONCE // (BLOCK_POINTS * len(col_indices)) + 1
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            site_indices = candidates.sites.take(
                offsets[rows, None] + col_indices, mode="clip"
            )
            yield candidates.blocks[rows], np.where(
                col_indices < candidates.counts[rows, None], site_indices, -1
            )


def _squared_distances(at: np.ndarray, site_at: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between each block's positions and its sites."""
    delta_lat, delta_lon = (
        point_axis[:, :, None] - site_axis[:, None]
        for point_axis, site_axis in zip(at, site_at)
    )
    delta_lat *= delta_lat
    delta_lon *= delta_lon
    delta_lat += delta_lon
    return delta_lat
