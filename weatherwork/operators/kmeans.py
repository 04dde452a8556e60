"""K-means on latitude and longitude, using Euclidean distance in degrees.

Each iteration is a Spark job that aggregates every partition to one row per cluster.
MLlib's estimator isn't used because it doesn't accept initial centres and compares
every point with every centre, whereas spatial pruning can reduce thousands of
centres to a few candidates.
"""

import math
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weatherwork.functions.geo import POSITION_COLS
from weatherwork.operators import nearest_centre
from weatherwork.operators.nearest_centre import to_coordinate_array
from weatherwork.workspace import checkpoint_with_metrics

# Pickle the module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(nearest_centre)

DEFAULT_SEED = 42
# Centres are serialised with every task, so their number is capped.
MAX_CENTRES = 100_000
MAX_FETCHED_TOTALS = 100_000
# Convergence tolerance: stop when another update would cut the cost by at most this fraction.
SETTLED_GAIN = 0.005
MAX_PASSES = 200
# Initial centres are sampled from at most this many grid cells per centre.
SEED_CELLS_PER_CENTRE = 16
MIN_SEED_CELLS = 4096

LABEL_SCHEMA = "cluster int, centre_lat double, centre_lon double"
TOTALS_SCHEMA = "cluster int, weight double, lat double, lon double, cost double"


@dataclass(frozen=True)
class Clustering:
    """Centres as a (2, k) lat/lon array, with per-cluster statistics from one iteration."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @property
    def gain(self) -> float:
        """The cost reduction from moving each centre to the mean of its points."""
        return (self.sizes * np.square(self.means - self.centres)).sum()

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre: cluster, lat, lon, n_points and sum of squared distances."""
        lat, lon = self.centres
        cluster_ids = np.arange(len(lat), dtype=np.int32)
        names = ["cluster", "lat", "lon", "n_points", "cost"]
        return spark.createDataFrame(
            pa.table([cluster_ids, lat, lon, self.sizes, self.costs], names)
        )


@dataclass(frozen=True)
class WeightedPositions:
    """Distinct positions, each with its source row count as `weight`."""

    rows: DataFrame
    count: int
    extent: float
    n_partitions: int

    def fit(self, k: int, seed: int = DEFAULT_SEED) -> Clustering:
        """Fit up to `k` centres to the positions, warning if the fit doesn't converge."""
        if not 2 <= k <= MAX_CENTRES:
            raise ValueError(f"k must be between 2 and {MAX_CENTRES}, not {k}")
        clustering = self.refine(
            self._starting_centres(k, seed), MAX_PASSES, SETTLED_GAIN
        )
        if clustering.gain > SETTLED_GAIN * clustering.costs.sum():
            warnings.warn(
                f"the centres had not settled after {MAX_PASSES} passes", stacklevel=2
            )
        return clustering

    def refine(
        self, centres: np.ndarray, max_iterations: int, tolerance: float = 0.0
    ) -> Clustering:
        """Run Lloyd's algorithm until `max_iterations` or a relative gain within `tolerance`."""
        clustering = self.assign(centres)
        for _ in range(max_iterations - 1):
            if clustering.gain <= tolerance * clustering.costs.sum():
                break
            clustering = self.assign(clustering.means)
        return clustering

    def assign(self, centres: np.ndarray) -> Clustering:
        """Assign each position to its nearest centre and aggregate by cluster.

        Partial aggregates are collected directly if small, and otherwise summed in Spark first.
        """
        aggregate_fn = partial(nearest_centre.total_batches, centres)
        partials_df = self.rows.mapInArrow(aggregate_fn, TOTALS_SCHEMA)
        k = centres.shape[1]
        if self.n_partitions * k > MAX_FETCHED_TOTALS:
            partials_df = partials_df.groupBy("cluster").sum(
                "weight", *POSITION_COLS, "cost"
            )
        cluster_ids, *values = (
            column.to_numpy() for column in partials_df.toArrow().columns
        )
        totals = np.array(
            [np.bincount(cluster_ids, value, minlength=k) for value in values], float
        )
        weights = totals[0]
        sums = totals[1:3]
        costs = totals[3]
        means = np.where(weights > 0, sums / np.maximum(weights, 1), centres)
        return Clustering(centres, weights.astype(np.int64), costs, means)

    def _starting_centres(self, k: int, seed: int) -> np.ndarray:
        if self.count <= k:
            return to_coordinate_array(collect_centres(self.rows, POSITION_COLS))
        cells = self._grid_summary(max(SEED_CELLS_PER_CENTRE * k, MIN_SEED_CELLS))
        return _init_kmeans_plus_plus(
            to_coordinate_array(cells), cells["weight"].to_numpy(), k, seed
        )

    def _grid_summary(self, max_cells: int) -> pa.Table:
        """Aggregate positions on roughly the finest grid with at most `max_cells` occupied cells."""
        weight = F.sum("weight")
        means = [
            (F.sum(F.col(axis) * F.col("weight")) / weight).alias(axis)
            for axis in POSITION_COLS
        ]
        # Cell sizes are powers of two, so grids nest and halving at most quadruples the cell count.
        cell_size = 2.0 ** math.ceil(
            math.log2(self.extent / (math.isqrt(max_cells) - 1))
        )
        while True:
            corners = (
                F.col(axis) - F.pmod(axis, F.lit(cell_size)) for axis in POSITION_COLS
            )
            cells = (
                self.rows.groupBy(*corners)
                .agg(*means, weight.alias("weight"))
                .toArrow()
            )
            if len(cells) == self.count or 4 * len(cells) > max_cells:
                return cells.sort_by(
                    [(corner, "ascending") for corner in cells.column_names[:2]]
                )
            cell_size /= 2 ** int(math.log2(max_cells / len(cells)) / 2)


@contextmanager
def cached_positions(rows: DataFrame) -> Iterator[WeightedPositions]:
    """Deduplicate, weight and cache the non-null `lat` and `lon` of `rows` for iterative use."""
    weighted_df = rows.groupBy(POSITION_COLS).agg(F.count("*").alias("weight"))
    # Sort nearby points into the same batch so each task can prune most centres at once.
    weighted_df = weighted_df.sortWithinPartitions(F.floor("lat"), "lon")
    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in POSITION_COLS))
    checkpointed_df, metrics = checkpoint_with_metrics(
        weighted_df, count=F.count("*"), extent=extent
    )
    checkpointed_df.persist()
    try:
        yield WeightedPositions(
            checkpointed_df,
            n_partitions=checkpointed_df.rdd.getNumPartitions(),
            **metrics,
        )
    finally:
        checkpointed_df.unpersist()


def fit_kmeans(rows: DataFrame, k: int, seed: int = DEFAULT_SEED) -> Clustering:
    """Cluster the non-null `lat` and `lon` of `rows`, weighting each position by its row count."""
    with cached_positions(rows) as positions:
        return positions.fit(k, seed)


def label(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the nearest of `centres` (cluster, lat, lon) as `cluster`, `centre_lat`, `centre_lon`.

    The result is empty if `centres` is empty.
    """
    centres_table = collect_centres(
        centres.select("cluster", *POSITION_COLS), ["cluster"]
    )
    label_fn = partial(
        nearest_centre.label_batches,
        centres_table["cluster"].to_numpy(),
        to_coordinate_array(centres_table),
    )
    schema = StructType(rows.schema.fields + StructType.fromDDL(LABEL_SCHEMA).fields)
    return rows.where(F.lit(len(centres_table) > 0)).mapInArrow(label_fn, schema)


def collect_centres(centres: DataFrame, sort_cols: list[str]) -> pa.Table:
    """Collect centres to the driver, sorted by `sort_cols`; raise if they exceed `MAX_CENTRES`."""
    centres_table = centres.limit(MAX_CENTRES + 1).toArrow()
    if len(centres_table) > MAX_CENTRES:
        raise ValueError(f"a clustering can have at most {MAX_CENTRES} centres")
    return centres_table.sort_by([(name, "ascending") for name in sort_cols])


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Sample `k` initial centres, favouring points far from those already chosen (k-means++).

    Points are split into contiguous chunks, which form narrow latitude bands if the input is
    in grid order. Each step samples a band, then a point within it, and updates only the
    bands close enough to be affected.
    """
    band_size = math.isqrt(len(weights))
    padding = (0, -len(weights) % band_size)
    lat, lon = (np.pad(axis, padding, "edge").reshape(-1, band_size) for axis in points)
    weights = np.pad(weights, padding).reshape(-1, band_size)
    min_lat = lat.min(axis=1)
    max_lat = lat.max(axis=1)
    closest_sq_dists = np.full(lat.shape, np.inf)
    scores = weights.astype(float)
    centre_indices = []
    band_max_sq_dists = closest_sq_dists.max(axis=1)
    band_scores = scores.sum(axis=1)
    for draw in np.random.default_rng(seed).random(k):
        band, remainder = _search_cumulative_sum(band_scores, draw * band_scores.sum())
        centre_indices.append(
            band * band_size + _search_cumulative_sum(scores[band], remainder)[0]
        )
        new_lat, new_lon = points[:, centre_indices[-1]]
        band_dists = np.maximum(np.maximum(min_lat - new_lat, new_lat - max_lat), 0)
        (affected,) = (np.square(band_dists) < band_max_sq_dists).nonzero()
        sq_dists = np.square(lat[affected] - new_lat) + np.square(
            lon[affected] - new_lon
        )
        closest_sq_dists[affected] = new_sq_dists = np.minimum(
            closest_sq_dists[affected], sq_dists
        )
        scores[affected] = new_scores = weights[affected] * new_sq_dists
        band_max_sq_dists[affected], band_scores[affected] = new_sq_dists.max(
            axis=1
        ), new_scores.sum(axis=1)
    return points[:, centre_indices]


def _search_cumulative_sum(weights: np.ndarray, target: float) -> tuple[int, float]:
    """Return the index where the cumulative sum reaches `target`, and the offset into that bin."""
    cumulative = weights.cumsum()
    index = cumulative.searchsorted(min(target, cumulative[-1]))
    return index, target - (cumulative[index - 1] if index else 0)
