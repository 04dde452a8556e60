"""Find near-duplicate vectors with a forest of random-projection spill trees.

Each tree recursively splits the unit vectors along random directions. A vector close to a
split threshold is assigned to both children, so near neighbours usually share a leaf in a
given tree, and almost always in at least one. Vectors are compared only within leaves. Each
pair is attributed to the first leaf it shares, so links are counted exactly once without
materialising the full edge list.
"""

import math
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import Batches, to_list_array, iter_runs, rebatch_by_key
from weatherwork.llm.components import find_local_roots, with_component_min
from weatherwork.llm.frames import shuffle_join_lookup
from weatherwork.llm.parcels import SHUFFLE_CLEANUP_CONF
from weatherwork.operators.joins import Lookup, repartition_by_row_count
from weatherwork.session import default_settings
from weatherwork.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_to_parquet,
)

MIN_COSINE = 0.98
# Approximate minimum number of sampled vectors used to fit a node's split threshold.
SAMPLED_PER_NODE = 32
# Maximum fraction of a node's vectors within link distance of its split. This keeps splits away
# from dense clusters, which would be replicated at every level and still lose links.
MAX_NEAR_CUT = 0.25
# Leaves with more vectors than this are split into tiles and compared across several tasks.
TILE_ROWS = 512
# A leaf id stores the path in this many low bits and the tree index in the bits above.
PATH_BITS = 48


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters. Increasing `trees`, `spill` or `leaf_size` raises recall and cost.

    `spill` is the overlap on each side of a split, as a fraction of the link distance.
    Splits are fitted on at most `sample_rows` vectors, but all vectors are indexed.
    Each tree shuffles the vectors again, so `trees_at_once` trades disk space for fewer jobs.
    """

    trees: int = 8
    spill: float = 0.4
    leaf_size: int = 128
    sample_rows: int = 8_192
    seed: int = 0
    trees_at_once: int = 1


@dataclass
class Forest:
    """Spill trees with one random direction per level and one fitted split threshold per node.

    The sample is too sparse below `fitted_depth`, so deeper nodes fit their thresholds on the
    sampled vectors of their ancestor at that depth.
    """

    settings: ForestSettings
    depth: int
    fitted_depth: int
    link_distance: float
    cuts: np.ndarray = field(init=False)

    @classmethod
    def fit(
        cls,
        sample: pa.Array,
        n_vectors: int,
        min_cosine: float,
        settings: ForestSettings,
    ) -> "Forest":
        """Fit trees on `sample`, deep enough to split `n_vectors` to the target leaf size."""
        depth = math.ceil(math.log2(max(n_vectors / settings.leaf_size, 1)))
        fitted_depth = min(
            depth, int(math.log2(max(len(sample) / SAMPLED_PER_NODE, 1)))
        )
        forest = cls(settings, depth, fitted_depth, math.sqrt(2 - 2 * min_cosine))
        forest.cuts = np.zeros((settings.trees, depth, 2**fitted_depth))
        for thresholds, levels in zip(forest.cuts, forest.project(sample)):
            node = np.zeros(len(sample), dtype=np.int64)
            for level, projections in enumerate(levels):
                order = np.lexsort([projections, node])
                for run in iter_runs(node[order]):
                    rows = order[run]
                    thresholds[level, node[rows[0]]] = _find_balanced_split(
                        projections[rows], forest.link_distance
                    )
                if level < fitted_depth:
                    node = 2 * node + (projections >= thresholds[level, node])
        return forest

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Project the unit vectors onto every direction, returning shape (tree, level, vector)."""
        shape = (self.settings.trees, self.depth)
        projections = np.empty((*shape, len(vectors)))
        dims = pc.list_value_length(vectors).to_numpy()
        for dim in np.unique(dims):
            directions = np.random.default_rng(self.settings.seed).standard_normal(
                (*shape, dim)
            )
            unit_vectors = _normalize_rows(vectors.filter(dims == dim))
            projections[:, :, dims == dim] = directions @ unit_vectors.T
        return projections

    def leaves(self, vectors: pa.Array) -> pa.ListArray:
        """Return the ids of all leaves each vector is assigned to, in ascending order."""
        rows = []
        leaves = []
        overlap = self.settings.spill * self.link_distance
        for tree, levels in enumerate(self.project(vectors)):
            row = np.arange(len(vectors))
            path = np.zeros(len(vectors), dtype=np.int64)
            for level, projections in enumerate(levels):
                node = path >> max(level - self.fitted_depth, 0)
                margin = projections[row] - self.cuts[tree, level, node]
                left, right = margin < overlap, margin >= -overlap
                row = np.concatenate([row[left], row[right]])
                path = np.concatenate([2 * path[left], 2 * path[right] + 1])
            rows.append(row)
            leaves.append(path + (tree << PATH_BITS))
        rows = np.concatenate(rows)
        leaves = np.concatenate(leaves)
        order = np.lexsort([leaves, rows])
        return to_list_array(
            np.searchsorted(rows[order], np.arange(len(vectors) + 1)), leaves[order]
        )


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns the id, `n_links`, `component_id` and a `kept` flag for each input row.

    Two vectors are linked if they have the same dimension, the same label (when `label_col`
    is given) and a cosine similarity of at least `min_cosine`, computed in double precision.
    A row has no links if its label is null, or if its vector is null, all zeros, or contains
    a null or non-finite element. Exact duplicates link to each other. `component_id` is the
    smallest id in the component, and rows with that id are kept. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    df = vectors.select(
        F.col(id_col).alias("id"),
        (F.col(label_col).cast("string") if label_col else F.lit("")).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector"))
    # Collapse exact duplicates into a single node with a count before indexing.
    deduped = df.where(is_valid).groupBy("label", "vector")
    deduped = deduped.agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    deduped = deduped.withColumn("node", _node_digest())
    with default_settings(vectors.sparkSession, SHUFFLE_CLEANUP_CONF):
        nodes, metrics = checkpoint_with_metrics(deduped, count=F.count("*"))
    hash_bucket = F.pmod(F.xxhash64("node"), F.lit(metrics["count"] + 1))
    sample = nodes.where(hash_bucket < settings.sample_rows).orderBy("node")
    sample = sample.limit(settings.sample_rows).select("vector").toArrow()
    forest = Forest.fit(
        sample[0].combine_chunks(), metrics["count"], min_cosine, settings
    )

    links = _search_forest(nodes, forest, min_cosine)
    degrees = checkpoint(links.groupBy("node").agg(F.sum("partners").alias("partners")))
    components = with_component_min(
        nodes.select("node", "first", "copies"), links, "first"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    results = shuffle_join_lookup(components, degrees, "node").select(
        "node", "smallest", n_links.alias("n_links")
    )
    keyed = df.select("id", F.when(is_valid, _node_digest()).alias("node"))
    component_id = F.coalesce("smallest", "id")
    return shuffle_join_lookup(keyed, checkpoint(results), "node").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _node_digest() -> Column:
    """Hash `label` and `vector` into a 128-bit node id that is stable across task retries."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "label", "vector")), 16, "0")
        for seed in (0, 1)
    )
    return F.unhex(F.concat(*halves))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_forest(nodes: DataFrame, forest: Forest, min_cosine: float) -> DataFrame:
    """Return rows of `node`, a partial neighbour count `partners` and a connected node `other`.

    Trees are processed in batches. Each batch's shuffle files are cleaned up once its results
    are checkpointed.
    """

    @F.arrow_udf("array<long>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return forest.leaves(vectors)

    routed = checkpoint_to_parquet(
        nodes.drop("first").withColumn("leaves", assign_leaves("vector")), "routed"
    )
    members = routed.select("*", F.posexplode("leaves").alias("place", "leaf"))
    band_counts = members.groupBy("leaf").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("bands")
    )
    skewed_leaves = Lookup.measure(band_counts.where(F.col("bands") > 1))
    tree = F.shiftright("leaf", PATH_BITS)
    batch_size = forest.settings.trees_at_once
    results = []
    with default_settings(nodes.sparkSession, SHUFFLE_CLEANUP_CONF):
        for first_tree in range(0, forest.settings.trees, batch_size):
            batch = members.where(tree.between(first_tree, first_tree + batch_size - 1))
            results.append(
                checkpoint_to_parquet(
                    _compare_in_leaves(batch, skewed_leaves, min_cosine), "links"
                )
            )
    return reduce(lambda acc, df: acc.union(df), results)


def _compare_in_leaves(
    members: DataFrame, skewed_leaves: Lookup, min_cosine: float
) -> DataFrame:
    """Compare vectors pairwise within each leaf.

    Skewed leaves are hash-partitioned into bands and compared in one tile per pair of bands.
    """
    n_bands = F.coalesce("bands", F.lit(1))
    band = F.col("band")
    other_band = F.col("facing")
    tiles = (
        members.join(skewed_leaves.hinted, "leaf", "left")
        .withColumn("band", F.pmod(F.xxhash64("node"), n_bands))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_bands - 1)))
        .select(
            F.xxhash64(
                "leaf", F.least(band, other_band), F.greatest(band, other_band)
            ).alias("tile"),
            F.size("vector").alias("length"),
            (band > other_band).alias("is_far_side"),
            F.slice("leaves", 1, F.col("place")).alias("earlier"),
            *("node", "label", "vector", "copies"),
        )
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            groups = iter_runs(batch["tile"].to_numpy(), batch["length"].to_numpy())
            yield pa.concat_batches(
                [_compare_tile(batch[rows], min_cosine) for rows in groups]
            )

    sorted_tiles = repartition_by_row_count(tiles, ["tile"]).sortWithinPartitions(
        "tile", "length", "is_far_side", "node"
    )
    return sorted_tiles.mapInArrow(
        compare_tiles, "node binary, other binary, partners long"
    )


def _compare_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Compare the tile's two bands with each other, or its only band with itself."""
    unit_vectors = _normalize_rows(tile["vector"])
    labels = tile["label"].dictionary_encode().indices.to_numpy()
    left_end = tile["is_far_side"].false_count
    right_start = left_end % len(tile)
    left, right = np.nonzero(
        unit_vectors[:left_end] @ unit_vectors[right_start:].T >= min_cosine
    )
    right = right + right_start
    is_link = (left < right) & (labels[left] == labels[right])
    left, right = _filter_unseen_pairs(left[is_link], right[is_link], tile["earlier"])
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), dtype=np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    linked, roots = find_local_roots(left, right)
    nodes = tile["node"]
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "other": nodes.take(roots),
            "partners": degrees[linked],
        }
    )


def _filter_unseen_pairs(
    one: np.ndarray, other: np.ndarray, earlier_leaves: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the row pairs that do not share an earlier leaf."""
    if not len(one):
        return one, other
    lengths = earlier_leaves.value_lengths().to_numpy()
    leaves, leaf_idx = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True
    )
    in_leaf = np.zeros((len(earlier_leaves), len(leaves)), dtype=bool)
    in_leaf[np.repeat(np.arange(len(earlier_leaves)), lengths), leaf_idx] = True
    offsets = np.cumsum(lengths) - lengths
    for pos in range(lengths.max()):
        seen = (pos < lengths[one]) & in_leaf[
            other, leaf_idx.take(offsets[one] + pos, mode="clip")
        ]
        one, other = one[~seen], other[~seen]
    return one, other


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix and L2-normalise its rows without overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_balanced_split(projections: np.ndarray, link_distance: float) -> float:
    """Return the most balanced threshold for sorted `projections` that satisfies `MAX_NEAR_CUT`.

    Falls back to a threshold above all projections if no other candidate qualifies.
    """
    candidates = np.append(
        (projections[1:] + projections[:-1]) / 2,
        projections[-1] + 2 * link_distance + 1e-9,
    )
    lo, hi = projections.searchsorted(
        [candidates - link_distance, candidates + link_distance]
    )
    n_near = hi - lo
    imbalance = np.abs(2 * projections.searchsorted(candidates) - len(projections))
    return candidates[
        np.where(n_near <= MAX_NEAR_CUT * len(projections), imbalance, np.inf).argmin()
    ]
