"""Exact nearest-neighbour join between two arbitrarily large tables of positions.

Sites are indexed in a hierarchical grid, refined until every cell holds few sites. Each
point traverses the grid from coarsest to finest, with one equi-join per level, pruning
cells that cannot contain its nearest site. This avoids comparing a distant point with
every site in a dense region and requires no search radius.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weatherwork.functions.geo import POSITION_COLS
from weatherwork.operators.joins import Lookup, repartition_by_row_count

# Each level divides the cell size by this factor. Powers of two keep cell boundaries exact.
GRID_SPLIT_FACTOR = 8
LEAF_SITES = 64
# Cell indices at deeper levels would overflow 64 bits.
MAX_GRID_LEVELS = 20
# Relative margin on the distance bound, so rounding errors don't prune a valid cell.
ROUNDING_MARGIN = 1e-9

GRID_CELL = ["grid_row", "grid_column"]


def nearest_join(
    points_df: DataFrame,
    point_key: list[str],
    sites_df: DataFrame,
    site_id: str,
    tie_tolerance: float,
) -> DataFrame:
    """Return the `site_id` of the nearest site and the `distance` to it for each `point_key`.

    Both tables need non-null `lat` and `lon`. Distance is Euclidean in degrees. Sites
    within `tie_tolerance` of the minimum distance are tied, and ties are broken by lowest
    id. The result is empty if there are no sites.
    """
    unique_sites = Lookup.measure(
        sites_df.groupBy(POSITION_COLS).agg(F.min(site_id).alias(site_id)),
        extent=F.max(F.greatest(*map(F.abs, POSITION_COLS))),
    )
    _, exponent = math.frexp(unique_sites.metrics["extent"] or 1.0)
    cell_size = 2.0**exponent

    partition_cols = ["point_hash", *point_key]
    point_window = Window.partitionBy(partition_cols)
    hashed_df = points_df.withColumn("point_hash", F.xxhash64(*point_key))
    candidates_df = _explode_root_cells(
        repartition_by_row_count(hashed_df, partition_cols)
    )
    for _ in range(MAX_GRID_LEVELS):
        grid = _build_grid_level(unique_sites.rows, cell_size)
        boxes_df = grid.join_to(candidates_df, GRID_CELL, costly=True)
        boxes_df = _prune_boxes(boxes_df, point_window, tie_tolerance)
        candidates_df = boxes_df.select(
            *partition_cols, *POSITION_COLS, "reach", "part.*"
        )
        cell_size /= GRID_SPLIT_FACTOR
        if grid.is_empty or grid.metrics["most_sites"] <= LEAF_SITES:
            break

    leaves_df = unique_sites.rows.select(
        *_grid_cell_columns(cell_size),
        site_id,
        F.struct(*POSITION_COLS).alias("site_at")
    )
    distance = _euclidean_norm(
        *(F.col(axis) - F.col("site_at")[axis] for axis in POSITION_COLS)
    )
    return (
        Lookup(leaves_df, 2 * unique_sites.n_bytes, grid.metrics["most_sites"])
        .join_to(candidates_df, GRID_CELL, costly=True)
        .withColumn("distance", distance)
        .where(F.col("distance") <= F.col("reach"))
        .withColumn("least", F.min("distance").over(point_window))
        .where(F.col("distance") <= F.col("least") + tie_tolerance)
        .groupBy(partition_cols)
        .agg(F.min(F.struct(site_id, "distance")).alias("nearest"))
        .select(*point_key, "nearest.*")
    )


def _explode_root_cells(points_df: DataFrame) -> DataFrame:
    """Pair each point with the four root cells around (0, 0), which together cover all sites."""
    for axis in GRID_CELL:
        points_df = points_df.withColumn(
            axis, F.explode(F.lit([-1, 0]).cast("array<bigint>"))
        )
    return points_df.withColumn("reach", F.lit(math.inf))


def _build_grid_level(sites_df: DataFrame, cell_size: float) -> Lookup:
    """Build a lookup of each cell's non-empty subcells and the bounding boxes of their sites."""
    subcells_df = sites_df.groupBy(
        *_grid_cell_columns(cell_size),
        F.struct(*_grid_cell_columns(cell_size / GRID_SPLIT_FACTOR)).alias("part")
    ).agg(
        F.count("*").alias("n_sites"),
        F.struct(*(F.min(axis).alias(axis) for axis in POSITION_COLS)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in POSITION_COLS)).alias("high"),
    )
    return Lookup.measure(subcells_df, GRID_CELL, most_sites=F.max("n_sites"))


def _prune_boxes(
    boxes_df: DataFrame, point_window: WindowSpec, tie_tolerance: float
) -> DataFrame:
    """Tighten `reach`, the upper bound on nearest-site distance, and prune boxes beyond it."""
    box_offsets = []
    near_edge_offsets = []
    far_edge_offsets = []
    for axis in POSITION_COLS:
        below = F.col("low")[axis] - F.col(axis)
        above = F.col(axis) - F.col("high")[axis]
        box_offsets.append(F.greatest(below, above, F.lit(0.0)))
        near_edge_offsets.append(F.greatest(below, above))
        far_edge_offsets.append(F.least(below, above))
    # MINMAXDIST bound: every edge of a bounding box touches a site, at worst at its far end.
    minmax_distance = F.least(
        _euclidean_norm(near_edge_offsets[0], far_edge_offsets[1]),
        _euclidean_norm(far_edge_offsets[0], near_edge_offsets[1]),
    )
    upper_bound = (
        F.min(minmax_distance).over(point_window) * (1 + ROUNDING_MARGIN)
        + tie_tolerance
    )
    is_within_bound = _euclidean_norm(*box_offsets) <= F.col("reach")
    return (
        boxes_df.where(is_within_bound)
        .withColumn("reach", upper_bound)
        .where(is_within_bound)
    )


def _grid_cell_columns(cell_size: float) -> list[Column]:
    return [
        F.floor(F.col(axis) / cell_size).alias(name)
        for axis, name in zip(POSITION_COLS, GRID_CELL)
    ]


def _euclidean_norm(delta_lat: Column, delta_lon: Column) -> Column:
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)
