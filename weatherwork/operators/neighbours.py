"""k-nearest-neighbour join of points to sites within groups, such as the stations reporting on a day.

A *tile* is a spatial partition containing a set of points and all their candidate neighbours.
Each group starts as one tile. Tiles that are too large for a task are recursively split into
quadrants, each keeping only the sites within its search radius, until all tiles fit. Tasks
then continue the same subdivision locally.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from weatherwork.functions.geo import POSITION_COLS
from weatherwork.operators import nearest_in_tile
from weatherwork.operators.joins import Lookup, lookup_join, repartition_by_row_count
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

cloudpickle.register_pickle_by_value(nearest_in_tile)

# A task loads a tile's points and sites, but computes distances for only a small fraction of the pairs.
TILE_ROWS = 2_000_000
TILE_PAIRS = (TILE_ROWS // 2) ** 2


class NeighbourAggregation(NamedTuple):
    """An aggregation over each point's nearest sites, run by `compute` with output schema `columns`.

    If `kind` names a site column, neighbours are found separately for each of its values.
    """

    columns: StructType
    compute: nearest_in_tile.SummaryFn
    kind: str | None = None


def inverse_distance_means(
    value_col: str, kind: str, names: dict[str, str], min_distance: float
) -> NeighbourAggregation:
    """Build an aggregation for the means of `value_col`, weighted by inverse squared distance.

    `names` maps each output column to a value of `kind`. The output also includes `max_distance`.
    """
    schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in [*names, "max_distance"])
    )
    compute = partial(
        nearest_in_tile.weighted_means, value_col, list(names.values()), min_distance
    )
    return NeighbourAggregation(schema, compute, kind)


def leave_one_out_median(
    value_col: str,
    output_col: str,
    site_id_col: str,
    min_neighbours: int,
    max_neighbours: int,
) -> NeighbourAggregation:
    """Build an aggregation for the median of `value_col` over up to `max_neighbours` nearest sites.

    Intended for points that are also sites. Each point's own site is excluded.
    """
    compute = partial(
        nearest_in_tile.median_of_others,
        value_col,
        site_id_col,
        min_neighbours,
        max_neighbours,
    )
    return NeighbourAggregation(StructType().add(output_col, "double"), compute)


def knn_join(
    points: DataFrame,
    sites: DataFrame,
    group_cols: list[str],
    site_id_col: str,
    k: int,
    max_tile_pairs: int = TILE_PAIRS,
    summary: NeighbourAggregation | None = None,
) -> DataFrame:
    """Find the `k` nearest sites for each distinct `group_cols`, `lat` and `lon` in `points`.

    Each entry of the `nearest` array holds the site's remaining columns and its Euclidean
    `distance` in degrees. Distances are compared at nine decimals, with ties broken by
    `site_id_col`. Group keys and coordinates must not be null. A group with fewer than `k`
    sites returns all of them, and a group with no sites returns no rows.

    If `summary` is given, every point row is returned in full, with the aggregation's columns
    in place of the array. Both inputs are read more than once, so persist any that are
    expensive to compute.
    """
    if summary is None:
        points = points.select(*group_cols, *POSITION_COLS).distinct()
        summary = _neighbour_list_aggregation(
            sites.drop(*group_cols, *POSITION_COLS).schema
        )
    kind_cols = [summary.kind] if summary.kind else []
    schema = StructType([*points.schema, *summary.columns]).toNullable()
    rank_args = site_id_col, k, summary.kind, summary.compute, to_arrow_schema(schema)
    rank = partial(nearest_in_tile.rank_sites, *rank_args)

    tile_keys = [*group_cols, "tile"]
    points, sites = (df.withColumn("tile", F.lit("")) for df in (points, sites))
    oversized, n_rows = _find_oversized_tiles(points, sites, tile_keys, max_tile_pairs)
    if not oversized.is_empty:
        # Among sites with identical coordinates, only the first k can be selected as neighbours.
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *kind_cols, *POSITION_COLS).orderBy(
                site_id_col
            )
        )
        sites = sites.withColumn("place", row_number).where(F.col("place") <= k)
        sites = checkpoint(sites.drop("place"))
    completed_tiles: list[list[DataFrame]] = []
    while not oversized.is_empty:
        completed_tiles.append(
            [df.join(oversized.hinted, tile_keys, "anti") for df in (points, sites)]
        )
        points, sites = _split_into_quadrants(
            points, sites, oversized, tile_keys, kind_cols, site_id_col, k
        )
        oversized, _ = _find_oversized_tiles(points, sites, tile_keys, max_tile_pairs)
    keys = tile_keys if completed_tiles else group_cols or tile_keys
    points, sites = (
        repartition_by_row_count(reduce(DataFrame.unionByName, dfs), keys, n_rows)
        for dfs in zip(*completed_tiles, (points, sites))
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    points, sites = (df.toDF(*df.columns).groupBy(keys) for df in (points, sites))
    return points.cogroup(sites).applyInArrow(
        lambda left, right: rank(left, right), schema
    )


def _neighbour_list_aggregation(site_schema: StructType) -> NeighbourAggregation:
    entry_schema = StructType([*site_schema]).add("distance", "double")
    schema = StructType().add("nearest", ArrayType(entry_schema))
    return NeighbourAggregation(
        schema, partial(nearest_in_tile.listing, site_schema.names)
    )


def _compute_bounding_boxes(points: DataFrame, tile_keys: list[str]) -> DataFrame:
    return points.groupBy(tile_keys).agg(
        F.count("*").alias("n_points"),
        F.struct(*(F.min(axis).alias(axis) for axis in POSITION_COLS)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in POSITION_COLS)).alias("high"),
    )


def _find_oversized_tiles(
    points: DataFrame, sites: DataFrame, tile_keys: list[str], max_tile_pairs: int
) -> tuple[Lookup, int]:
    """Return the bounding boxes of tiles too large for a task, and the row count across all tiles."""
    n_points = F.col("n_points")
    n_sites = F.col("count")
    tile_sizes, metrics = checkpoint_with_metrics(
        _compute_bounding_boxes(points, tile_keys).join(
            sites.groupBy(tile_keys).count(), tile_keys
        ),
        n_rows=F.zeroifnull(F.sum(n_points + n_sites)),
    )
    exceeds_limit = (n_points + n_sites > TILE_ROWS) | (
        n_sites > max_tile_pairs / n_points
    )
    oversized = tile_sizes.where((n_points > 1) & exceeds_limit).select(
        *tile_keys, "low", "high"
    )
    return Lookup.measure(oversized, tile_keys), metrics["n_rows"]


def _split_into_quadrants(
    points: DataFrame,
    sites: DataFrame,
    oversized: Lookup,
    tile_keys: list[str],
    kind_cols: list[str],
    site_id_col: str,
    k: int,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized tiles into quadrants and return each quadrant's points and candidate sites."""
    north, east = (
        (F.col(axis) - F.col("low")[axis] > F.col("high")[axis] - F.col(axis)).cast(
            "int"
        )
        for axis in POSITION_COLS
    )
    # If all points have the same coordinates, any quadrant is valid, so distribute them by salting.
    salt = F.pmod(F.hash(F.monotonically_increasing_id(), "tile"), F.lit(4))
    quadrant = F.when(F.col("low") == F.col("high"), salt).otherwise(2 * north + east)
    child_tile = F.concat("tile", "quarter")
    assigned_points = oversized.join_to(points, tile_keys).withColumn(
        "quarter", quadrant
    )
    points = checkpoint(
        assigned_points.withColumn("tile", child_tile).select(points.columns)
    )
    replicated_sites = oversized.join_to(sites, tile_keys).withColumn(
        "quarter", F.explode(F.lit([0, 1, 2, 3]))
    )
    replicated_sites = replicated_sites.withColumn("tile", child_tile).select(
        sites.columns
    )
    sites_with_bounds = lookup_join(
        replicated_sites, _compute_bounding_boxes(points, tile_keys), tile_keys
    )

    # Hash the sites into k buckets and take each bucket's smallest farthest-corner distance.
    # Every point has k sites within the largest of these, so it bounds the search radius.
    bucket = F.pmod(F.xxhash64(site_id_col), F.lit(k))
    bucket_minima = (
        F.min(F.when(bucket == index, _distance_to_box(F.least))) for index in range(k)
    )
    radius = F.array_max(
        F.array(
            *(F.coalesce(distance, F.lit(float("inf"))) for distance in bucket_minima)
        )
    )
    radii = sites_with_bounds.groupBy(tile_keys + kind_cols).agg(
        (radius + nearest_in_tile.REACH_MARGIN).alias("reach")
    )
    min_distance = _distance_to_box(
        lambda below, above: F.greatest(below, above, F.lit(0.0))
    )
    candidates = lookup_join(sites_with_bounds, radii, tile_keys + kind_cols).where(
        min_distance <= F.col("reach")
    )
    return points, checkpoint(candidates.select(sites.columns))


def _distance_to_box(select_offset) -> Column:
    """Compute a distance to the bounding box (`low`, `high`), applying `select_offset` on each axis."""
    return F.hypot(
        *(
            select_offset(
                F.col("low")[axis] - F.col(axis), F.col(axis) - F.col("high")[axis]
            )
            for axis in POSITION_COLS
        )
    )
