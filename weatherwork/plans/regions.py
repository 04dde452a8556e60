"""K-means clustering of stations into geographic regions."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.geo import CELL_COLS, POSITION_COLS, has_position, grid_cell
from weatherwork.operators import kmeans
from weatherwork.operators.kmeans import DEFAULT_SEED
from weatherwork.session import run_concurrently

REGIONS = 2000
SWEEP_K_VALUES = (20, 100, 500, 2000)
INITIAL_CELL_DEGREES = 10
REFINEMENT_ITERATIONS = 20


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the id and position of stations that have both coordinates."""
    return stations.where(has_position()).select("sid", *POSITION_COLS)


def fit_centres(
    stations: DataFrame, k: int = REGIONS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit up to `k` cluster centres, each with its station count and sum of squared distances."""
    clustering = kmeans.fit_kmeans(get_station_positions(stations), k, seed)
    return _drop_empty_clusters(clustering.table(stations.sparkSession))


def cluster_stations(
    stations: DataFrame, k: int = REGIONS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit `k` clusters and assign each station with coordinates to its cluster."""
    return kmeans.label(get_station_positions(stations), fit_centres(stations, k, seed))


def sweep_cluster_counts(
    stations: DataFrame,
    k_values: tuple[int, ...] = SWEEP_K_VALUES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means for each `k` on the same cached input, returning centres and `total_cost`."""
    spark = stations.sparkSession
    with kmeans.cached_positions(get_station_positions(stations)) as positions:
        clusterings = run_concurrently(
            spark, *(partial(positions.fit, k, seed) for k in k_values)
        )
    tables = (
        _drop_empty_clusters(clustering.table(spark)).select(
            F.lit(k).alias("k"),
            "*",
            F.lit(float(clustering.costs.sum())).alias("total_cost"),
        )
        for k, clustering in zip(k_values, clusterings)
    )
    return reduce(DataFrame.union, tables)


def refine_grid(
    stations: DataFrame,
    cell_degrees: int = INITIAL_CELL_DEGREES,
    iterations: int = REFINEMENT_ITERATIONS,
) -> DataFrame:
    """Run k-means initialised with the station centroid of each non-empty grid cell.

    This is deterministic: ties go to the lowest cell, and empty clusters keep their centres.
    The grid bounds the number of centres: there are about 700 ten-degree cells worldwide.
    """
    means = (F.avg(axis).alias(axis) for axis in POSITION_COLS)
    cells = kmeans.collect_centres(
        get_station_positions(stations).groupBy(grid_cell(cell_degrees)).agg(*means),
        CELL_COLS,
    )
    with kmeans.cached_positions(get_station_positions(stations)) as positions:
        refined = positions.refine(kmeans.to_coordinate_array(cells), iterations)
    regions = cells.select(CELL_COLS)
    for name, values in zip(
        [*POSITION_COLS, "n_stations"], [*refined.means, refined.sizes]
    ):
        regions = regions.append_column(name, [values])
    return stations.sparkSession.createDataFrame(regions)


def _drop_empty_clusters(centres: DataFrame) -> DataFrame:
    return centres.where(F.col("n_points") > 0).withColumnRenamed(
        "n_points", "n_stations"
    )
