"""Queries that group stations by grid cell, k-means cluster or climate, and profile the groups."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.functions.geo import CELL_COLS, POSITION_COLS
from weatherwork.jobs import saved_regions
from weatherwork.operators.features import with_features
from weatherwork.plans import charts, climate, regions
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table, read_tables, table_path
from weatherwork.workspace import make_unique_path


def readings_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from stations with coordinates, tagged with position and five-degree cell."""
    observations, stations = read_tables(spark, data_dir, "observations", "stations")
    return climate.tag_readings(observations, climate.grid_members(stations))


READINGS_BY_CELL_SQL = f"""
    SELECT sid, date, measure, value, lat, lon, {sql.grid_cell_columns(5)}
    FROM observations JOIN stations USING (sid) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def cells_with_enough_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-degree cells with the 20 highs, 20 lows and 3 rain readings a profile requires."""
    observations, stations = read_tables(spark, data_dir, "observations", "stations")
    return climate.groups_with_enough_readings(
        observations, climate.grid_members(stations), CELL_COLS
    )


CELLS_WITH_ENOUGH_READINGS_SQL = f"""
    SELECT cell_lat, cell_lon, count(*) FILTER (measure = 'TMAX') AS n_tmax,
           count(*) FILTER (measure = 'TMIN') AS n_tmin,
           count(*) FILTER (measure = 'PRCP') AS n_prcp
    FROM ({READINGS_BY_CELL_SQL})
    GROUP BY ALL HAVING n_tmax >= 20 AND n_tmin >= 20 AND n_prcp >= 3
"""


def grid_climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate stats and seasonal amplitude per five-degree cell with enough readings."""
    observations, stations = read_tables(spark, data_dir, "observations", "stations")
    sums = climate.station_sums(observations)
    return climate.build_profiles(sums, climate.grid_members(stations), CELL_COLS)


GRID_CLIMATE_PROFILE_SQL = f"""
    WITH r AS ({READINGS_BY_CELL_SQL})
    SELECT cell_lat, cell_lon, avg(r.lat) AS lat, avg(r.lon) AS lon,
           stddev_samp(r.lat) AS latstd, stddev_samp(r.lon) AS lonstd,
           avg(value) FILTER (measure = 'TMAX') AS tmax,
           avg(value) FILTER (measure = 'TMIN') AS tmin,
           stddev_samp(value) FILTER (measure = 'TMAX') AS tmaxstd,
           stddev_samp(value) FILTER (measure = 'TMIN') AS tminstd,
           avg(value) FILTER (measure = 'PRCP') AS precip,
           max(amplitude) FILTER (measure = 'TMAX') AS tmax_amplitude,
           max(amplitude) FILTER (measure = 'TMIN') AS tmin_amplitude
    FROM r SEMI JOIN ({CELLS_WITH_ENOUGH_READINGS_SQL}) USING (cell_lat, cell_lon)
    LEFT JOIN {sql.seasonal_curves("r", "cell_lat, cell_lon, measure")} USING (cell_lat, cell_lon, measure)
    GROUP BY cell_lat, cell_lon
"""


def cell_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of reading coordinates for each profiled cell."""
    observations, stations = read_tables(spark, data_dir, "observations", "stations")
    return climate.positions(observations, climate.grid_members(stations), CELL_COLS)


CELL_POSITIONS_SQL = f"""
    SELECT cell_lat, cell_lon, lat, lon, latstd, lonstd FROM ({GRID_CLIMATE_PROFILE_SQL})
"""


def cell_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high/low means and standard deviations, and mean precipitation, per profiled cell."""
    observations, stations = read_tables(spark, data_dir, "observations", "stations")
    return climate.compute_profile_stats(
        observations, climate.grid_members(stations), CELL_COLS
    )


CELL_MEASURES_SQL = f"""
    SELECT cell_lat, cell_lon, tmax, tmin, tmaxstd, tminstd, precip
    FROM ({GRID_CLIMATE_PROFILE_SQL})
"""


def station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLlib feature vector, as an array, for each station with coordinates."""
    features = with_features(
        regions.get_station_positions(read_table(spark, data_dir, "stations")),
        POSITION_COLS,
    )
    return features.select("sid", vector_to_array("features").alias("features"))


STATION_FEATURES_SQL = """
    SELECT sid, [lat, lon] AS features FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def station_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids, sizes and compactness of 2,000 geographic station clusters."""
    return regions.fit_centres(read_table(spark, data_dir, "stations"))


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station with coordinates to the nearest of 2,000 fitted centroids."""
    return regions.cluster_stations(read_table(spark, data_dir, "stations"))


def station_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station map points colored by cluster."""
    return charts.cluster_map(station_clusters(spark, data_dir))


def cluster_climate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate stats and seasonal amplitude per station cluster with enough readings."""
    sums = climate.station_sums(read_table(spark, data_dir, "observations"))
    return climate.region_profiles(sums, station_clusters(spark, data_dir))


def assign_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a region model on stored stations, and assign stored and incoming stations."""
    model_path = make_unique_path(spark, "regions")
    stored = saved_regions.fit_regions(
        spark, table_path(data_dir, "stations"), model_path
    )
    incoming = saved_regions.assign_regions(
        spark,
        table_path(data_dir, "station_lines"),
        model_path,
        make_unique_path(spark, "assigned"),
    )
    return stored.select(F.lit("stored").alias("source"), "*").union(
        incoming.select(F.lit("delivered"), "*")
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clusterings of 20, 100, 500 and 2,000 regions to help choose the cluster count."""
    return regions.sweep_cluster_counts(read_table(spark, data_dir, "stations"))


def refine_grid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically refine ten-degree grid cells into compact regions."""
    return regions.refine_grid(read_table(spark, data_dir, "stations"))


def climate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into eight groups by climate features rather than location."""
    return climate.climate_types(read_table(spark, data_dir, "observations"))
