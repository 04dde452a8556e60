"""Climate profiles of station groups and clustering of stations by climate, in raw source units."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weatherwork.functions.geo import POSITION_COLS, has_position, grid_cell
from weatherwork.operators.features import with_features
from weatherwork.operators.joins import lookup_join
from weatherwork.operators.kmeans import DEFAULT_SEED
from weatherwork.operators.moments import (
    moments,
    merge_moments,
    constant_moments,
    sample_stddev,
    replicate_moments,
)
from weatherwork.operators.seasonal import BY_DAY, amplitude
from weatherwork.plans.readings import (
    HIGH,
    LOW,
    RAIN,
    has_min_readings,
    is_measure,
    when_measure,
)
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

PROFILE_CELL_DEGREES = 5

CLIMATE_TYPES = 8
CLIMATE_FEATURES = ["tmax", "tmin", "tmaxstd", "precip"]
# MLlib defaults to two initialisation steps, which a few outlier stations could dominate.
KMEANS_INIT_STEPS = 4
KMEANS_MAX_ITERATIONS = 60
# Convergence threshold for centroid movement, in standard deviations.
KMEANS_TOLERANCE = 0.01


def station_sums(observations: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for profiles, as one fixed-size row per station and measure."""
    return BY_DAY.sums(
        observations.withColumn(
            "measure", F.when(is_measure(HIGH, LOW, RAIN), F.col("measure"))
        ),
        ["sid", "measure"],
        F.dayofyear("date"),
        F.when(is_measure(HIGH, LOW), F.col("value")),
        F.count("*").alias("n_rows"),
        moments(x=F.col("value")).alias("level"),
    )


def build_profiles(
    station_stats: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute position, temperature, precipitation and seasonal amplitude statistics per group.

    Groups with too few readings are excluded. `station_stats` is the output of
    `station_sums`. `members` holds each station's `sid`, `lat`, `lon` and group `keys`;
    a station listed twice counts twice. The position is averaged over readings, not stations.
    """
    partial_moments = _station_moments(station_stats, members, keys)
    group_moments = merge_moments(
        partial_moments,
        keys,
        ["lat", "lon", "tmax", "tmin", "precip", "tmax_curve", "tmin_curve"],
        BY_DAY.merge_steps(when_measure(HIGH, "steps")).alias("tmax_days"),
        BY_DAY.merge_steps(when_measure(LOW, "steps")).alias("tmin_days"),
        _has_enough_readings(),
    )
    return group_moments.where("enough").select(
        *keys,
        *map(_mean, POSITION_COLS),
        *map(_stddev, POSITION_COLS),
        *map(_mean, ["tmax", "tmin"]),
        *map(_stddev, ["tmax", "tmin"]),
        _mean("precip"),
        *map(_amplitude, ["tmax", "tmin"]),
    )


def positions(
    observations: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute only the position columns of `build_profiles`, for which reading counts are sufficient."""
    counts = _group_by_station_measure(observations).agg(F.count("*").alias("n_rows"))
    position_moments = {
        axis: constant_moments(F.col(axis), F.col("n_rows")) for axis in POSITION_COLS
    }
    partial_moments = lookup_join(counts, members, ["sid"]).withColumns(
        position_moments
    )
    group_moments = merge_moments(
        partial_moments, keys, list(position_moments), _has_enough_readings()
    ).where("enough")
    return group_moments.select(
        *keys, *map(_mean, POSITION_COLS), *map(_stddev, POSITION_COLS)
    )


def compute_profile_stats(
    observations: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the means and standard deviations of `build_profiles`, without positions or annual curves."""
    station_stats = _group_by_station_measure(
        observations.where(is_measure(HIGH, LOW, RAIN))
    ).agg(F.count("*").alias("n_rows"), moments(x=F.col("value")).alias("level"))
    measure_moments = {
        "tmax": when_measure(HIGH, "level"),
        "tmin": when_measure(LOW, "level"),
        "precip": when_measure(RAIN, "level"),
    }
    partial_moments = lookup_join(
        station_stats, members.select("sid", *keys), ["sid"]
    ).withColumns(measure_moments)
    group_moments = merge_moments(
        partial_moments.drop("level"),
        keys,
        list(measure_moments),
        _has_enough_readings(),
    ).where("enough")
    temperature_cols = ["tmax", "tmin"]
    return group_moments.select(
        *keys,
        *map(_mean, temperature_cols),
        *map(_stddev, temperature_cols),
        _mean("precip"),
    )


def groups_with_enough_readings(
    observations: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Return reading counts for the groups in `members` that have enough readings for a profile."""
    measure_by_col = {"n_tmax": HIGH, "n_tmin": LOW, "n_prcp": RAIN}
    return (
        observations.where(is_measure(*measure_by_col.values()))
        .groupBy("sid", "measure")
        .count()
        .join(members, "sid")
        .groupBy(keys)
        .agg(
            *(
                F.sum(when_measure(measure, "count")).alias(name)
                for name, measure in measure_by_col.items()
            )
        )
        .where(has_min_readings(*map(F.col, measure_by_col)))
    )


def tag_readings(observations: DataFrame, members: DataFrame) -> DataFrame:
    """Join readings to `members` to add each station's position and group."""
    return lookup_join(
        observations.select("sid", "date", "measure", "value"), members, ["sid"]
    )


def grid_members(
    stations: DataFrame, cell_degrees: int = PROFILE_CELL_DEGREES
) -> DataFrame:
    """Assign each station that has coordinates to a grid cell."""
    return stations.where(has_position()).select(
        "sid", *POSITION_COLS, *grid_cell(cell_degrees)
    )


def region_profiles(
    station_stats: DataFrame,
    labelled_stations: DataFrame,
    include_members: bool = False,
) -> DataFrame:
    """Build the climate profile of each station cluster, including its centroid.

    `include_members` adds each cluster's stations as an array. Row size then grows with
    cluster size, so prefer a join to `labelled_stations` for very large clusters.
    """
    keys = ["cluster", "centre_lat", "centre_lon"]
    profiles = build_profiles(station_stats, labelled_stations, keys)
    if not include_members:
        return profiles
    profiles = checkpoint(profiles)
    member_entries = F.array_repeat(
        F.struct("sid", *POSITION_COLS), F.col("count").cast("int")
    )
    members = (
        labelled_stations.join(profiles, "cluster", "semi")
        .groupBy("cluster", "sid", *POSITION_COLS)
        .count()
        .groupBy("cluster")
        .agg(F.flatten(F.sort_array(F.collect_list(member_entries))).alias("members"))
    )
    stat_cols = profiles.drop(*keys).columns
    return profiles.join(members, "cluster").select(*keys, "members", *stat_cols)


def build_climate_features(observations: DataFrame) -> DataFrame:
    """Compute the `CLIMATE_FEATURES` of each station with enough non-null values."""
    readings = observations.where(
        is_measure(HIGH, LOW, RAIN) & F.col("sid").isNotNull()
    )
    station_stats = readings.groupBy("sid").agg(
        moments(x=when_measure(HIGH)).alias("tmax"),
        moments(x=when_measure(LOW)).alias("tmin"),
        moments(x=when_measure(RAIN)).alias("precip"),
    )
    has_enough_values = has_min_readings(
        F.col("tmax.n"), F.col("tmin.n"), F.col("precip.n")
    )
    return station_stats.where(has_enough_values).select(
        "sid", _mean("tmax"), _mean("tmin"), _stddev("tmax"), _mean("precip")
    )


def climate_types(
    observations: DataFrame, k: int = CLIMATE_TYPES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each station's features and `climate_type`, assigned by k-means on the standardised features."""
    station_features, feature_moments = checkpoint_with_metrics(
        build_climate_features(observations),
        **{name: moments(x=F.col(name)) for name in CLIMATE_FEATURES},
    )
    z_scores = {
        f"{name}_score": (F.col(name) - stats.mean_x) / stats.cov_x_x**0.5
        for name, stats in feature_moments.items()
        if stats.cov_x_x
    }
    if not z_scores:
        return station_features.withColumn("climate_type", F.lit(0))
    assembled = with_features(station_features.withColumns(z_scores), sorted(z_scores))
    estimator = KMeans(
        k=k,
        seed=seed,
        initSteps=KMEANS_INIT_STEPS,
        maxIter=KMEANS_MAX_ITERATIONS,
        tol=KMEANS_TOLERANCE,
        predictionCol="climate_type",
    )
    return (
        estimator.fit(assembled)
        .transform(assembled)
        .select(*station_features.columns, "climate_type")
    )


def _station_moments(
    station_stats: DataFrame, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row of moments per member and measure, with nulls in the other measures' columns."""
    member_counts = members.groupBy(*keys, "sid", *POSITION_COLS).agg(
        F.count("*").alias("copies")
    )
    weight, n_rows = F.col("copies"), F.col("n_rows")
    weighted = station_stats.join(member_counts, "sid").withColumns(
        {
            "n_rows": n_rows * weight,
            "level": replicate_moments(F.col("level"), weight),
            "m": replicate_moments(F.col("m"), weight),
        }
    )
    return weighted.select(
        *keys,
        "measure",
        "n_rows",
        "steps",
        *(constant_moments(F.col(axis), n_rows).alias(axis) for axis in POSITION_COLS),
        when_measure(HIGH, "level").alias("tmax"),
        when_measure(LOW, "level").alias("tmin"),
        when_measure(RAIN, "level").alias("precip"),
        when_measure(HIGH, "m").alias("tmax_curve"),
        when_measure(LOW, "m").alias("tmin_curve"),
    )


def _mean(name: str) -> Column:
    return F.col(name)["mean_x"].alias(name)


def _stddev(name: str) -> Column:
    return sample_stddev(F.col(name)).alias(f"{name}std")


def _amplitude(name: str) -> Column:
    curve = BY_DAY.fit(F.col(f"{name}_curve"), F.col(f"{name}_days"))
    return amplitude(curve).alias(f"{name}_amplitude")


def _group_by_station_measure(observations: DataFrame) -> GroupedData:
    """Group readings by station and measure, mapping measures not used in profiles to null."""
    measure = F.when(is_measure(HIGH, LOW, RAIN), F.col("measure"))
    return observations.groupBy("sid", measure.alias("measure"))


def _has_enough_readings() -> Column:
    """Return the aggregate `enough`, which checks each measure's total `n_rows` against the minimum."""
    counts = (F.sum(when_measure(measure, "n_rows")) for measure in (HIGH, LOW, RAIN))
    return has_min_readings(*counts).alias("enough")
