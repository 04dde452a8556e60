"""Station temperature queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.plans import charts, temperatures
from weatherwork.plans.readings import HIGH, RAIN, is_measure
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table, read_tables, run_sql


def get_precipitation_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation readings."""
    return (
        read_table(spark, data_dir, "observations")
        .where(is_measure(RAIN))
        .drop("received_at")
    )


RAIN_READINGS_SQL = (
    "SELECT sid, date, measure, value FROM observations WHERE measure = 'PRCP'"
)


def get_tmax_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TMAX readings with a non-null station ID and date, renaming `value` to `tmax`."""
    return temperatures.select_measure(
        read_table(spark, data_dir, "observations"), HIGH, "tmax"
    )


HIGH_READINGS_SQL = """
    SELECT sid, date, value AS tmax FROM observations
    WHERE measure = 'TMAX' AND sid IS NOT NULL AND date IS NOT NULL
"""


def count_readings_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average readings by measure for each station in `stations`, using Spark SQL."""
    return run_sql(spark, data_dir, READINGS_PER_STATION_SQL)


READINGS_PER_STATION_SQL = """
    SELECT sid, name, measure, n_rows, mean_value
    FROM (SELECT sid, measure, count(*) AS n_rows, avg(value) AS mean_value
          FROM observations GROUP BY sid, measure)
    JOIN stations USING (sid)
"""


def daily_temperature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all TMAX/TMIN pairs per station and date, with their midpoint in Fahrenheit."""
    return temperatures.daily_pairs(read_table(spark, data_dir, "observations"))


DAILY_TEMPERATURE_PAIRS_SQL = f"SELECT * FROM {sql.high_low_pairs('observations')}"


def station_day_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature (Fahrenheit) for each station and date with TMAX and TMIN."""
    return temperatures.station_days(read_table(spark, data_dir, "observations")).drop(
        "pairs"
    )


STATION_DAY_TEMPERATURES_SQL = f"""
    SELECT sid, date, avg(tave) AS tave FROM {sql.high_low_pairs("observations")} GROUP BY sid, date
"""


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature (Fahrenheit) per station, including those not in `stations`."""
    return temperatures.station_means(read_table(spark, data_dir, "observations"))


STATION_MEANS_SQL = f"SELECT * FROM {sql.station_means('observations')}"


def station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join station mean temperatures (Fahrenheit) to `stations` for coordinates and names."""
    observations_df, stations_df = read_tables(
        spark, data_dir, "observations", "stations"
    )
    return temperatures.station_temperatures(observations_df, stations_df)


STATION_TEMPERATURES_SQL = f"""
    SELECT sid, tave, lat, lon, name FROM ({STATION_MEANS_SQL}) JOIN stations USING (sid)
"""


def station_temperature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 station temperatures by station ID as a deterministic preview."""
    return station_temperatures(spark, data_dir).orderBy(F.asc("sid")).limit(20)


STATION_TEMPERATURE_PREVIEW_SQL = f"{STATION_TEMPERATURES_SQL} ORDER BY sid LIMIT 20"


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points for a world map of station temperatures."""
    return charts.temperature_map(station_temperatures(spark, data_dir))


TEMPERATURE_MAP_SQL = f"""
    SELECT sid, lon AS x, lat AS y, tave, {sql.rgb_columns("tave", blue=0, green=50, red=100)}
    FROM ({STATION_TEMPERATURES_SQL})
"""


def temperature_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station temperatures to one map point per one-degree grid cell."""
    observations_df, stations_df = read_tables(
        spark, data_dir, "observations", "stations"
    )
    return temperatures.temperature_grid(observations_df, stations_df)


TEMPERATURE_MAP_GRID_SQL = f"""
    SELECT {sql.grid_cell_columns(1)}, count(*) AS n_stations,
           avg(t.tave) AS tave, min(t.tave) AS tave_min, max(t.tave) AS tave_max
    FROM {sql.station_means(sql.valid_readings("TMAX", "TMIN"))} t JOIN stations USING (sid)
    WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""


def station_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of station mean temperature on absolute latitude and elevation."""
    observations_df, stations_df = read_tables(
        spark, data_dir, "observations", "stations"
    )
    return temperatures.fit_temperature_model(observations_df, stations_df)


STATION_TEMPERATURE_MODEL_SQL = f"""
    WITH points AS (
             SELECT abs(lat) AS u, elev AS v, tave AS y
             FROM {sql.station_means(sql.valid_readings("TMAX", "TMIN"))} JOIN stations USING (sid)
             WHERE lat IS NOT NULL AND elev <> -999.9),
         plane AS (
             SELECT count(*) AS n, var_pop(y) AS total,
                    CASE WHEN corr(u, v) ** 2 < 1 - 1e-12
                         THEN var_pop(u) * var_pop(v) - covar_pop(u, v) ** 2 END AS det,
                    (covar_pop(u, y) * var_pop(v) - covar_pop(v, y) * covar_pop(u, v)) / det AS a,
                    (covar_pop(v, y) * var_pop(u) - covar_pop(u, y) * covar_pop(u, v)) / det AS b,
                    avg(y) - a * avg(u) - b * avg(v) AS c
             FROM points)
    SELECT n AS n_stations, c AS intercept, a AS per_degree, b AS per_metre,
           (SELECT sqrt(avg((y - a * u - b * v - c) ** 2)) FROM points) AS rmse,
           1 - (SELECT avg((y - a * u - b * v - c) ** 2) FROM points) / nullif(total, 0) AS r2
    FROM plane
"""


def station_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean TMAX and TMIN (Fahrenheit) per station and calendar month."""
    return temperatures.monthly_temperatures(
        read_table(spark, data_dir, "observations")
    )


STATION_MONTHLY_TEMPERATURE_SQL = f"""
    SELECT sid, month(date)::INTEGER AS month,
           count(*) FILTER (measure = 'TMAX') AS n_high,
           count(*) FILTER (measure = 'TMIN') AS n_low,
           avg(value / 10 * 1.8 + 32) FILTER (measure = 'TMAX') AS avg_high,
           avg(value / 10 * 1.8 + 32) FILTER (measure = 'TMIN') AS avg_low
    FROM {sql.valid_readings("TMAX", "TMIN")} GROUP BY ALL
"""


def hottest_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station with the highest TMAX on each date, including ties."""
    observations_df, stations_df = read_tables(
        spark, data_dir, "observations", "stations"
    )
    return temperatures.hottest_stations(observations_df, stations_df)


HOTTEST_STATIONS_PER_DAY_SQL = f"""
    SELECT DISTINCT date, sid, value AS tmax, lat, lon, name
    FROM {sql.valid_readings("TMAX")} LEFT JOIN stations USING (sid)
    QUALIFY value = max(value) OVER (PARTITION BY date)
"""


def limit_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic subset of at most one million rows each for TMAX and TMIN."""
    return temperatures.working_set(read_table(spark, data_dir, "observations"))


LIMIT_PER_MEASURE_SQL = """
    SELECT sid, date, measure, value FROM observations WHERE measure IN ('TMAX', 'TMIN')
    QUALIFY row_number() OVER (
        PARTITION BY measure ORDER BY sid NULLS FIRST, date NULLS FIRST, value NULLS FIRST
    ) <= 1000000
"""
