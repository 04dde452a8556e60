"""Spatial interpolation and outlier detection queries based on the nearest stations."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.jobs import weather_reports
from weatherwork.plans import nearby
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_tables, table_path
from weatherwork.workspace import make_unique_path


def county_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily TMAX, TMIN and PRCP for each county from the five nearest stations."""
    tables = read_tables(spark, data_dir, "zip_codes", "stations", "observations")
    return nearby.interpolate_county_weather(*tables)


COUNTY_DAILY_WEATHER_SQL = f"""
    WITH near AS (
        SELECT county, state, date, measure, value,
               sqrt((c.lat - s.lat) ** 2 + (c.lon - s.lon) ** 2) AS distance,
               1 / greatest(distance, 0.001) ** 2 AS weight
        FROM {sql.centroids("zip_codes")} c,
             {sql.current_readings("TMAX", "TMIN", "PRCP")} JOIN stations s USING (sid)
        WHERE distance IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY county, state, date, measure
                                   ORDER BY round(distance, 9), sid) <= 5)
    SELECT county, state, date,
           weighted_avg(if(measure = 'TMAX', value, NULL), weight) AS tmax,
           weighted_avg(if(measure = 'TMIN', value, NULL), weight) AS tmin,
           weighted_avg(if(measure = 'PRCP', value, NULL), weight) AS precip,
           max(distance) AS max_distance
    FROM near GROUP BY county, state, date
"""


def screen_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check TMAX and TMIN readings against the station's monthly median and same-day neighbors."""
    input_paths = (table_path(data_dir, name) for name in ("observations", "stations"))
    return weather_reports.screen_readings(
        spark, *input_paths, make_unique_path(spark, "screening")
    )


SCREEN_TEMPERATURE_READINGS_SQL = f"""
    WITH r AS (
        SELECT *, value - median(value) OVER (PARTITION BY sid, measure, year(date), month(date))
                  AS anomaly
        FROM {sql.current_readings("TMAX", "TMIN")} LEFT JOIN stations USING (sid)),
    near AS (
        SELECT a.sid, date, measure, b.anomaly,
               sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance
        FROM r a JOIN r b USING (date, measure) WHERE a.sid <> b.sid AND distance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY a.sid, date, measure
                                   ORDER BY round(distance, 9), b.sid) <= 5),
    around AS (
        SELECT sid, date, measure, median(anomaly) AS neighbour_anomaly
        FROM near GROUP BY ALL HAVING count(*) >= 3)
    SELECT sid, date, measure, value, anomaly, neighbour_anomaly,
           CASE WHEN abs(anomaly - neighbour_anomaly) > 100 + 1e-9 THEN 'outlier'
                WHEN max(value) FILTER (measure = 'TMIN') OVER station_day
                     > max(value) FILTER (measure = 'TMAX') OVER station_day THEN 'inverted'
                WHEN neighbour_anomaly IS NULL THEN 'unchecked' ELSE 'ok' END AS status
    FROM r LEFT JOIN around USING (sid, date, measure)
    WINDOW station_day AS (PARTITION BY sid, date)
"""
