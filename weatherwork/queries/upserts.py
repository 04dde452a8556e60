"""Queries that seed tables from a data directory's history and merge in its incoming batch."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.jobs import station_months, upserts
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import table_path
from weatherwork.workspace import make_unique_path


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations by station, date and measure; return current values and change types."""
    output_path = make_unique_path(spark, "upsert")
    upserts.seed_observations(spark, table_path(data_dir, "observations"), output_path)
    return upserts.merge_observations(
        spark, table_path(data_dir, "observation_lines"), output_path
    )


UPSERT_OBSERVATIONS_SQL = f"""
    WITH s AS (SELECT DISTINCT ON (sid, date, measure) * FROM observations
               ORDER BY received_at DESC, value DESC NULLS LAST),
         d AS (SELECT DISTINCT ON (sid, date, measure) * FROM {sql.OBSERVATION_RECORDS}
               ORDER BY file_name DESC, line_no DESC)
    SELECT sid, date, measure, if(d.line_no IS NULL, s.value, d.value) AS value,
           CASE WHEN s.received_at IS NULL THEN 'inserted'
                WHEN d.line_no IS NOT NULL AND d.value IS DISTINCT FROM s.value THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM s FULL JOIN d USING (sid, date, measure)
    WHERE sid IS NOT NULL AND date IS NOT NULL AND measure IS NOT NULL
"""


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stations and return the full list, flagging inserted, moved and edited stations."""
    output_path = make_unique_path(spark, "upsert")
    upserts.seed_stations(spark, table_path(data_dir, "stations"), output_path)
    return upserts.merge_stations(
        spark, table_path(data_dir, "station_lines"), output_path
    )


UPSERT_STATIONS_SQL = f"""
    WITH d AS (SELECT DISTINCT ON (sid) * FROM {sql.STATION_RECORDS} WHERE elev IS NOT NULL
               ORDER BY file_name DESC, line_no DESC)
    SELECT d.sid, d.lat, d.lon, d.elev, d.name,
           CASE WHEN s.sid IS NULL THEN 'inserted'
                WHEN s.lat IS DISTINCT FROM d.lat OR s.lon IS DISTINCT FROM d.lon THEN 'moved'
                WHEN s.elev IS DISTINCT FROM d.elev OR s.name IS DISTINCT FROM d.name THEN 'edited'
                ELSE 'unchanged' END AS change
    FROM d LEFT JOIN stations s ON s.sid = d.sid
    UNION ALL
    SELECT *, 'unchanged' FROM stations ANTI JOIN d USING (sid)
"""


def upsert_labor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a labor release and return all records with their current and previous values."""
    output_path = make_unique_path(spark, "upsert")
    upserts.seed_figures(spark, table_path(data_dir, "labor_data"), output_path)
    return upserts.merge_figures(
        spark, table_path(data_dir, "labor_lines"), output_path
    )


UPSERT_LABOR_DATA_SQL = f"""
    WITH released AS (
             SELECT file_name, line_no, trim(f[1], ' ') AS id, {sql.parse_integer("f[2]")} AS year,
                    trim(f[3], ' ') AS period, {sql.parse_double("f[4]")} AS value
             FROM {sql.labor_fields("state", "true")}),
         s AS (SELECT DISTINCT ON (id, year, period) * FROM {sql.FIGURES} WHERE value IS NOT NULL
               ORDER BY received_at DESC, value DESC),
         d AS (SELECT DISTINCT ON (id, year, period) * FROM released WHERE value IS NOT NULL
               ORDER BY file_name DESC, line_no DESC)
    SELECT id, year, period, coalesce(d.value, s.value) AS value, s.value AS old_value,
           CASE WHEN s.value IS NULL THEN 'inserted' WHEN d.value <> s.value THEN 'revised'
                ELSE 'unchanged' END AS change
    FROM s FULL JOIN d USING (id, year, period)
    WHERE year IS NOT NULL AND regexp_full_match(period, 'M(0[1-9]|1[0-3])')
"""


def refresh_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly summary per station and measure from the new observation files."""
    output_path = make_unique_path(spark, "station-months")
    station_months.seed_station_months(
        spark, table_path(data_dir, "observations"), output_path
    )
    input_path = table_path(data_dir, "observation_lines")
    return station_months.refresh_station_months(spark, input_path, output_path)


REFRESH_STATION_MONTHS_SQL = f"""
    SELECT sid, year(date)::INTEGER AS year, month(date)::INTEGER AS month, measure,
           count(*) AS n_values, count(line_no) AS n_new,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT * FROM observations UNION ALL BY NAME SELECT * FROM {sql.OBSERVATION_RECORDS})
    WHERE sid IS NOT NULL AND date IS NOT NULL AND measure IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
"""
