"""Data quality audits of the raw input files and stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.plans import audits, labor
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.lines import read_archive
from weatherwork.sources.tables import read_table, read_tables


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily weather file's lines by parse outcome to show what ingestion drops."""
    return audits.audit_daily_files(read_archive(spark, data_dir, "daily_lines"))


DAILY_FILE_AUDIT_SQL = f"""
    WITH classed AS (
        SELECT *, string_split(line, ',') AS f,
               CASE WHEN contains(line, 'Day') THEN 'header' WHEN len(f) < 10 THEN 'short'
                    WHEN '.' IN (f[8], f[9], f[10]) THEN 'missing'
                    WHEN year IS NULL THEN 'unreadable' ELSE 'kept' END AS class
        FROM daily_lines LEFT JOIN {sql.DAILY_RECORDS} USING (file_name, line_no))
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (class = 'header') AS n_headers,
           count(*) FILTER (class = 'short') AS n_short,
           count(*) FILTER (class = 'missing') AS n_missing,
           count(*) FILTER (class = 'unreadable') AS n_unreadable,
           count(*) FILTER (class = 'kept') AS n_kept,
           count(*) FILTER (precip < 0) AS n_unknown_precip,
           n_kept - count(DISTINCT (year, doy)) FILTER (class = 'kept') AS n_repeated,
           min(year) AS first_year, max(year) AS last_year
    FROM classed GROUP BY file_name
"""


def observation_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (station, date, measure) keys, which fan out when joining highs to lows."""
    return audits.find_key_conflicts(read_table(spark, data_dir, "observations"))


OBSERVATION_KEY_CONFLICTS_SQL = """
    SELECT sid, date, measure, count(*) AS n_rows, count(*) - count(value) AS n_null,
           count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
           count(DISTINCT value) > 1 AS conflicting
    FROM observations WHERE sid IS NOT NULL AND date IS NOT NULL AND measure IS NOT NULL
    GROUP BY sid, date, measure HAVING count(*) > 1
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings and flag whether it has enough for a climate profile."""
    return audits.station_coverage(
        *read_tables(spark, data_dir, "observations", "stations")
    )


STATION_COVERAGE_SQL = f"""
    WITH sids AS (SELECT sid FROM stations UNION SELECT sid FROM observations)
    SELECT s.sid, s.sid IN (SELECT sid FROM stations) AS listed, count(o.sid) AS n_rows,
           count(*) FILTER (measure = 'TMAX') AS n_tmax,
           count(*) FILTER (measure = 'TMIN') AS n_tmin,
           count(*) FILTER (measure = 'PRCP') AS n_prcp, count(DISTINCT date) AS n_dates,
           (SELECT count(DISTINCT date) FROM {sql.high_low_pairs("observations")} WHERE sid = s.sid)
               AS n_paired_dates,
           min(date) AS first_date, max(date) AS last_date,
           n_tmax >= 20 AND n_tmin >= 20 AND n_prcp >= 3 AS enough
    FROM sids s LEFT JOIN observations o ON o.sid = s.sid WHERE s.sid IS NOT NULL GROUP BY s.sid
"""


def labor_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with referential integrity errors across the labor data, series and area tables."""
    labor_data, catalog, areas = read_tables(
        spark, data_dir, "labor_data", "labor_series", "labor_areas"
    )
    return audits.audit_labor_catalog(labor.trim_ids(labor_data), catalog, areas)


LABOR_CATALOG_AUDIT_SQL = f"""
    WITH counts AS (SELECT id, count(*) AS n FROM {sql.FIGURES} GROUP BY id),
         problems AS (
             SELECT id, 'no_series' AS problem FROM counts ANTI JOIN labor_series USING (id)
             UNION ALL
             SELECT id, 'no_figures' FROM labor_series ANTI JOIN counts USING (id)
             UNION ALL
             SELECT id, 'no_area' FROM labor_series ANTI JOIN labor_areas ON code = {sql.AREA_CODE}
             UNION ALL
             SELECT id, 'area_mismatch' FROM labor_series
             WHERE area IS DISTINCT FROM {sql.AREA_CODE})
    SELECT id, problem, coalesce(n, 0) AS n_figures FROM problems LEFT JOIN counts USING (id)
"""


def series_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series title contains its area name, which geocoding relies on."""
    return audits.audit_series_titles(
        *read_tables(spark, data_dir, "labor_series", "labor_areas")
    )


SERIES_TITLE_AUDIT_SQL = f"""
    SELECT id, title, text, contains(title, text) AS names_area
    FROM labor_series JOIN labor_areas ON code = {sql.AREA_CODE}
"""
