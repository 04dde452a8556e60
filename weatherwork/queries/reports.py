"""End-to-end reports over a data directory. They also print previews and write auxiliary tables."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.jobs import extensions, labor_reports, weather_reports
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import table_path
from weatherwork.workspace import make_unique_path


def station_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station mean temperatures (Fahrenheit) from raw files, with coordinates and colors."""
    return weather_reports.station_temperatures(
        spark,
        observations=table_path(data_dir, "observation_lines"),
        stations=table_path(data_dir, "station_lines"),
        output=make_unique_path(spark, "station-temperatures"),
    )


STATION_MEAN_TEMPERATURE_SQL = f"""
    SELECT sid, tave, lat, lon, name, {sql.rgb_columns("tave", blue=0, green=50, red=100)}
    FROM {sql.station_means(sql.OBSERVATION_RECORDS)} JOIN {sql.STATION_RECORDS} USING (sid)
"""


def station_temperatures_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station mean temperatures (Fahrenheit) using Spark SQL views of the stored tables."""
    return weather_reports.station_temperatures_sql(
        spark,
        observations=table_path(data_dir, "observations"),
        stations=table_path(data_dir, "stations"),
        output=make_unique_path(spark, "station-temperatures"),
    )


STATION_TEMPERATURES_FROM_VIEWS_SQL = f"""
    SELECT sid, tave, lat, lon, name
    FROM {sql.station_means("observations")} JOIN stations USING (sid)
"""


def climate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations from raw files into regions with members, climate and seasonal amplitude."""
    return weather_reports.climate_regions(
        spark,
        observations=table_path(data_dir, "observation_lines"),
        stations=table_path(data_dir, "station_lines"),
        output=make_unique_path(spark, "climate-regions"),
        list_members=True,
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the record high, rainy days and temperature variability over all raw daily files."""
    return weather_reports.daily_weather(
        spark,
        table_path(data_dir, "daily_lines"),
        make_unique_path(spark, "daily-weather"),
    )


DAILY_WEATHER_SUMMARY_SQL = f"""
    WITH days AS {sql.DAILY_RECORDS}
    SELECT count(*) AS n_days, max(tmax) AS max_tmax,
           count(*) FILTER (tmax = (SELECT max(tmax) FROM days)) AS n_hottest,
           first(year ORDER BY tmax DESC, year, doy) AS hottest_year,
           first(doy ORDER BY tmax DESC, year, doy) AS hottest_doy, {sql.RAIN_AND_TEMPERATURE_STATS}
    FROM days
"""


def rain_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter points of TMAX by day of year, colored by precipitation, wettest drawn last."""
    return weather_reports.rain_scatter(
        spark,
        table_path(data_dir, "daily_lines"),
        make_unique_path(spark, "rain-scatter"),
    )


RAIN_SCATTER_SQL = f"""
    SELECT row_number() OVER (ORDER BY precip, file_name, line_no) AS draw_order,
           doy AS x, tmax AS y, precip AS value, {sql.rgb_columns("precip", black=0, green=1, blue=10)}
    FROM {sql.daily_records("line_no <> 1")} WHERE precip >= 0
"""


def peak_unemployment_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak decade, title and area name of each rate series in the raw labor files."""
    labor_path = table_path(data_dir, "labor_lines")
    return labor_reports.peak_decades(
        spark,
        areas=labor_path,
        series=labor_path,
        figures=labor_path,
        output=make_unique_path(spark, "peak-decades"),
    )


PEAK_UNEMPLOYMENT_DECADE_SQL = f"""
    SELECT id, code, text, title, decade, avg_rate
    FROM {sql.peak_decades(sql.STATE_RECORDS)}
    JOIN {sql.SERIES_RECORDS} USING (id)
    JOIN {sql.AREA_RECORDS} ON code = {sql.AREA_CODE}
"""


def county_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join October 2016 county rates from raw files to the centroid of each county's ZIP codes."""
    labor_path = table_path(data_dir, "labor_lines")
    return labor_reports.county_rates(
        spark,
        figures=labor_path,
        series=labor_path,
        zip_codes=table_path(data_dir, "zip_lines"),
        output=make_unique_path(spark, "county-rates"),
    )


COUNTY_UNEMPLOYMENT_SQL = f"""
    SELECT id, year, period, value, area, measure, title, lat, lon, state, county
    FROM {sql.COUNTY_RECORDS}
    JOIN {sql.series_records("true")} USING (id)
    JOIN {sql.centroids(sql.ZIP_RECORDS)} ON {sql.TITLE_NAMES_COUNTY}
    WHERE id LIKE '%03' AND year = 2016 AND period = 'M10'
"""


def extend_site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming daily records, then report rainy days and the temperature trend per site."""
    input_paths = (
        table_path(data_dir, name) for name in ("daily_lines", "daily_temps")
    )
    return extensions.extend_site_records(
        spark, *input_paths, make_unique_path(spark, "report")
    )


EXTEND_SITE_RECORDS_SQL = f"""
    WITH delivered AS (
        SELECT regexp_replace(file_name, '[.]csv$', '') AS site, * FROM {sql.DAILY_RECORDS}),
    record AS (
        FROM delivered UNION ALL BY NAME
        FROM {sql.COMPLETE_DAYS} ANTI JOIN delivered USING (site, year, doy)),
    trends AS (
        SELECT site, count(*) AS n, 10 * regr_slope(high, year) AS trend
        FROM (SELECT site, year, avg(tmax) AS high FROM record
              GROUP BY ALL HAVING count(DISTINCT doy) >= 300)
        GROUP BY site)
    SELECT site, count(*) AS n_days, count(line_no) AS n_delivered,
           count(*) FILTER (precip >= 1) AS rainy_days,
           avg(tmax) FILTER (precip >= 1) AS rainy_mean_tmax,
           coalesce(n, 0) AS n_years, if(n >= 3, trend, NULL) AS trend_per_decade
    FROM record LEFT JOIN trends USING (site) GROUP BY site, n, trend
"""


def area_labor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming labor data, then average the rate and labor counts by area and year."""
    raw_path, labor_data_path, areas_path = (
        table_path(data_dir, name)
        for name in ("labor_lines", "labor_data", "labor_areas")
    )
    output_path = make_unique_path(spark, "report")
    return extensions.area_panel(
        spark, raw_path, raw_path, raw_path, labor_data_path, areas_path, output_path
    )


AREA_LABOR_PANEL_SQL = f"""
    WITH offered AS (
        FROM {sql.FIGURES} UNION ALL BY NAME
        SELECT file_name, line_no, trim(f[1], ' ') AS id, {sql.parse_integer("f[2]")} AS year,
               trim(f[3], ' ') AS period, {sql.parse_double("f[4]")} AS value
        FROM ({sql.labor_fields("state", "true")} UNION ALL {sql.labor_fields("county", "true")})),
    counted AS (
        SELECT DISTINCT ON (id, year, period) *, {sql.AREA_CODE} AS code FROM offered
        WHERE regexp_full_match(id, 'LAU.+0[3-6]') AND value + year IS NOT NULL
          AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')
        ORDER BY file_name DESC NULLS LAST, line_no DESC, received_at DESC, value DESC),
    names AS (
        SELECT DISTINCT ON (code) code, text
        FROM (FROM labor_areas UNION ALL BY NAME
              SELECT file_name, line_no, trim(f[2], ' ') AS code, trim(f[3], ' ') AS text
              FROM {sql.labor_fields("area", "NOT contains(line, 'area_type')")} WHERE len(f) >= 3)
        ORDER BY file_name DESC NULLS LAST, line_no DESC)
    SELECT code, year, text AS area_text, count(DISTINCT period) AS n_months,
           avg(value) FILTER (id LIKE '%03') AS rate,
           avg(value) FILTER (id LIKE '%04') AS unemployed,
           avg(value) FILTER (id LIKE '%05') AS employed,
           avg(value) FILTER (id LIKE '%06') AS labor_force
    FROM counted LEFT JOIN names USING (code) GROUP BY ALL
"""
