"""County-level geographic queries over the stored ZIP codes, labor data and observations."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.plans import charts, counties, labor
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table, read_tables


def located_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ZIP codes with a non-null latitude, which contribute to county centroids."""
    return counties.filter_with_latitude(read_table(spark, data_dir, "zip_codes"))


LOCATED_ZIP_CODES_SQL = "SELECT * FROM zip_codes WHERE lat IS NOT NULL"


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's centroid as the mean coordinates of its ZIP codes."""
    return counties.centroids(read_table(spark, data_dir, "zip_codes"))


COUNTY_CENTROIDS_SQL = f"SELECT * FROM {sql.centroids('zip_codes')}"


def series_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each catalog series to every county named in its title."""
    titles = read_table(spark, data_dir, "labor_series").select("id", "title")
    return counties.geocode_by_title(titles, county_centroids(spark, data_dir))


SERIES_LOCATIONS_SQL = f"""
    SELECT id, title, lat, lon, state, county
    FROM labor_series JOIN ({COUNTY_CENTROIDS_SQL}) ON {sql.TITLE_NAMES_COUNTY}
"""


def county_unemployment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county map points colored by unemployment rate for October 2016."""
    return charts.unemployment_map(
        counties.geocode_rates(*_read_labor_tables(spark, data_dir))
    )


COUNTY_UNEMPLOYMENT_MAP_SQL = f"""
    SELECT id, county, state, lon AS x, lat AS y, value,
           {sql.rgb_columns("value", blue=0, green=4, red=8)}
    FROM {sql.FIGURES} JOIN ({SERIES_LOCATIONS_SQL}) USING (id)
    WHERE {sql.IS_COUNTY_RATE} AND year = 2016 AND period = 'M10'
"""


def county_revised_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per series, using its latest revision and most specific county match."""
    return charts.unemployment_map(
        counties.revised_rates(*_read_labor_tables(spark, data_dir))
    )


COUNTY_REVISED_MAP_SQL = f"""
    SELECT DISTINCT ON (id) id, county, state, lon AS x, lat AS y, value,
           {sql.rgb_columns("value", blue=0, green=4, red=8)}
    FROM {sql.MONTHLY_FIGURES} JOIN ({SERIES_LOCATIONS_SQL}) USING (id)
    WHERE {sql.IS_COUNTY_RATE} AND year = 2016 AND period = 'M10'
    ORDER BY received_at DESC, value DESC, length(county) DESC, county, state
"""


def county_unemployment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's mean unemployment rate by year, with coordinates for an animated map."""
    return counties.rate_history(*_read_labor_tables(spark, data_dir))


COUNTY_UNEMPLOYMENT_HISTORY_SQL = f"""
    SELECT id, year, county, state, lat, lon, count(*) AS n_values, avg(value) AS avg_rate
    FROM {sql.MONTHLY_FIGURES} JOIN ({SERIES_LOCATIONS_SQL}) USING (id)
    WHERE {sql.IS_COUNTY_RATE} AND year IS NOT NULL GROUP BY ALL
"""


def county_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unmatched or ambiguous county series and report each series' most specific match."""
    return counties.audit_matches(
        *read_tables(spark, data_dir, "labor_series", "zip_codes")
    )


COUNTY_MATCH_AUDIT_SQL = f"""
    SELECT id, count(county) AS n_matches,
           CASE n_matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'single'
                ELSE 'ambiguous' END AS status,
           first(county ORDER BY length(county) DESC, county, state) AS best_county,
           first(state ORDER BY length(county) DESC, county, state) AS best_state
    FROM labor_series LEFT JOIN ({SERIES_LOCATIONS_SQL}) USING (id)
    WHERE {sql.IS_COUNTY_RATE} GROUP BY id
"""


def county_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's nearest station that reports highs, with no distance limit."""
    tables = read_tables(spark, data_dir, "zip_codes", "stations", "observations")
    return counties.nearest_stations(*tables)


COUNTY_NEAREST_STATION_SQL = f"""
    WITH s AS (SELECT sid, lat, lon, avg(value) AS mean_tmax
               FROM stations JOIN observations USING (sid)
               WHERE measure = 'TMAX' AND value + lat + lon IS NOT NULL GROUP BY ALL),
         c AS (SELECT * FROM ({COUNTY_CENTROIDS_SQL})
               WHERE county IS NOT NULL AND state IS NOT NULL AND lon IS NOT NULL)
    SELECT DISTINCT ON (county, state) county, state, sid,
           sqrt((c.lat - s.lat) ** 2 + (c.lon - s.lon) ** 2) AS distance, mean_tmax
    FROM c, s QUALIFY distance <= min(distance) OVER (PARTITION BY county, state) + 1e-12
    ORDER BY sid
"""


def county_unemployment_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each county's monthly unemployment rate with the mean high in its grid cell."""
    weather_tables = read_tables(spark, data_dir, "observations", "stations")
    return counties.correlate_rate_with_temperature(
        *_read_labor_tables(spark, data_dir), *weather_tables
    )


COUNTY_UNEMPLOYMENT_CLIMATE_SQL = f"""
    WITH rates AS (SELECT county, state, {sql.grid_cell_columns(5)}, year, month, avg(value) AS rate
                   FROM {sql.MONTHLY_FIGURES} JOIN ({SERIES_LOCATIONS_SQL}) USING (id)
                   WHERE {sql.IS_COUNTY_RATE} GROUP BY ALL),
         highs AS (SELECT {sql.grid_cell_columns(5)}, year(date) AS year, month(date) AS month,
                          avg(value) AS high
                   FROM {sql.valid_readings("TMAX")} JOIN stations USING (sid) GROUP BY ALL)
    SELECT county, state, count(*) AS n_months, avg(rate) AS mean_rate, avg(high) AS mean_high,
           CASE WHEN max(rate) - min(rate) >= 1e-9 AND max(high) - min(high) >= 1e-9
                THEN corr(rate, high) END AS correlation
    FROM rates JOIN highs USING (cell_lat, cell_lon, year, month)
    GROUP BY county, state HAVING count(*) >= 6
"""


def _read_labor_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    labor_data, catalog, zip_codes = read_tables(
        spark, data_dir, "labor_data", "labor_series", "zip_codes"
    )
    return labor.trim_ids(labor_data), catalog, zip_codes
