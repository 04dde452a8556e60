"""Queries that run the streaming jobs over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table, table_path
from weatherwork.streaming.daily_pairs import DailyPairsJob
from weatherwork.streaming.feeds import (
    read_line_stream,
    read_ordered_stream,
    table_feed,
)
from weatherwork.streaming.ingest import ObservationIngestJob
from weatherwork.streaming.rate_board import LatestRatesJob
from weatherwork.streaming.record_highs import RecordHighsJob
from weatherwork.streaming.station_means import StationMeansJob
from weatherwork.streaming.weekly_grid import WeeklyGridJob
from weatherwork.workspace import make_unique_path


def stream_load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the observation stream and summarize the resulting table by date and measure."""
    job = ObservationIngestJob(spark, make_unique_path(spark, "ingest"))
    return job.run(read_line_stream(spark, table_path(data_dir, "observation_lines")))


STREAM_LOAD_OBSERVATIONS_SQL = f"""
    SELECT date, measure, count(*) AS n_rows, count(DISTINCT sid) AS n_stations,
           count(value) AS n_values, sum(value) AS total
    FROM {sql.OBSERVATION_RECORDS}
    WHERE sid IS NOT NULL AND date IS NOT NULL AND measure IS NOT NULL
    GROUP BY ALL
"""


def stream_daily_temperature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit daily mean temperatures for highs and lows that arrive within a week of each other."""
    job = DailyPairsJob(spark, make_unique_path(spark, "daily-pairs"))
    return job.run(
        read_ordered_stream(spark, table_path(data_dir, "observations"), "observations")
    )


STREAM_DAILY_TEMPERATURE_PAIRS_SQL = """
    SELECT sid, date, h.value AS tmax, l.value AS tmin, (h.value + l.value) / 20 * 1.8 + 32 AS tave
    FROM observations h JOIN observations l USING (sid, date)
    WHERE h.measure = 'TMAX' AND l.measure = 'TMIN'
      AND abs(epoch_us(h.received_at) - epoch_us(l.received_at)) <= 168 * 3600e6
"""


def stream_station_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's mean temperature, applying late readings and corrections."""
    stations = read_table(spark, data_dir, "stations")
    job = StationMeansJob(spark, make_unique_path(spark, "station-means"), stations)
    return job.run(
        table_feed(spark, table_path(data_dir, "observations"), "observations")
    )


STREAM_STATION_MEAN_TEMPERATURE_SQL = f"""
    WITH latest AS (SELECT DISTINCT ON (sid, date, measure) * FROM {sql.valid_readings("TMAX", "TMIN")}
                    ORDER BY received_at DESC, value DESC)
    SELECT sid, count(*) AS n_days, avg(tave) AS tave, lat, lon
    FROM {sql.high_low_pairs("latest")} JOIN stations USING (sid) GROUP BY ALL
"""


def stream_grid_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly temperature and precipitation per five-degree grid cell.

    Readings that arrive more than 30 days late are excluded.
    """
    stations = read_table(spark, data_dir, "stations")
    job = WeeklyGridJob(spark, make_unique_path(spark, "weekly-grid"), stations)
    return job.run(
        table_feed(spark, table_path(data_dir, "observations"), "observations")
    )


STREAM_GRID_WEEKLY_WEATHER_SQL = f"""
    SELECT {sql.grid_cell_columns(5)}, date_trunc('week', date)::DATE AS week_start, measure,
           count(*) AS n_values, avg(value) AS mean_value, max(value) AS max_value
    FROM {sql.valid_readings("TMAX", "TMIN", "PRCP")} JOIN stations USING (sid)
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND received_at::DATE - date <= 30
    GROUP BY ALL
"""


def stream_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a station reports a new record high."""
    job = RecordHighsJob(spark, make_unique_path(spark, "record-highs"))
    return job.run(
        read_ordered_stream(spark, table_path(data_dir, "observations"), "observations")
    )


STREAM_RECORD_HIGHS_SQL = f"""
    WITH candidates AS (SELECT DISTINCT ON (sid, received_at) * FROM {sql.valid_readings("TMAX")}
                        ORDER BY value DESC, date),
         ranked AS (SELECT *, max(value) OVER (PARTITION BY sid ORDER BY received_at ROWS BETWEEN
                                               UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
                    FROM candidates)
    SELECT sid, (row_number() OVER (PARTITION BY sid ORDER BY received_at))::INTEGER AS record_no,
           date, value, best AS previous_value
    FROM ranked WHERE best IS NULL OR value > best
"""


def stream_latest_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest monthly unemployment rate per series as releases arrive."""
    catalog = read_table(spark, data_dir, "labor_series")
    job = LatestRatesJob(spark, make_unique_path(spark, "rate-board"), catalog)
    return job.run(table_feed(spark, table_path(data_dir, "labor_data"), "labor_data"))


STREAM_LATEST_UNEMPLOYMENT_SQL = f"""
    SELECT DISTINCT ON (id) id, year, month, value AS rate, title
    FROM {sql.MONTHLY_FIGURES} LEFT JOIN labor_series USING (id)
    WHERE id LIKE '%03' AND year IS NOT NULL
    ORDER BY year DESC, month DESC, received_at DESC, value DESC
"""
