"""Streaming weekly weather aggregates per grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weatherwork.functions.dates import week_start
from weatherwork.functions.geo import CELL_COLS, has_position, grid_cell
from weatherwork.plans.readings import HIGH, LOW, RAIN, filter_valid_readings
from weatherwork.streaming.job import StreamJob, is_new_batch

CELL_DEGREES = 5
MAX_DAYS_LATE = 30

WEEK_KEY = [*CELL_COLS, "week_start", "measure"]
WEEK_SCHEMA = (
    "cell_lat int, cell_lon int, week_start date, measure string, "
    "n_values bigint, total double, max_value double"
)


class WeeklyGridJob(StreamJob):
    """Aggregates weekly temperature and rainfall per grid cell, quarantining very late readings.

    Lateness is computed from each reading's own dates rather than from a watermark, so
    the result doesn't depend on batching and late rows can be retained. The weekly
    table is the only state, and its size is bounded by the number of cells and weeks.
    """

    def __init__(self, spark: SparkSession, base_dir: str, stations: DataFrame):
        super().__init__(spark, base_dir)
        self._cells = stations.where(has_position()).select(
            "sid", *grid_cell(CELL_DEGREES)
        )
        self._weeks = self.table("weeks")
        self._too_late = self.table("too_late")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return filter_valid_readings(
            stream_df, HIGH, LOW, RAIN
        ).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        mean = (F.col("total") / F.col("n_values")).alias("mean_value")
        weekly_df = self._weeks.read_or_empty(WEEK_SCHEMA)
        return weekly_df.select(*WEEK_KEY, "n_values", mean, "max_value")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        is_too_late = F.datediff("received_at", "date") > MAX_DAYS_LATE
        if is_new_batch(self._too_late, batch_id):
            self._too_late.append(batch_df.where(is_too_late), batch_id=batch_id)
        if is_new_batch(self._weeks, batch_id):
            self._weeks.replace(
                self._weeks_with(batch_df.where(~is_too_late)), batch_id=batch_id
            )

    def _weeks_with(self, readings_df: DataFrame) -> DataFrame:
        existing_df = self._weeks.read_or_empty(WEEK_SCHEMA)
        station_weekly_df = readings_df.groupBy(
            "sid", week_start(F.col("date")).alias("week_start"), "measure"
        ).agg(
            F.count("*").alias("n_values"),
            F.sum("value").alias("total"),
            F.max("value").alias("max_value"),
        )
        return (
            existing_df.union(
                station_weekly_df.join(self._cells, "sid").select(existing_df.columns)
            )
            .groupBy(WEEK_KEY)
            .agg(
                F.sum("n_values").alias("n_values"),
                F.sum("total").alias("total"),
                F.max("max_value").alias("max_value"),
            )
        )
