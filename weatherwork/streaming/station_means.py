"""Mean temperature per station, updated for late readings and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weatherwork.functions.dates import week_start
from weatherwork.functions.units import midpoint_fahrenheit
from weatherwork.operators.extremes import latest_value
from weatherwork.operators.joins import lookup_join
from weatherwork.plans.readings import HIGH, LOW, is_measure, filter_valid_readings
from weatherwork.streaming.job import StreamJob, is_new_batch, filter_state_by_keys
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

STATION_WEEK_KEY = ["week", "sid"]
WEEK_SCHEMA = "week date, sid string, n_days int, total double"
TOTAL_SCHEMA = "sid string, n_days bigint, total double"
MEAN_SCHEMA = "sid string, n_days bigint, tave double, lat double, lon double"


class StationMeansJob(StreamJob):
    """Maintains each listed station's mean temperature, regardless of arrival order.

    Corrections can arrive at any time, so the state holds every day's latest high and
    low in one fixed-size row per station and week. Readings are partially aggregated before
    the shuffle, and a batch writes only the weeks and stations it has readings for.
    """

    def __init__(self, spark: SparkSession, base_dir: str, stations: DataFrame):
        super().__init__(spark, base_dir)
        self._stations = stations.select("sid", "lat", "lon")
        self._weeks = self.table("station_weeks")
        self._totals = self.table("station_totals")
        self._means = self.table("station_means")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        daily_means = F.array(*map(_mean_temperature_for_weekday, range(7)))
        weekly_df = (
            filter_valid_readings(stream_df, HIGH, LOW)
            .withColumns({"weekday": F.weekday("date"), "is_high": is_measure(HIGH)})
            .groupBy("sid", week_start(F.col("date")).alias("week"))
            .agg(F.array_compact(daily_means).alias("days"))
        )
        return weekly_df.writeStream.outputMode("update").foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self._means.read_or_empty(MEAN_SCHEMA).select(
            "sid", "n_days", "tave", "lat", "lon"
        )

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        """Incrementally update each station's totals with the deltas from its changed weeks.

        Each table is committed before the tables it is derived from, so a replayed batch
        sees those inputs unchanged.
        """
        weekly_total = F.aggregate("days", F.lit(0.0), lambda acc, x: acc + x)
        updates_df, metrics = checkpoint_with_metrics(
            updates_df.select(
                "week",
                "sid",
                F.size("days").alias("n_days"),
                weekly_total.alias("total"),
            ),
            first_day=F.min(F.unix_date("week")),
            last_day=F.max(F.unix_date("week")),
        )
        if not is_new_batch(self._weeks, batch_id):
            return
        week_bounds = (
            F.date_from_unix_date(F.lit(metrics[key]))
            for key in ("first_day", "last_day")
        )
        existing_df = self._weeks.read_or_empty(WEEK_SCHEMA).where(
            F.col("week").between(*week_bounds)
        )
        superseded_df = filter_state_by_keys(existing_df, updates_df, *STATION_WEEK_KEY)
        totals_df = checkpoint(
            filter_state_by_keys(
                self._totals.read_or_empty(TOTAL_SCHEMA), updates_df, "sid"
            )
            .union(updates_df.drop("week"))
            .union(superseded_df.select("sid", -F.col("n_days"), -F.col("total")))
            .groupBy("sid")
            .agg(F.sum("n_days").alias("n_days"), F.sum("total").alias("total"))
            .where(F.col("n_days") > 0)
        )
        if is_new_batch(self._totals, batch_id):
            means_df = totals_df.select(
                "sid", "n_days", (F.col("total") / F.col("n_days")).alias("tave")
            )
            self._means.upsert(lookup_join(self._stations, means_df, ["sid"]), ["sid"])
            self._totals.upsert(totals_df, ["sid"], batch_id=batch_id)
        self._weeks.upsert(updates_df, STATION_WEEK_KEY, batch_id=batch_id)


def _mean_temperature_for_weekday(weekday: int) -> Column:
    """Return an aggregate expression for the midpoint of the weekday's latest high and low."""
    matches_day = F.col("weekday") == weekday
    is_high = F.col("is_high")
    return midpoint_fahrenheit(
        latest_value(matches_day & is_high), latest_value(matches_day & ~is_high)
    )
