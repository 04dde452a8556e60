"""Streaming job that pairs daily high and low temperatures as they arrive."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.units import midpoint_fahrenheit
from weatherwork.operators.joins import lookup_join, skew_join
from weatherwork.plans.readings import (
    HIGH,
    LOW,
    STATION_DAY,
    has_complete_key,
    is_measure,
)
from weatherwork.sources.tables import SCHEMAS
from weatherwork.streaming.job import is_new_batch, filter_state_by_keys
from weatherwork.streaming.ordered import OrderedStreamJob, Progress
from weatherwork.workspace import checkpoint

MAX_WAIT = timedelta(hours=168)
# How far out of `received_at` order a station's readings may arrive and still be paired.
MAX_OUT_OF_ORDER_DELAY = timedelta(days=1)
# Width of the arrival-delay buckets used to join readings. Must be at least twice MAX_WAIT.
TIME_BUCKET_DAYS = 28

PAIR_SCHEMA = "sid string, date date, tmax double, tmin double, tave double"


class DailyPairsJob(OrderedStreamJob):
    """Appends a pair for each high and low of a station-day that arrive at most a week apart.

    Readings are buffered in a state table, which is pruned to roughly the last week per
    station whenever it doubles in size. A stream-stream join would instead send the entire
    backlog through the state store, and every row of a skewed station-day key to one task.
    """

    def relevant(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_measure(HIGH, LOW) & has_complete_key())

    def result(self) -> DataFrame:
        return self.table("pairs").read_or_empty(PAIR_SCHEMA)

    def advance(
        self,
        batch_df: DataFrame,
        progress: Progress,
        quarantine: Callable[[DataFrame], None],
    ) -> None:
        """Append the micro-batch's new pairs, then update the state table.

        The buffered readings must stay unchanged until the pairs are committed.
        """
        pairs_table = self.table("pairs")
        state_table = self.table("waiting")
        if not is_new_batch(state_table, **progress):
            return
        pending_df = state_table.read_or_empty(SCHEMAS["observations"])
        affected_df = filter_state_by_keys(pending_df, batch_df, "sid")
        with_latest_df = batch_df.join(
            checkpoint(_get_latest_arrival_times(affected_df)).hint("merge"),
            "sid",
            "left",
        )
        is_late = F.coalesce(
            F.col("received_at") < F.col("latest") - MAX_OUT_OF_ORDER_DELAY,
            F.lit(False),
        )
        quarantine(with_latest_df.where(is_late))
        on_time_df = with_latest_df.where(~is_late).drop("latest")
        if is_new_batch(pairs_table, **progress):
            pairs_table.append(find_new_pairs(affected_df, on_time_df), **progress)
        if state_table.version and not state_table.is_fragmented:
            state_table.append(on_time_df, **progress)
        else:
            state_table.replace(
                filter_pending_readings(pending_df.unionByName(on_time_df)), **progress
            )


def find_new_pairs(pending_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the high/low pairs that include at least one reading from `batch_df`.

    A station with a stuck clock can report the same date for years. To limit join fan-out,
    each low joins only the highs in the one or two time buckets within `MAX_WAIT` of its
    arrival, rather than every high for that date.
    """
    readings = pending_df.withColumn("is_new", F.lit(False)).unionByName(
        batch_df.withColumn("is_new", F.lit(True))
    )

    def build_join_side(measure: str, alias: str, day_offsets: list[int]) -> DataFrame:
        bucket = F.explode(
            F.array_distinct(F.array(*map(_time_bucket, day_offsets)))
        ).alias("span")
        reading = F.struct("value", "received_at", "is_new").alias(alias)
        return readings.where(is_measure(measure)).select(*STATION_DAY, bucket, reading)

    highs = build_join_side(HIGH, "high", [0])
    lows = build_join_side(LOW, "low", [-MAX_WAIT.days, MAX_WAIT.days])
    high, low = F.col("high"), F.col("low")
    within_max_wait = F.abs(high["received_at"] - low["received_at"]) <= MAX_WAIT
    return (
        skew_join(highs, lows, [*STATION_DAY, "span"])
        .where(within_max_wait & (high["is_new"] | low["is_new"]))
        .select(
            *STATION_DAY,
            high["value"].alias("tmax"),
            low["value"].alias("tmin"),
            midpoint_fahrenheit(high["value"], low["value"]).alias("tave"),
        )
    )


def filter_pending_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that could still pair with a future reading from the same station."""
    is_recent = F.col("received_at") >= F.col("latest") - (
        MAX_WAIT + MAX_OUT_OF_ORDER_DELAY
    )
    return (
        lookup_join(readings, _get_latest_arrival_times(readings), ["sid"])
        .where(is_recent)
        .drop("latest")
    )


def _get_latest_arrival_times(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sid").agg(F.max("received_at").alias("latest"))


def _time_bucket(shift_days: int) -> Column:
    """Return the bucket for a reading's arrival delay, offset by `shift_days`.

    For a reading with little or no delay, the whole join window falls in bucket 0.
    """
    return F.floor(
        (F.datediff("received_at", "date") + MAX_WAIT.days + shift_days)
        / TIME_BUCKET_DAYS
    )
