"""Streaming alerts for record high temperatures."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.operators.extremes import get_last_row_per_key
from weatherwork.plans.readings import HIGH, filter_valid_readings
from weatherwork.streaming.job import is_new_batch, filter_state_by_keys
from weatherwork.streaming.ordered import OrderedStreamJob, Progress
from weatherwork.workspace import checkpoint

CURRENT_RECORD_SCHEMA = (
    "sid string, n_records int, standing double, set_at timestamp_ntz"
)
ALERT_SCHEMA = (
    "sid string, record_no int, date date, value double, previous_value double"
)

# A station's highs are range-partitioned by value, so no single task needs all of them.
STATION_RANGE_KEY = ["sid", "range"]


class RecordHighsJob(OrderedStreamJob):
    """Appends an alert whenever a station reports a high above its previous maximum.

    Among highs with the same `received_at`, only the highest counts, with its earliest date.
    The state is each station's current record high. A late-arriving high whose `received_at`
    is at or before that record's could invalidate alerts already emitted, so it is quarantined.
    """

    def relevant(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_readings(stream_df, HIGH)

    def result(self) -> DataFrame:
        return self.table("alerts").read_or_empty(ALERT_SCHEMA)

    def advance(
        self,
        step_df: DataFrame,
        progress: Progress,
        quarantine: Callable[[DataFrame], None],
    ) -> None:
        """Commit alerts before updating the record highs, so a replay sees unchanged state."""
        alerts_table = self.table("alerts")
        state_table = self.table("standing_records")
        if not is_new_batch(state_table, **progress):
            return
        state_df = filter_state_by_keys(
            state_table.read_or_empty(CURRENT_RECORD_SCHEMA), step_df, "sid"
        )
        state_df = checkpoint(state_df)
        highs_df = step_df.join(state_df.hint("merge"), "sid", "left")
        is_late = F.col("received_at") <= F.col("set_at")
        quarantine(highs_df.where(is_late))
        is_candidate = F.coalesce(
            ~is_late & (F.col("value") > F.col("standing")), F.lit(True)
        )
        alerts_df = checkpoint(find_new_record_highs(highs_df.where(is_candidate)))
        if is_new_batch(alerts_table, **progress):
            alerts_table.append(alerts_df.drop("received_at"), **progress)
        updates_df = alerts_df.select("sid", "record_no", "value", "received_at").toDF(
            *state_df.columns
        )
        state_table.upsert(
            get_last_row_per_key(updates_df, ["sid"], ["n_records"]),
            ["sid"],
            **progress,
        )


def find_new_record_highs(candidates_df: DataFrame) -> DataFrame:
    """Return alerts for new records among highs that exceed their station's `standing` value.

    Numbering continues from the station's current record.
    """
    first_seen_df = checkpoint(
        candidates_df.groupBy("sid", "value", "n_records", "standing")
        .agg(F.min(F.struct("received_at", "date")).alias("first"))
        .select("sid", "value", "n_records", "standing", "first.*")
    )
    num_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = first_seen_df.repartitionByRange(num_partitions, "sid", "value")
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )

    # A high sets a record if it was received before every higher value.
    with_higher_df = _with_preceding_aggregates(
        partitioned_df, F.desc, rival=(F.min, "received_at")
    )
    first_higher_at = F.least("rival_in_range", "rival_before_range")
    record_highs_df = with_higher_df.where(
        first_higher_at.isNull() | (F.col("received_at") < first_higher_at)
    )
    record_highs_df = checkpoint(
        record_highs_df.select(*partitioned_df.columns, F.lit(1).alias("one"))
    )
    cumulative_df = _with_preceding_aggregates(
        record_highs_df, F.asc, n=(F.sum, "one"), best=(F.max, "value")
    )
    prior_counts = (
        F.zeroifnull(name) for name in ("n_records", "n_before_range", "n_in_range")
    )
    return cumulative_df.select(
        "sid",
        (sum(prior_counts) + 1).cast("int").alias("record_no"),
        "date",
        "value",
        F.coalesce("best_in_range", "best_before_range", "standing").alias(
            "previous_value"
        ),
        "received_at",
    )


def _with_preceding_aggregates(
    highs_df: DataFrame,
    sort_order: Callable[[str], Column],
    **aggregations: tuple[Callable, str],
) -> DataFrame:
    """Add running aggregates over each station's preceding highs, ordered by value.

    Each aggregation adds two columns: `NAME_in_range` covers preceding rows in the same
    range partition, and `NAME_before_range` covers all preceding range partitions.
    """
    frame = (Window.unboundedPreceding, -1)
    value_window = (
        Window.partitionBy(STATION_RANGE_KEY)
        .orderBy(sort_order("value"))
        .rowsBetween(*frame)
    )
    range_window = (
        Window.partitionBy("sid").orderBy(sort_order("range")).rowsBetween(*frame)
    )
    range_aggs = []
    before_range_cols = []
    in_range_cols = []
    for name, (agg_func, column) in aggregations.items():
        range_aggs.append(agg_func(column).alias(name))
        before_range_cols.append(
            agg_func(name).over(range_window).alias(f"{name}_before_range")
        )
        in_range_cols.append(
            agg_func(column).over(value_window).alias(f"{name}_in_range")
        )
    ranges_df = (
        highs_df.groupBy(STATION_RANGE_KEY)
        .agg(*range_aggs)
        .select(*STATION_RANGE_KEY, *before_range_cols)
    )
    return highs_df.select("*", *in_range_cols).join(ranges_df, STATION_RANGE_KEY)
