"""Jobs that seed tables from stored history and upsert deliveries, keeping one row per key.

Readings and figures are partitioned by time and by a hash bucket of their id, and a merge
reads and rewrites only the affected partitions. Merging the same delivery again changes no
values, and a failed merge leaves the table unchanged. Lines that can't be merged are
appended to `rejected` with their delivery path.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.jobs.output import REJECTED_TABLE, Output
from weatherwork.plans import labor, merges
from weatherwork.plans.readings import has_complete_key
from weatherwork.session import run_concurrently
from weatherwork.sources.labor_files import parse_release
from weatherwork.sources.layout import ParseResult
from weatherwork.sources.lines import read_lines
from weatherwork.sources.tables import read_as
from weatherwork.sources.versioned import VersionedTable
from weatherwork.sources.weather_files import parse_observations, parse_stations
from weatherwork.workspace import checkpoint_with_metrics

# Target partition size, used to choose the default bucket count when seeding a table.
ROWS_PER_PARTITION = 20_000_000
MAX_BUCKETS = 1_024


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme by time period and hash bucket of `id_column`.

    `span` names the time partition column, and `span_sql` is its integer SQL expression.
    """

    span: str
    span_sql: str
    id_column: str

    def seed(self, table: VersionedTable, df: DataFrame, buckets: int) -> None:
        """Overwrite the entire table with `df`."""
        table.replace(self._placed(df, buckets), self.span, "bucket", buckets=buckets)

    def buckets_for(self, history_df: DataFrame) -> int:
        """Return a bucket count sized for the largest time period, capped at `MAX_BUCKETS`."""
        max_rows = (
            history_df.groupBy(F.expr(self.span_sql))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return min((max_rows or 0) // ROWS_PER_PARTITION + 1, MAX_BUCKETS)

    def merge(
        self,
        table: VersionedTable,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Column:
        """Overwrite the affected partitions with `merge_fn(existing_df, updates_df)`.

        Returns a predicate that selects the rows in those partitions.
        """
        buckets = table.notes["buckets"]
        partition_id = F.col(self.span).cast("long") * buckets + F.col("bucket")
        bucketed_df, metrics = checkpoint_with_metrics(
            updates_df.withColumns(self._columns(buckets)),
            touched=F.collect_set(partition_id),
        )
        is_touched = partition_id.isin(metrics["touched"])
        merged_df = merge_fn(
            table.read().where(is_touched), bucketed_df.select(updates_df.columns)
        )
        merged_df = self._placed(merged_df, buckets)
        table.replace_partitions(merged_df, self.span, "bucket", buckets=buckets)
        return is_touched

    def _columns(self, buckets: int) -> dict[str, Column]:
        bucket = F.pmod(F.hash(self.id_column), F.lit(buckets))
        return {self.span: F.expr(self.span_sql), "bucket": bucket}

    def _placed(self, df: DataFrame, buckets: int) -> DataFrame:
        """Add partition columns and rebalance, so partitions get a few files, not one per task."""
        return df.withColumns(self._columns(buckets)).hint(
            "rebalance", self.span, "bucket"
        )


BY_MONTH = Partitioning("month", "year(date) * 100 + month(date)", "sid")
BY_YEAR = Partitioning("year", "year", "id")


def seed_observations(
    spark: SparkSession, stored: str, output: str, buckets: int = 0
) -> DataFrame:
    """Initialise the table of current readings from stored observations.

    `buckets` is the number of station buckets per month; 0 derives it from the data size.
    """
    observations_df = read_as(spark, stored, "observations")
    out = Output(spark, output)
    table = out.table("observations")
    current_df = merges.current_readings(observations_df)
    run_concurrently(
        spark,
        lambda: BY_MONTH.seed(
            table, current_df, buckets or BY_MONTH.buckets_for(observations_df)
        ),
        lambda: out.publish(without_key=observations_df.where(~has_complete_key())),
    )
    return table.read().select(current_df.columns)


def merge_observations(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Upsert observation files and return all current readings with their `change` type."""
    parsed = parse_observations(read_lines(spark, delivery), require_key=True)
    out = Output(spark, output)
    table = out.table("observations")
    updates_df = merges.deduplicate_delivered_readings(parsed.accepted)
    is_touched, _ = run_concurrently(
        spark,
        lambda: BY_MONTH.merge(table, updates_df, merges.merge_readings),
        lambda: _append_rejected_lines(out, parsed, delivery),
    )
    return table.read().select(*updates_df.columns, _change_type_if_touched(is_touched))


def seed_stations(spark: SparkSession, stored: str, output: str) -> DataFrame:
    """Initialise the station table from stored stations."""
    out = Output(spark, output)
    out.publish(stations=read_as(spark, stored, "stations"))
    return out.read("stations")


def merge_stations(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Upsert a station file and return all stations, flagging new, moved and edited ones."""
    parsed = parse_stations(read_lines(spark, delivery))
    out = Output(spark, output)
    merged_df = merges.upsert_stations(out.read("stations"), parsed.accepted)
    run_concurrently(
        spark,
        lambda: out.publish(stations=merged_df),
        lambda: _append_rejected_lines(out, parsed, delivery),
    )
    return out.read("stations")


def seed_figures(
    spark: SparkSession, stored: str, output: str, buckets: int = 0
) -> DataFrame:
    """Initialise the table of current labour figures from stored releases.

    `buckets` is the number of series buckets per year; 0 derives it from the data size.
    """
    figures_df = labor.trim_ids(read_as(spark, stored, "labor_data"))
    table = Output(spark, output).table("labor_data")
    current_df = merges.current_figures(figures_df)
    BY_YEAR.seed(table, current_df, buckets or BY_YEAR.buckets_for(figures_df))
    return table.read().select(current_df.columns)


def merge_figures(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Upsert a release of state files and return all figures with `old_value` and `change`."""
    parsed = parse_release(read_lines(spark, delivery, kind="state"))
    out = Output(spark, output)
    table = out.table("labor_data")
    updates_df = merges.deduplicate_released_figures(parsed.accepted)
    is_touched, _ = run_concurrently(
        spark,
        lambda: BY_YEAR.merge(table, updates_df, merges.merge_figures),
        lambda: _append_rejected_lines(out, parsed, delivery),
    )
    old_value = (
        F.when(is_touched, F.col("old_value"))
        .otherwise(F.col("value"))
        .alias("old_value")
    )
    return table.read().select(
        *updates_df.columns, old_value, _change_type_if_touched(is_touched)
    )


def _change_type_if_touched(is_touched: Column) -> Column:
    """Return this merge's change type, masking the stale values in untouched partitions."""
    return (
        F.when(is_touched, F.col("change")).otherwise(merges.UNCHANGED).alias("change")
    )


def _append_rejected_lines(out: Output, parsed: ParseResult, delivery: str) -> None:
    """Append rejected lines not already recorded by an earlier merge of the same delivery."""
    table = out.table(REJECTED_TABLE)
    rejected_df = parsed.rejected.withColumn("delivery", F.lit(delivery))
    if table.version:
        rejected_df = rejected_df.exceptAll(
            table.read().where(F.col("delivery") == delivery)
        )
    table.append(rejected_df)
