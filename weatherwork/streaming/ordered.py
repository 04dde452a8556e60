"""Streaming jobs whose result depends on the order in which readings were received."""

import logging
from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weatherwork.streaming.job import StreamJob, is_new_batch
from weatherwork.workspace import checkpoint_with_metrics, checkpoint_to_parquet

ROWS_PER_STEP = 500_000_000
OUT_OF_ORDER = "out_of_order"
HOUR_RECEIVED = "unix_date(date(received_at)) * 24L + hour(received_at)"

# The batch ID and step index within that batch, recorded in each table's commit metadata.
Progress = dict[str, int]

log = logging.getLogger(__name__)


class OrderedStreamJob(StreamJob):
    """Processes `read_ordered_stream` batches in hour-aligned steps of about `step_rows` rows.

    Each step is committed separately, so a backlog need not succeed in a single attempt.
    A reading that arrives after newer ones from its station, too late to be processed, is
    quarantined in the `out_of_order` table with a warning. Lateness is evaluated per station,
    so one station's timestamps never affect another.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, step_rows: int = ROWS_PER_STEP
    ):
        super().__init__(spark, base_dir)
        self._step_rows = step_rows
        self._out_of_order = self.table(OUT_OF_ORDER)

    @abstractmethod
    def relevant(self, stream_df: DataFrame) -> DataFrame:
        """Filter the stream to the readings that the job uses."""

    @abstractmethod
    def advance(
        self,
        step_df: DataFrame,
        progress: Progress,
        quarantine: Callable[[DataFrame], None],
    ) -> None:
        """Process one step, first passing any readings it can't process to `quarantine`.

        Steps are replayed after a restart and must skip tables they have already committed to.
        """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.relevant(stream_df).writeStream.foreachBatch(self._work_off)

    def _work_off(self, batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn("hour", F.expr(HOUR_RECEIVED))
        metadata = self._out_of_order.notes
        boundaries = (
            metadata["cuts"] if metadata.get("batch_id") == batch_id else self._cuts(df)
        )
        if boundaries:
            # Write the backlog sorted by hour so it is scanned once overall, not once per step.
            partitioned_df = df.repartitionByRange("hour", F.hash(*df.columns))
            df = checkpoint_to_parquet(
                partitioned_df.sortWithinPartitions("hour"), "backlog"
            )
        hour = F.col("hour")
        for step in range(len(boundaries) + 1):
            step_df = df.where(hour >= boundaries[step - 1]) if step else df
            if step < len(boundaries):
                step_df = step_df.where(hour.isNull() | (hour < boundaries[step]))
            self._take_step(
                step_df.drop("hour"), {"batch_id": batch_id, "step": step}, boundaries
            )

    def _cuts(self, df: DataFrame) -> list[int]:
        """Return the start hour of each step after the first. Collects only one row per hour."""
        boundaries, rows_in_step = [], 0
        for hour, count in sorted(df.groupBy("hour").count().dropna().collect()):
            if rows_in_step and rows_in_step + count > self._step_rows:
                boundaries.append(hour)
                rows_in_step = 0
            rows_in_step += count
        return boundaries

    def _take_step(
        self, step_df: DataFrame, progress: Progress, boundaries: list[int]
    ) -> None:
        has_timestamp = F.col("received_at").isNotNull()
        metadata = {**progress, "cuts": boundaries}

        def quarantine(late_df: DataFrame) -> None:
            if is_new_batch(self._out_of_order, **progress):
                rejected_df = step_df.where(~has_timestamp).union(
                    late_df.select(step_df.columns)
                )
                rejected_df, metrics = checkpoint_with_metrics(
                    rejected_df, count=F.count("*")
                )
                self._out_of_order.append(rejected_df, **metadata)
                if count := metrics["count"]:
                    quarantine_path = f"{self.folder}/{OUT_OF_ORDER}"
                    log.warning(
                        "%d readings were set aside in %s", count, quarantine_path
                    )

        self.advance(step_df.where(has_timestamp), progress, quarantine)
