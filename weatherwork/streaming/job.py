"""Base class and helpers for streaming jobs: storage, checkpointing and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weatherwork.operators.joins import Lookup
from weatherwork.session import default_settings
from weatherwork.sources.versioned import VersionedTable

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in `base_dir`.

    The directory must be accessible to all executors. A job restarted on the same
    directory resumes without losing or double-counting rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's query plan and sink for `stream_df`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, stream_df: DataFrame, every: str = "") -> StreamingQuery:
        """Start the query with `every` as the trigger interval, e.g. "1 minute".

        Without an interval, the job processes the data added since its last run and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).trigger(**trigger)
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def run(self, stream_df: DataFrame, every: str = "") -> DataFrame:
        """Start the job, await termination, and return its `result`."""
        self.start(stream_df, every).awaitTermination()
        return self.result()

    def table(self, name: str) -> VersionedTable:
        """Return the named table in the job's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}")


def is_new_batch(table: VersionedTable, batch_id: int, step: int = 0) -> bool:
    """Return True if this batch and step have not yet been committed to the table.

    The table's commit metadata must record `batch_id` and, if used, `step`.
    Spark replays a batch if the job stopped before the checkpoint recorded it.
    """
    metadata = table.notes
    return (batch_id, step) > (metadata.get("batch_id", -1), metadata.get("step", 0))


def filter_state_by_keys(
    state_df: DataFrame, batch_df: DataFrame, *keys: str
) -> DataFrame:
    """Return state rows whose keys are in the batch. Small batches avoid shuffling the state."""
    return state_df.join(
        Lookup.measure(batch_df.select(*keys).distinct()).hinted, list(keys), "semi"
    )
