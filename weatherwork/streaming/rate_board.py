"""Streaming job that maintains a table of the latest unemployment rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weatherwork.operators.extremes import get_last_row_per_key
from weatherwork.plans import labor
from weatherwork.streaming.job import StreamJob, filter_state_by_keys
from weatherwork.workspace import checkpoint

# A newer month takes precedence over a later revision of an older month.
RECENCY_COLUMNS = ["year", "month", "received_at", "rate"]

LATEST_RATE_SCHEMA = "id string, year int, month int, received_at timestamp_ntz, rate double, title string"


class LatestRatesJob(StreamJob):
    """Maintains one row per rate series with its latest monthly value and its title.

    Merging a batch into the table by keeping the latest row is idempotent and
    order-independent, so no other state is needed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, catalog_df: DataFrame):
        super().__init__(spark, base_dir)
        self._titles = labor.filter_rates(catalog_df).select("id", "title")
        self._board = self.table("board")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        monthly_df = labor.filter_monthly_with_year(
            labor.filter_rates(labor.trim_ids(stream_df))
        )
        rates_df = monthly_df.withColumn("rate", F.col("value")).select(
            "id", *RECENCY_COLUMNS
        )
        return rates_df.writeStream.foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self._board.read_or_empty(LATEST_RATE_SCHEMA).drop("received_at")

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest rate for only the series present in the batch."""
        updates_df = checkpoint(get_last_row_per_key(batch_df, ["id"], RECENCY_COLUMNS))
        existing_df = filter_state_by_keys(
            self._board.read_or_empty(LATEST_RATE_SCHEMA), updates_df, "id"
        )
        latest_df = get_last_row_per_key(
            existing_df.drop("title").unionByName(updates_df), ["id"], RECENCY_COLUMNS
        )
        titles_df = filter_state_by_keys(self._titles, updates_df, "id")
        self._board.upsert(
            latest_df.join(titles_df, "id", "left"), ["id"], batch_id=batch_id
        )
