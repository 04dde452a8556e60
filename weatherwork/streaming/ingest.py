"""Streaming ingestion of observation files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weatherwork.sources.weather_files import parse_observations
from weatherwork.streaming.job import StreamJob

SINK_SCHEMA = (
    "sid string, date date, measure string, value double, "
    "file_name string, line string, reason string, accepted string, year int"
)


class ObservationIngestJob(StreamJob):
    """Appends parsed readings to a table and quarantines lines with an incomplete key.

    Both are written to one file sink as separate partitions, so each line is parsed once and
    committed exactly once.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed = parse_observations(stream_df, require_key=True)
        is_accepted = F.col("reason").isNull()
        output_df = parsed.lines.select(
            *parsed.columns,
            "file_name",
            F.when(~is_accepted, F.col("line")).alias("line"),
            "reason",
            F.when(is_accepted, "yes").otherwise("no").alias("accepted"),
            F.when(is_accepted, F.year("date")).alias("year"),
        )
        sink = output_df.writeStream.format("parquet").option("path", self._sink_path)
        return sink.partitionBy("accepted", "year")

    def readings(self) -> DataFrame:
        """Return the ingested readings, partitioned by `year`."""
        return self._committed(accepted="yes").select(
            "sid", "date", "measure", "value", "year"
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._committed(accepted="no").select("file_name", "line", "reason")

    def result(self) -> DataFrame:
        """Return summary statistics for each date and measure."""
        grouped = self.readings().groupBy("date", "measure")
        return grouped.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sid").alias("n_stations"),
            F.count("value").alias("n_values"),
            F.sum("value").alias("total"),
        )

    @property
    def _sink_path(self) -> str:
        return f"{self.folder}/observations"

    def _committed(self, accepted: str) -> DataFrame:
        df = self.spark.read.schema(SINK_SCHEMA).parquet(self._sink_path)
        return df.where(F.col("accepted") == accepted)
