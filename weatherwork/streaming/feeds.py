"""Streaming file sources that monitor directories for new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from weatherwork.sources.folder import HadoopDirectory
from weatherwork.sources.lines import LINE_SCHEMA, is_archive, source_file_name
from weatherwork.sources.tables import SCHEMAS, conform_to_schema
from weatherwork.sources.versioned import is_versioned

# Approximate micro-batch size per core, so a backlog is processed over multiple batches.
BATCH_BYTES_PER_CORE = 256 * 2**20


def table_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a stored table in size-limited micro-batches, with no ordering guarantee."""
    return _read_parquet_stream(spark, _build_rate_limited_reader(spark), path, name)


def read_ordered_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a stored table so that successive micro-batches are in `received_at` order.

    Deliveries should arrive atomically and in that order. File names and timestamps don't
    indicate the order within a backlog, so each batch includes all available files. An
    `OrderedStreamJob` splits it into bounded steps and quarantines out-of-order rows.
    """
    return _read_parquet_stream(spark, spark.readStream, path, name)


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from text files or a line archive. `line_no` is null for text files."""
    if is_archive(path):
        return (
            _build_rate_limited_reader(spark)
            .schema(LINE_SCHEMA)
            .parquet(_to_stream_path(spark, path))
        )
    text_df = _build_rate_limited_reader(spark).text(_to_stream_path(spark, path))
    return text_df.select(
        source_file_name(),
        F.lit(None).cast("long").alias("line_no"),
        text_df.value.alias("line"),
    )


def _read_parquet_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, name: str
) -> DataFrame:
    """Stream a Parquet directory after validating the schema of any existing files."""
    if is_versioned(spark, path):
        raise ValueError(
            f"{path} also holds superseded versions; a feed must only gain files"
        )
    if not spark.read.schema("any_column int").parquet(path).isEmpty():
        conform_to_schema(spark.read.parquet(path), path, name)
    return reader.schema(SCHEMAS[name]).parquet(_to_stream_path(spark, path))


def _build_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since a stream can't read a file path directly."""
    return (
        f"{path[:-1]}[{path[-1]}]" if HadoopDirectory(spark, path).is_file() else path
    )
