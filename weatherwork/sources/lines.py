"""Readers that load raw input as rows of (file_name, line_no, line).

Input is either text (a file, directory or glob, optionally compressed) or a
*line archive*: a Parquet table with a path ending in `.parquet` that stores the
lines of many files in these three columns. Labor archives contain multiple file
types, identified by a fourth column, `kind`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherwork.operators.joins import Lookup
from weatherwork.sources.tables import table_path

LINE_SCHEMA = "file_name string, line_no bigint, line string"
LINE_POSITION = ["file_name", "line_no"]

# Size of one row in the per-split line offset lookup.
OFFSET_BYTES = 32


def is_archive(path: str) -> bool:
    """Return whether the path points to a line archive rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, kind: str | None = None, with_path: bool = False
) -> DataFrame:
    """Read lines from text files or an archive. `kind` filters a mixed archive by file type.

    `with_path` adds a `file_path` column to distinguish files with the same name.
    """
    if not is_archive(path):
        lines = _read_text(spark, path)
    else:
        lines = spark.read.schema(f"{LINE_SCHEMA}, kind string").parquet(path)
        lines = (lines.where(F.col("kind") == kind) if kind else lines).drop("kind")
        lines = lines.withColumn(
            "file_path", F.concat_ws("/", F.lit(path), "file_name")
        )
    return lines if with_path else lines.drop("file_path")


def read_lines_without_headers(
    spark: SparkSession, path: str, kind: str | None = None
) -> DataFrame:
    """Read lines like `read_lines`, for files that have a header and don't need line numbers.

    For text files, Spark's CSV reader skips headers and blank lines, which avoids the
    line-counting pass. The delimiter never occurs in text, so lines are not split.
    """
    if is_archive(path):
        return read_lines(spark, path, kind)
    raw_df = spark.read.csv(
        path, "line string", sep="\uffff\ufffe", quote="", header=True
    )
    return raw_df.select(
        source_file_name(), F.lit(None).cast("long").alias("line_no"), "line"
    )


def read_archive(
    spark: SparkSession, data_dir: str, name: str, kind: str | None = None
) -> DataFrame:
    """Read the named line archive from a data directory."""
    return read_lines(spark, table_path(data_dir, name), kind)


def source_file_name() -> Column:
    """Return the `file_name` column for a file scan, decoding Spark's percent-encoding."""
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and number their lines without processing a whole file in one task.

    Row IDs are consecutive within a split, so a line number is the row ID plus a
    per-split offset. Spark prunes the counting pass from plans that don't use `line_no`.
    """
    _pin_file_splits(spark)
    raw_df = spark.read.text(path)
    lines = raw_df.select(
        F.xxhash64("_metadata.file_path").alias("file_key"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        source_file_name(),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    split_keys = ["file_key", "file_block_start"]
    running_count = F.sum("n").over(
        Window.partitionBy("file_key").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(split_keys)
        .agg(F.count("*").alias("n"), F.max("row_id").alias("last_id"))
        .select(*split_keys, (running_count - F.col("last_id")).alias("offset"))
    )
    # Upper bound: every split except the last of each file fills a whole partition.
    max_splits = len(raw_df.inputFiles()) + raw_df.rdd.getNumPartitions()
    return lines.join(
        Lookup(offsets, max_splits * OFFSET_BYTES).hinted, split_keys, "left"
    ).select(
        "file_name",
        (F.col("row_id") + F.col("offset")).alias("line_no"),
        "line",
        "file_path",
    )


def _pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits stable across scans; by default they vary with the live executor count."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
