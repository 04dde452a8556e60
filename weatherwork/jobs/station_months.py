"""Jobs that incrementally maintain a monthly summary per station and measure.

Ingested files are tracked in a manifest to avoid double counting their readings. Each
entry records the summary version that ingested its file. Entries from a run that failed
before committing that version are therefore ignored, and later dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.jobs.output import Output
from weatherwork.operators.joins import Lookup
from weatherwork.plans import merges
from weatherwork.sources.lines import read_lines
from weatherwork.sources.tables import read_as
from weatherwork.sources.weather_files import parse_observations
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

SUMMARY_TABLE = "station_months"
MANIFEST_TABLE = "added_files"
SKIPPED_TABLE = "skipped_files"

# Deduplication key for files. It excludes the directory, since deliveries get moved and resent.
FILE_IDENTITY_COLS = ["file_name", "n_lines", "fingerprint"]
MANIFEST_SCHEMA = "file_path string, file_name string, n_lines bigint, fingerprint decimal(38, 0), version int"


def seed_station_months(spark: SparkSession, stored: str, output: str) -> DataFrame:
    """Initialise the monthly summary, partitioned by year, from stored observations."""
    summary = Output(spark, output).table(SUMMARY_TABLE)
    totals_df = merges.month_totals(
        read_as(spark, stored, "observations"), are_new=False
    )
    summary.replace(totals_df, "year", seeded_in=summary.version + 1)
    return merges.month_means(summary.read())


def refresh_station_months(
    spark: SparkSession, delivery: str, output: str
) -> DataFrame:
    """Merge new observation files into the summary, rewriting only the affected year partitions.

    Files with the same name and lines as an ingested file are skipped and listed in
    `skipped_files`. Raises ValueError if a file has changed since it was ingested.
    """
    out = Output(spark, output)
    summary = out.table(SUMMARY_TABLE)
    manifest = out.table(MANIFEST_TABLE)
    totals_df = summary.read()
    seed_version = summary.notes["seeded_in"]
    ingested_df = manifest.read_or_empty(MANIFEST_SCHEMA)
    ingested_df = ingested_df.where(
        F.col("version").between(seed_version + 1, summary.version)
    )

    lines_df = read_lines(spark, delivery, with_path=True)
    incoming_df = checkpoint(_fingerprint_files(lines_df))
    _validate_files_unchanged(incoming_df, ingested_df)
    new_file_groups = incoming_df.join(ingested_df, FILE_IDENTITY_COLS, "anti").groupBy(
        FILE_IDENTITY_COLS
    )
    new_files = Lookup.measure(
        new_file_groups.agg(F.min("file_path").alias("file_path"))
    )
    out.table(SKIPPED_TABLE).replace(
        incoming_df.join(new_files.rows, "file_path", "anti")
    )
    print(
        f"{out.read(SKIPPED_TABLE).count()} files seen before are listed in {out.path}/{SKIPPED_TABLE}"
    )
    if new_files.is_empty:
        return merges.month_means(totals_df)

    readings_df = parse_observations(
        new_files.join_to(lines_df, ["file_path", "file_name"])
    ).records
    new_totals_df, metrics = checkpoint_with_metrics(
        merges.month_totals(readings_df, are_new=True), years=F.collect_set("year")
    )
    updated_df = merges.merge_month_totals(
        totals_df.where(F.col("year").isin(metrics["years"])), new_totals_df
    )
    new_entries_df = new_files.rows.withColumn("version", F.lit(summary.version + 1))
    manifest.replace(ingested_df.unionByName(new_entries_df))
    summary.replace_partitions(updated_df, "year", seeded_in=seed_version)
    return merges.month_means(summary.read())


def _fingerprint_files(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_path", "file_name").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.xxhash64("line").cast("decimal(28, 0)")).alias("fingerprint"),
    )


def _validate_files_unchanged(incoming_df: DataFrame, ingested_df: DataFrame) -> None:
    known_paths_df = incoming_df.join(ingested_df, "file_path", "semi")
    if changed_file := known_paths_df.join(
        ingested_df, FILE_IDENTITY_COLS, "anti"
    ).first():
        raise ValueError(
            f"{changed_file.file_path} has changed since it was added; "
            "deliver its new lines as a file of their own"
        )
