"""Five-stage pipeline that turns raw documents into training batches.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the `documents`, `labels` and `benchmark` tables. Each stage consumes
the previous stage's output, and all but the last preserve the `documents` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from weatherwork.llm import credentials, decontamination, packing, quality, simhash
from weatherwork.llm.queries import read_table, read_training_labels
from weatherwork.session import build_session
from weatherwork.workspace import checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for the redacted documents."""
    scanner = credentials.SecretScanner(credentials.get_frequent_words(docs))
    return credentials.redact_secrets(docs, scanner, length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch of similar-length sequences.

    Each row includes its `tokens` because its offsets refer to the redacted text, which is not
    stored in `documents`. `packing.build_padded_batches` needs only these rows to build batches.
    """
    return packing.pack_documents(docs, keep_tokens=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="must not exist yet")
    arguments = parser.parse_args()
    batches = run(build_session("corpus-pipeline"), arguments.data_folder)
    batches.write.parquet(arguments.output_folder)
