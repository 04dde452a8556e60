"""Queries that run each corpus operator on a full table with production parameters.

The data directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding,
label), each stored as `NAME.parquet`.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.llm import (
    credentials,
    decontamination,
    embeddings,
    language,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    urls,
)
from weatherwork.llm.frames import to_utf8_bytes

N_SHARDS = 8
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        sharding.text_size("text").alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    metadata_cols = ["doc_id", "size", "text_crc32"]
    return sharding.shard_documents(docs, N_SHARDS, keep=metadata_cols).select(
        *metadata_cols,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token sequences with their length bucket, batch and slot."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    is_spam = urls.weak_spam_label(F.col("url"), F.col("html"))
    return urls.classify_urls(read_table(spark, data_dir, "pages"), is_spam, URL_RULES)


# DuckDB query that classifies pages using only the URL rules.
RULE_VERDICTS_SQL = f"""
    WITH rules(verdict, on_host, on_path) AS (VALUES {", ".join(map(str, map(tuple, URL_RULES)))}),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         '{ascii_uppercase}', '{ascii_lowercase}') AS host
        FROM pages)
    SELECT DISTINCT ON (page_id) page_id, host, path, on_host || on_path AS rule, verdict
    FROM parts LEFT JOIN rules ON suffix('.' || host, '.' || on_host) AND prefix(path, on_path)
    ORDER BY length(rule) DESC
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embeddings.embedding_components(vectors, label_col="label")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate substrings (100+ bytes) and hash the remaining text."""
    deduped_df = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate component."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the fixed-pattern spans."""
    docs = read_table(spark, data_dir, "documents")
    scanner = credentials.SecretScanner(credentials.get_frequent_words(docs))
    secrets_df = credentials.find_secrets(docs, scanner, whole_matches=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    fixed_patterns = credentials.SECRET_PATTERNS
    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_patterns
        ),
        F.sha2(credentials.format_spans(filter_spans(*fixed_patterns)), 256).alias(
            "base_sha256"
        ),
        credentials.format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    scored_df = quality.score_quality(docs, model)
    return scored_df.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


ALL_QUERIES = (
    document_shards,
    document_languages,
    training_batches,
    page_verdicts,
    embedding_duplicates,
    repeated_strings,
    simhash_duplicates,
    benchmark_leaks,
    document_secrets,
    document_quality,
)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `of`, is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
