"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.components import with_component_min
from weatherwork.llm.frames import (
    shuffle_join_lookup,
    document_key,
    filter_documents,
    to_utf8_bytes,
)
from weatherwork.llm.hamming import BITS, find_hamming_edges
from weatherwork.operators.joins import Lookup
from weatherwork.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 2**15


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the strict bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return simhash(to_utf8_bytes(text_col))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's minimum id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`; zero gets
    no special treatment. Rows with a null id are included, and their `component_id` is null
    only if every id in the component is null. Other columns are ignored.
    """
    components = _with_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return components.select(
        F.col("doc.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each component, dropping its exact duplicates too."""
    doc_key = document_key(id_col, text_col)
    components = _with_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    doc_counts = components.groupBy(
        "doc", (F.col("doc") == F.col("keeper")).alias("stays")
    ).count()
    duplicates = checkpoint(doc_counts.where(~F.col("stays") | (F.col("count") > 1)))
    unique_df = filter_documents(
        docs, doc_key, Lookup.measure(duplicates.select("doc")), "anti"
    )
    duplicated_representatives = Lookup.measure(duplicates.where("stays").select("doc"))
    if duplicated_representatives.is_empty:
        return unique_df
    representative_df = filter_documents(
        docs, doc_key, duplicated_representatives, "semi"
    )
    representative_df = representative_df.select(
        doc_key.alias("key"), F.struct("*").alias("row")
    )
    return unique_df.union(representative_df.dropDuplicates(["key"]).select("row.*"))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key (`doc`), fingerprint (`node`) and component representative (`keeper`).

    Exact duplicates share a fingerprint, so they collapse to a single node in the search.
    """
    fingerprints = checkpoint(
        docs.select(
            document_key(id_col, text_col).alias("doc"),
            fingerprint(text_col, shingle_words).alias("node"),
        )
    )
    nulls_last_key = F.struct(F.col("doc.id").isNull(), "doc")
    nodes = checkpoint(
        fingerprints.groupBy("node").agg(F.min(nulls_last_key).alias("first"))
    )
    representatives = with_component_min(
        nodes, find_hamming_edges(nodes, max_distance), "first"
    )
    representatives = checkpoint(
        representatives.select("node", F.col("smallest.doc").alias("keeper"))
    )
    return shuffle_join_lookup(fingerprints, representatives, "node")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n_shingles, SHINGLES_AT_ONCE):
        shifted_words = (
            words[start + k : start + k + SHINGLES_AT_ONCE] for k in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )
