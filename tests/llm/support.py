"""Test helpers for synthetic text and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "ka lo mi tu ren sa vo di nel pa or ith"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id row key doc node root label score range rank start end size group order shard
    slot bucket window spans origin position host path verdict n bad kept tile length""".split()


def generate_text(seed: int, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate sentences of synthetic words; texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id`, `text`, optional `lang` and conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, lang string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition and add a dummy column for each operator-internal name not already present."""
    extra_cols = {
        name: F.lit("other")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_cols)


def make_edge_case_documents(long_doc_words: int = 40_000) -> list[tuple]:
    """Return null, empty, blank and very long documents, duplicate rows, and null and duplicate ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, generate_text(904, long_doc_words)),
        (905, "x" * 50_000),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (907, generate_text(907, 60)),
        (907, generate_text(908, 60)),
        (None, generate_text(909, 60)),
        (None, None),
        (910, "İstanbul ǅ 漢字 😀 \x00 ß"),
    ]


def compute_expected_components(
    node_ids: Iterable[int], edges: np.ndarray
) -> list[int]:
    """Return the minimum id in each node's connected component, given edges in both directions."""
    component_ids = np.array(node_ids)
    previous_ids = None
    while not np.array_equal(component_ids, previous_ids):
        previous_ids = component_ids.copy()
        np.minimum.at(component_ids, edges[:, 0], previous_ids[edges[:, 1]])
    return component_ids.tolist()
