"""Tests for training sample size limits. All test data is synthetic."""

from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df
from weatherwork.llm import language, learning, quality


def test_duplicate_long_texts_do_not_reduce_sample_size(spark):
    short_texts_df = create_df(
        spark,
        "label string, text string",
        [("a", generate_text(n, 12)) for n in range(1_500)],
    )
    duplicates_df = spark.range(1_500).selectExpr(
        "'a' AS label", "repeat('word ', 40000) AS text"
    )
    sample = learning.draw_sample(
        short_texts_df.union(duplicates_df), quality.word_ngrams, 2_000
    )
    assert len(sample.labels) == 1_501


def test_language_and_quality_classifiers_respect_max_bytes(spark, monkeypatch):
    sample_sizes = []

    def collect_sample_spy(*args):
        sample = learning.draw_sample(*args)
        sample_sizes.append(len(sample.labels))
        return sample

    for module in (language, quality):
        monkeypatch.setattr(module, "draw_sample", collect_sample_spy)
    docs = create_documents_df(
        spark, [(n, generate_text(n, 60)[:99], "xx") for n in range(200)]
    )
    labels_df = create_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(200)]
    )
    language.fit_language_model(docs, max_bytes=5_000)
    quality.fit_quality_model(docs, labels_df, max_bytes=5_000)
    assert len(sample_sizes) == 2 and all(30 <= size <= 70 for size in sample_sizes)
