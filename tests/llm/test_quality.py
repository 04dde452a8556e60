import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from weatherwork.llm import learning, quality, queries
from weatherwork.llm.lexing import FeatureCounts, Lexer


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text by inserting symbols or repeating words."""
    words = generate_text(seed, 40).split()
    return (
        " ### ".join(words)
        if seed % 2
        else " ".join(w for w in words[:8] for _ in range(9))
    )


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, quality int", rows))


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    train_rows = [
        (n, generate_low_quality_text(n) if n < 20 else generate_text(n, 40))
        for n in range(100)
    ]
    label_rows = [(n, int(n >= 20)) for n in range(100)] * 2 + [
        (0, 1),
        (1, None),
        (None, 1),
        (901, 7),
    ]
    model = quality.fit_quality_model(
        create_documents_df(spark, train_rows + make_edge_case_documents()),
        labels(spark, label_rows),
    )

    test_rows = [
        (n, generate_low_quality_text(n) if n < 210 else generate_text(n, 40))
        for n in range(200, 220)
    ]
    docs_df = create_documents_df(spark, test_rows + make_edge_case_documents())
    scored_rows = quality.score_quality(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert [by_id[n].predicted for n in range(200, 220)] == [0] * 10 + [1] * 10
    assert by_id[901].score == by_id[902].score and by_id[904].predicted == 1
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


@pytest.mark.parametrize(("marks", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    model = quality.fit_quality_model(docs_df, labels(spark, marks))
    scores = [row.score for row in quality.score_quality(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 2)
    assert quality.score_quality(create_documents_df(spark, []), model).count() == 0


def test_counts_cover_all_documents_and_training_sample_is_bounded(spark):
    texts = [generate_text(n, 5) for n in range(300)]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    labelled_df = docs_df.select((F.col("doc_id") % 2).alias("label"), "text")
    feature_counts, class_sizes = quality.count_by_class(labelled_df)
    expected = np.bincount(quality.word_ngrams(Lexer(), pa.array(texts[1::2])).features)
    assert (
        class_sizes.tolist() == [150, 150]
        and (np.trim_zeros(feature_counts[1], "b") == expected).all()
    )
    sample = learning.draw_sample(labelled_df, quality.word_ngrams, 40)
    resampled = learning.draw_sample(
        labelled_df.union(labelled_df).repartition(5), quality.word_ngrams, 40
    )
    assert (
        20 < len(sample.labels) <= 40
        and (sample.matrix.features == resampled.matrix.features).all()
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2))
    targets = np.where(points @ [2, -1] + rng.normal(size=60) > 0.5, 1, -1)
    matrix = FeatureCounts(np.arange(0, 121, 2), np.tile([0, 1], 60), np.ones(120))
    svm = learning.fit_svm(matrix, points.ravel(), targets, cost=1.0)

    def compute_loss(hyperplanes):
        margins = targets * (hyperplanes[:, :2] @ points.T + hyperplanes[:, 2:])
        return (hyperplanes**2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(axis=1)

    grid = np.stack(np.meshgrid(*[np.linspace(-3, 3, 41)] * 3), axis=-1).reshape(-1, 3)
    assert (
        compute_loss(np.array([[*svm.weights, svm.bias]]))[0]
        <= 1.01 * compute_loss(grid).min()
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.document_quality(spark, data_dir).where("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        predictions = [row.predicted for row in rows if row.quality == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
