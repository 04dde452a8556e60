"""NBSVM quality classifier: a linear SVM on Naive Bayes features (Wang and Manning, 2012).

Each n-gram in a text is weighted by its log-count ratio between high- and low-quality
documents. The counts are aggregated over all labelled documents, while the SVM is
trained on a bounded sample.
"""

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import Batches, aggregate_counts, rebatch_by_text_size
from weatherwork.llm.frames import sanitize_text
from weatherwork.llm.learning import (
    SAMPLE_BYTES,
    LinearSVM,
    draw_sample,
    fit_svm,
    sigmoid,
)
from weatherwork.llm.lexing import FeatureCounts, Lexer, count_ngrams
from weatherwork.llm.sharing import PortableBroadcast
from weatherwork.operators.joins import Lookup
from weatherwork.workspace import checkpoint

FEATURE_BITS = 18
LONGEST_WORD_NGRAM = 2
LONGEST_SHAPE_NGRAM = 4
CALIBRATION_FOLDS = 3
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, an SVM on the scaled binary features, and Platt scaling parameters."""

    ratios: np.ndarray
    machine: LinearSVM
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, matrix: FeatureCounts) -> np.ndarray:
        """Return each row's signed margin from the decision boundary."""
        return self.machine.margins(
            matrix, _scale_features(matrix, self.ratios), FEATURE_BITS
        )

    def scores(self, matrix: FeatureCounts) -> np.ndarray:
        """Return each row's calibrated probability of being high quality."""
        return sigmoid(self.slope * self.margins(matrix) + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 6_000,
    cost: float = 4.0,
    max_bytes: float = SAMPLE_BYTES,
) -> QualityModel:
    """Train on the documents that `labels` marks 1 (high quality) or 0 (low quality).

    The SVM is trained on at most `max_rows` distinct texts, or fewer if needed to keep the
    expected sample size within `max_bytes` (64 MiB by default; `math.inf` disables the
    limit). Duplicate texts count once toward both limits. Other label values, null ids and
    ids with conflicting labels are ignored. If either class has no examples, every text is
    scored with the smoothed positive class prior, which is 0.5 if there are no labels.
    """
    label_lookup = Lookup.measure(
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labelled_df = label_lookup.join_to(texts, ["id"]).select("label", "text")
    if not label_lookup.fits_broadcast:
        labelled_df = checkpoint(labelled_df)

    counts, class_sizes = count_by_class(labelled_df)
    sampled_labels, matrix = draw_sample(labelled_df, word_ngrams, max_rows, max_bytes)
    classes = sampled_labels.astype(int)
    model = _fit(counts, matrix, 2 * classes - 1, cost)
    prior_log_odds = float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
    minority_count = np.bincount(classes, minlength=2).min()
    if minority_count == 0:
        return QualityModel(model.ratios, model.machine, 0.0, prior_log_odds)
    if minority_count >= CALIBRATION_FOLDS:
        margins = _compute_out_of_fold_margins(counts, matrix, classes, cost)
    else:
        margins = model.margins(matrix)
    return QualityModel(
        model.ratios, model.machine, *_fit_platt_scaling(margins, classes, class_sizes)
    )


def quality_score(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> Column:
    """Return the probability that each full text is high quality, treating null as empty."""
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexer = Lexer()
        for texts in text_batches:
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
            scores = [
                broadcast_model.value.scores(word_ngrams(lexer, batch["text"]))
                for batch in batches
            ]
            yield pa.array(np.concatenate([[], *scores]))

    return score(sanitize_text(text_col))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = KEEP_FROM,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `score` and `predicted` (1 if `score` >= `threshold`, else 0)."""
    scored_df = docs.select(id_col, quality_score(docs, model, text_col).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = KEEP_FROM,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
    return docs.where(quality_score(docs, model, text_col) >= threshold)


def word_ngrams(lexer: Lexer, texts: pa.Array) -> FeatureCounts:
    """Count word and word-shape n-grams. Shape features generalize to unseen vocabulary.

    A shape encodes the token type, its capitalization, and whether it repeats the previous word.
    """
    words = lexer.words(texts)
    is_repeat = np.zeros(len(words.row), dtype=bool)
    is_repeat[1:] = (np.diff(words.folded_hash) == 0) & (np.diff(words.row) == 0)
    shapes = (
        words.kind + 8 * words.starts_upper + 16 * words.ends_upper + 32 * is_repeat
    )
    streams = [(words.folded_hash, LONGEST_WORD_NGRAM), (shapes, LONGEST_SHAPE_NGRAM)]
    return count_ngrams(words.row, len(texts), streams, FEATURE_BITS)


def count_by_class(labelled_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency by class, and the document count per class."""

    def update_counts(batches: Batches, counts: np.ndarray) -> None:
        lexer = Lexer()
        for batch in rebatch_by_text_size(batches):
            classes = batch["label"].to_numpy()
            _accumulate_feature_counts(
                counts,
                word_ngrams(lexer, batch["text"]),
                classes,
                np.ones_like(classes),
            )
            counts[:, -1] += np.bincount(classes, minlength=2)

    totals = aggregate_counts(labelled_df, update_counts, (2, 2**FEATURE_BITS + 1))
    return totals[:, :-1], totals[:, -1]


def _accumulate_feature_counts(
    totals: np.ndarray, matrix: FeatureCounts, classes: np.ndarray, weights: np.ndarray
) -> None:
    """Add each row's weight to its class's total for every feature in the row, in place."""
    row_lengths = np.diff(matrix.edges)
    flat_indices = np.repeat(classes * totals.shape[1], row_lengths) + matrix.features
    np.add.at(
        totals.ravel(),
        flat_indices,
        np.repeat(weights.astype(totals.dtype), row_lengths),
    )


def _scale_features(matrix: FeatureCounts, ratios: np.ndarray) -> np.ndarray:
    return matrix.unit_rows(ratios.take(matrix.features))


def _fit(
    counts: np.ndarray, matrix: FeatureCounts, signs: np.ndarray, cost: float
) -> QualityModel:
    neg_probs, pos_probs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.log(pos_probs / neg_probs).astype(np.float32)
    return QualityModel(
        ratios, fit_svm(matrix, _scale_features(matrix, ratios), signs, cost)
    )


def _compute_out_of_fold_margins(
    counts: np.ndarray, matrix: FeatureCounts, classes: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each sampled row's margin using ratios and an SVM fitted with its fold held out."""
    folds = np.empty(len(classes), dtype=int)
    folds[np.argsort(classes, kind="stable")] = (
        np.arange(len(classes)) % CALIBRATION_FOLDS
    )
    margins = np.zeros(len(classes))
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = folds == fold
        train_counts = counts.copy()
        _accumulate_feature_counts(
            train_counts, matrix, classes, -is_held_out.astype(int)
        )
        model = _fit(
            train_counts, matrix, np.where(is_held_out, 0, 2 * classes - 1), cost
        )
        margins[is_held_out] = model.margins(matrix)[is_held_out]
    return margins


def _fit_platt_scaling(
    margins: np.ndarray, classes: np.ndarray, class_sizes: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and intercept, reweighting to the full class distribution."""
    sample_counts = np.bincount(classes)
    weights = (class_sizes / class_sizes.sum() / sample_counts)[classes]
    targets = np.array(
        [1 / (sample_counts[0] + 2), (sample_counts[1] + 1) / (sample_counts[1] + 2)]
    )[classes]
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # Use an upper bound on the Hessian of the loss so that updates can't overshoot.
    inv_hessian_bound = np.linalg.pinv(design.T @ (design * weights[:, None]) / 4)
    for _ in range(2_000):
        coefs -= inv_hessian_bound @ (
            design.T @ (weights * (sigmoid(design @ coefs) - targets))
        )
    return coefs.tolist()
