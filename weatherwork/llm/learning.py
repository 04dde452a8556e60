"""Shared classifier utilities: size-limited training samples and linear SVM training."""

import warnings
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import Batches, to_list_array, rebatch_by_text_size
from weatherwork.llm.lexing import FeatureCounts, Lexer

MAX_CLASSES = 1_000
# Default limit on a sample's expected text size, since its features are collected to the driver.
SAMPLE_BYTES = 64 * 2**20
MAX_SWEEPS = 1_000
CONVERGENCE_TOLERANCE = 0.05

Featurizer = Callable[[Lexer, pa.Array], FeatureCounts]


class TrainingSample(NamedTuple):
    """Labelled examples in a pseudo-random order determined only by their content."""

    labels: np.ndarray
    matrix: FeatureCounts


class LinearSVM(NamedTuple):
    """A linear decision function, stored as its non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, matrix: FeatureCounts, values: np.ndarray, hash_bits: int
    ) -> np.ndarray:
        """Evaluate the decision function on each row of `matrix`, using `values` as its entries."""
        dense_weights = np.zeros(2**hash_bits, dtype=self.weights.dtype)
        dense_weights[self.features] = self.weights
        return matrix.row_sums(dense_weights.take(matrix.features) * values) + self.bias


def draw_sample(
    labelled_df: DataFrame,
    featurize: Featurizer,
    max_rows: int,
    max_bytes: float = SAMPLE_BYTES,
) -> TrainingSample:
    """Collect features for a stratified sample of at most `max_rows` distinct (`label`, `text`) rows.

    Each class gets an equal share of `max_rows` and `max_bytes`. If its distinct texts are
    long, fewer are sampled so that their expected size fits; texts are never truncated.
    Sampling is based on a hash of the text, so it is independent of ids, partitioning and
    duplicate counts.
    """

    def featurize_rows(batches: Batches) -> Batches:
        lexer = Lexer()
        for batch in rebatch_by_text_size(batches):
            offsets, features, counts = featurize(lexer, batch["text"])
            output = batch.select(["label", "draw"])
            output = output.append_column("features", to_list_array(offsets, features))
            yield output.append_column("counts", to_list_array(offsets, counts))

    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    hashed_df = labelled_df.select(
        F.col("label").cast("string"), "text", uniform_hash.alias("draw")
    )
    distinct_df = hashed_df.select(
        "label", "draw", F.octet_length("text").alias("bytes")
    ).distinct()
    stats_df = distinct_df.groupBy("label").agg(F.count("*"), F.avg("bytes"))
    class_stats = stats_df.limit(MAX_CLASSES + 1).collect()
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    fractions = [
        min(max_rows, max_bytes / (mean_bytes + 1)) / len(class_stats) / n_texts
        for _, n_texts, mean_bytes in class_stats
    ]
    fraction_by_label = F.map_from_arrays(
        F.lit([row.label for row in class_stats]).cast("array<string>"),
        F.lit(fractions).cast("array<double>"),
    )
    table = (
        hashed_df.withColumn("draw", F.col("draw") / fraction_by_label[F.col("label")])
        .where(F.col("draw") < 1)
        .distinct()
        .mapInArrow(
            featurize_rows,
            "label string, draw double, features array<int>, counts array<int>",
        )
        .orderBy("draw", "label")
        .limit(max_rows)
        .toArrow()
    )
    features, counts = (table[name].combine_chunks() for name in ("features", "counts"))
    offsets = np.cumsum([0, *features.value_lengths().to_pylist()])
    matrix = FeatureCounts(
        offsets, features.flatten().to_numpy(), counts.flatten().to_numpy()
    )
    return TrainingSample(np.array(table["label"].to_pylist(), dtype=object), matrix)


def fit_svm(
    matrix: FeatureCounts, values: np.ndarray, labels: np.ndarray, cost: float
) -> LinearSVM:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008).

    Minimizes ||w||^2 / 2 + cost * sum(hinge loss). `labels` is +1 or -1 for training rows
    and 0 for rows to ignore. The bias is the weight of a constant feature. Uses shrinking:
    rows whose dual variable stays at a bound are skipped until the active set converges.
    """
    weights = np.zeros(matrix.features.max(initial=0) + 1)
    bias = 0.0
    offsets = matrix.edges.tolist()
    y = labels.tolist()
    hessian_diag = (matrix.row_sums(values * values) + 1).tolist()
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    training_rows = active_rows = np.flatnonzero(labels).tolist()
    for _ in range(MAX_SWEEPS):
        max_violation, updated_rows = 0.0, []
        for i in rng.permutation(active_rows).tolist():
            indices = matrix.features[offsets[i] : offsets[i + 1]]
            row = values[offsets[i] : offsets[i + 1]]
            row_weights = weights.take(indices)
            gradient = y[i] * (float(row_weights @ row) + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * y[i]
                weights.put(indices, row_weights + step * row)
                bias, duals[i], max_violation = (
                    bias + step,
                    new_dual,
                    max(max_violation, abs(gradient)),
                )
                updated_rows.append(i)
        if max_violation <= CONVERGENCE_TOLERANCE and active_rows is training_rows:
            break
        active_rows = (
            training_rows if max_violation <= CONVERGENCE_TOLERANCE else updated_rows
        )
    else:
        warnings.warn(
            f"a machine had not settled after {MAX_SWEEPS} sweeps", stacklevel=2
        )
    nonzero = np.flatnonzero(weights)
    return LinearSVM(
        nonzero.astype(np.int32), weights[nonzero].astype(np.float32), bias
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2
