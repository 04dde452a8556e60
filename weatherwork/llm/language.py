"""Two-stage language identification: predict the family, then the language within it.

Families are easy to separate, so each has a one-vs-rest classifier. Closely related
languages differ in few n-grams, so they are resolved by one-vs-one voting.
All classifiers are linear SVMs over hashed character n-grams of the full text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import Batches, expand_ranges, rebatch_by_text_size
from weatherwork.llm.frames import sanitize_text
from weatherwork.llm.learning import (
    SAMPLE_BYTES,
    LinearSVM,
    draw_sample,
    fit_svm,
    sigmoid,
)
from weatherwork.llm.lexing import IDEOGRAPH, LETTER, FeatureCounts, Lexer, count_ngrams
from weatherwork.llm.sharing import PortableBroadcast

UNDETERMINED = "und"
FEATURE_BITS = 17
LONGEST_NGRAM = 3
# Sigmoid slope for converting a margin to a confidence; a margin of 1 maps to 0.95.
CONFIDENCE_SLOPE = 3.0

# ISO 639-1 language codes, grouped by language family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayic": "id ms",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_OF = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}


@dataclass(frozen=True)
class LanguageFamily:
    """A language family with its one-vs-rest classifier and one-vs-one language classifiers."""

    languages: list[str]
    against_rest: LinearSVM
    duels: dict[tuple[int, int], LinearSVM]

    def vote(
        self, matrix: FeatureCounts, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language by one-vs-one voting, and its minimum pairwise margin."""
        shape = (len(self.languages), len(matrix.edges) - 1)
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for (i, j), classifier in self.duels.items():
            margin = classifier.margins(matrix, values, FEATURE_BITS)
            for lang_idx, signed_margin in ((i, margin), (j, -margin)):
                votes[lang_idx] += signed_margin > 0
                min_margins[lang_idx] = np.minimum(min_margins[lang_idx], signed_margin)
        winner = (votes + sigmoid(min_margins) / 2).argmax(axis=0)
        return (
            np.array(self.languages, dtype=object)[winner],
            min_margins[winner, np.arange(shape[1])],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, whose size is bounded by that of the training sample."""

    families: list[LanguageFamily]

    def predict(self, matrix: FeatureCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and score, the product of both stages' confidences."""
        n_rows = len(matrix.edges) - 1
        languages = np.full(n_rows, UNDETERMINED, dtype=object)
        scores = np.zeros(n_rows)
        if not self.families:
            return languages, scores
        values = _feature_values(matrix)
        margins = np.array(
            [
                family.against_rest.margins(matrix, values, FEATURE_BITS)
                for family in self.families
            ]
        )
        predicted_families = margins.argmax(axis=0)
        for family_idx in np.unique(predicted_families):
            rows = np.flatnonzero(predicted_families == family_idx)
            lengths = np.diff(matrix.edges)[rows]
            indices = expand_ranges(matrix.edges[rows], lengths)
            offsets = np.cumsum([0, *lengths])
            submatrix = FeatureCounts(
                offsets, matrix.features[indices], matrix.counts[indices]
            )
            languages[rows], lang_margins = self.families[family_idx].vote(
                submatrix, values[indices]
            )
            confidences = sigmoid(
                CONFIDENCE_SLOPE * np.array([margins[family_idx, rows], lang_margins])
            )
            scores[rows] = confidences.prod(axis=0)
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    family_by_language: Mapping[str, str] = FAMILY_OF,
    max_rows: int = 8_000,
    cost: float = 1.0,
    max_bytes: float = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a language classifier on at most `max_rows` distinct labelled texts containing a letter.

    Fewer texts are sampled when they are long, to keep the expected sample size within `max_bytes`
    (64 MiB by default; `math.inf` disables the limit). Duplicates count once towards both limits.
    A language missing from `family_by_language` is treated as its own family.
    """
    labelled_df = docs.select(
        F.col(label_col).alias("label"), sanitize_text(text_col).alias("text")
    )
    valid_df = labelled_df.where(
        F.col("label").isNotNull() & _has_letter(F.col("text"))
    )
    labels, matrix = draw_sample(valid_df, _character_ngrams, max_rows, max_bytes)
    values = _feature_values(matrix)

    def fit_binary_svm(is_positive: np.ndarray, is_negative: np.ndarray) -> LinearSVM:
        return fit_svm(
            matrix, values, is_positive.astype(int) - is_negative.astype(int), cost
        )

    languages_by_family: dict[object, list[str]] = {}
    for language in sorted(set(labels)):
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    families = []
    for languages in languages_by_family.values():
        in_family = np.isin(labels, languages)
        pairwise_svms = {
            (i, j): fit_binary_svm(labels == languages[i], labels == languages[j])
            for i, j in combinations(range(len(languages)), 2)
        }
        families.append(
            LanguageFamily(
                languages, fit_binary_svm(in_family, ~in_family), pairwise_svms
            )
        )
    return LanguageModel(families)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `lang_pred` and a `score` from 0 to 1 for each input row, without a shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the
    model had no training data. Tied votes are broken by the highest minimum pairwise
    margin, then alphabetically. Other input columns are ignored.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def predict(batches: Batches) -> Batches:
        lexer = Lexer()
        for batch in rebatch_by_text_size(batches):
            languages, scores = broadcast_model.value.predict(
                _character_ngrams(lexer, batch["text"])
            )
            has_no_letters = ~batch["has_letter"].to_numpy(zero_copy_only=False)
            languages[has_no_letters], scores[has_no_letters] = UNDETERMINED, 0.0
            yield pa.record_batch(
                {"id": batch["id"], "lang_pred": languages, "score": scores}
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    return (
        texts.withColumn("has_letter", _has_letter(F.col("text")))
        .mapInArrow(predict, "id long, lang_pred string, score double")
        .withColumnRenamed("id", id_col)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _character_ngrams(lexer: Lexer, texts: pa.Array) -> FeatureCounts:
    """Count lowercase character n-grams, collapsing the non-letters after a word to one space."""
    folded, _, char_types, offsets = lexer.characters(texts)
    is_letter = (char_types == LETTER) | (char_types == IDEOGRAPH)
    keep_mask = is_letter | np.roll(is_letter, 1)
    symbols = np.where(is_letter, folded, np.uint32(ord(" ")))[keep_mask]
    row_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))[
        keep_mask
    ]
    return count_ngrams(
        row_indices, len(texts), [(symbols, LONGEST_NGRAM)], FEATURE_BITS
    )


def _feature_values(matrix: FeatureCounts) -> np.ndarray:
    """Return the square roots of the counts, L2-normalized per row.

    The square root dampens repetition, and normalization makes long and short texts comparable.
    """
    return matrix.unit_rows(np.sqrt(matrix.counts))
