"""Secret detection and redaction.

Three fixed patterns detect the obvious cases. Any other value in a credential context
counts as a secret if its estimated entropy is high enough, which excludes placeholders
and ordinary words ("the password is required").
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.frames import sanitize_text
from weatherwork.llm.guessing import (
    LONGEST_WORD,
    MATCH_PENALTY_BITS,
    SHORTEST_WORD,
    EntropyEstimator,
)
from weatherwork.llm.sharing import PortableBroadcast
from weatherwork.workspace import checkpoint

MIN_BITS = 20.0
# Any rarer word reaches `MIN_BITS` on its own, so a larger dictionary wouldn't change the results.
DICTIONARY_WORDS = math.ceil(2 ** (MIN_BITS - MATCH_PENALTY_BITS))
PLACEHOLDER = "[SECRET]"

# Maps kind to (regex, capture group of the secret, minimum secret length), in reporting order.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
GENERIC_SECRET_KIND = "credential"

_NAME_PATTERN = r"pass(?:word|wd|phrase|code|wort)|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.)]))"""
# Credential contexts: an assignment, a sentence, a command-line option, a SQL
# statement, an HTTP header and a URL. The matching capture group holds the value.
CONTEXT_PATTERNS = (
    rf"""(?i:{_NAME_PATTERN})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was):?) +{_VALUE_PATTERN}",
    rf"--(?i:{_NAME_PATTERN}) +{_VALUE_PATTERN}",
    rf"IDENTIFIED BY +{_VALUE_PATTERN}",
    rf"(?i:authorization: *(?:bearer|basic)) +{_VALUE_PATTERN}",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
# Values that only refer to a secret: variables, templates, calls, lookups and earlier redactions.
REFERENCE_PATTERN = re.compile(r"\$[A-Z_]+$|[$%#]?[{(<\[]|[A-Za-z_.]+[(\[]")

Span = tuple[str, int, int]


class SecretScanner:
    """Finds secrets as (kind, start, end) spans, using end-exclusive code point offsets."""

    def __init__(self, words: Iterable[str] = (), min_bits: float = MIN_BITS):
        self._guesser = EntropyEstimator(words)
        self._min_bits = min_bits

    def scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return each text's spans, sorted by start offset, then by kind in definition order.

        A span covers only the secret value, not the name it is assigned to. A generic credential
        is added unless another span already covers it. With `whole_matches` the same secrets
        are found, but a fixed pattern's span covers the full match, including the name.
        """
        spans: list[list[Span]] = [[] for _ in texts]
        secrets_by_row: dict[int, list[Span]] = {}
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for row_idx, match in _iter_matches(texts, pattern):
                if len(match[group]) >= min_length:
                    secrets_by_row.setdefault(row_idx, []).append(
                        (kind, *match.span(group))
                    )
                    spans[row_idx].append(
                        (kind, *match.span(0 if whole_matches else group))
                    )
        candidates_by_row: dict[int, dict[tuple[int, int], str]] = {}
        for pattern in CONTEXT_PATTERNS:
            for row_idx, match in _iter_matches(texts, pattern):
                candidates_by_row.setdefault(row_idx, {})[
                    match.span(match.lastindex)
                ] = match[match.lastindex]
        for row_idx, candidates in candidates_by_row.items():
            spans[row_idx] += list(
                self._costly_values(candidates, secrets_by_row.get(row_idx, []))
            )
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    def _costly_values(
        self, candidates: dict[tuple[int, int], str], known_spans: list[Span]
    ) -> Iterator[Span]:
        pending_spans = sorted((span[1:] for span in known_spans), reverse=True)
        covered_end = 0
        for (start, end), value in sorted(candidates.items()):
            while pending_spans and pending_spans[-1][0] <= start:
                covered_end = max(covered_end, pending_spans.pop()[1])
            if end <= covered_end or REFERENCE_PATTERN.match(value):
                continue
            if self._guesser.costs_at_least(value, self._min_bits):
                covered_end = end
                yield GENERIC_SECRET_KIND, start, end


def get_frequent_words(
    docs_df: DataFrame,
    top_n: int = DICTIONARY_WORDS,
    min_count: int = 3,
    text_col: str = "text",
) -> list[str]:
    """Return the `top_n` most frequent words, so ordinary words get low entropy in any language.

    Only standalone words are counted, so a leaked value can't lower its own entropy estimate.
    The default `top_n` covers every word that can affect results at `MIN_BITS`; a scanner with
    a different `min_bits` needs `2 ** (min_bits - MATCH_PENALTY_BITS)` words.
    """
    tokens_df = docs_df.select(F.explode(F.split(F.lower(text_col), " ")).alias("word"))
    candidates_df = tokens_df.where(
        F.length("word").between(SHORTEST_WORD, LONGEST_WORD)
    )
    counts_df = candidates_df.groupBy("word").count()
    words_df = counts_df.where(
        (F.col("count") >= min_count) & F.col("word").rlike(r"^\p{L}+\z")
    )
    # Find the frequency cutoff from a log-scale histogram, so not every task sends `top_n` words.
    words_df = checkpoint(words_df.withColumn("level", F.floor(4 * F.log2("count"))))
    histogram = sorted(words_df.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate((n_words for _, n_words in histogram), initial=0)
    top_levels = [
        level
        for (level, _), n_above in zip(histogram, cumulative_counts)
        if n_above < top_n
    ]
    top_words_df = words_df.where(F.col("level").isin(top_levels)).orderBy(
        F.desc("count"), "word"
    )
    return [row.word for row in top_words_df.limit(top_n).collect()]


def find_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's id and secret `spans` (empty for null text), without a shuffle.

    With `whole_matches`, an assignment's span begins at its name instead of its value.
    """
    broadcast_scanner = PortableBroadcast(docs_df.sparkSession, scanner)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_scanner.value.scan(texts, whole_matches), pa.list_(span_type)
        )

    return docs_df.select(id_col, scan(sanitize_text(text_col)).alias("spans"))


def redact_secrets(
    docs_df: DataFrame,
    scanner: SecretScanner,
    placeholder: str = PLACEHOLDER,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with `placeholder`, keeping all rows.

    If `length_col` exists, it is updated with the new length of each redacted text. Texts
    without secrets (including nulls) and all other columns are left unchanged.
    """
    broadcast_scanner = PortableBroadcast(docs_df.sparkSession, scanner)

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, broadcast_scanner.value.scan(texts))
        redacted = [
            _redact(text.as_py(), spans, placeholder) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    redacted_text = redact_or_null(sanitize_text(text_col))
    updates = {text_col: F.coalesce(redacted_text, text_col)}
    if length_col in docs_df.columns:
        updates[length_col] = F.coalesce(F.length(redacted_text), length_col)
    return docs_df.withColumns(updates)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for the leftmost non-overlapping matches.

    Texts are prefiltered with Arrow's faster regex engine.
    """
    regex = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row_idx in np.flatnonzero(has_match).tolist():
        for match in regex.finditer(texts[row_idx].as_py()):
            yield row_idx, match


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
