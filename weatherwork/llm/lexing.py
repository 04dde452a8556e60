"""Vectorized character classification, word tokenization and n-gram hashing for text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weatherwork.llm.arrays import SpanHasher, find_run_starts, mix64

SPACE, LETTER, IDEOGRAPH, DIGIT, SYMBOL = range(5)
# Code point ranges of scripts written without spaces, where each letter counts as a word:
# Thai and Lao, kana and Han, and Han extensions. Higher code points are treated like the last one.
UNSPACED_RANGES = ((0x0E00, 0x0F00), (0x2E80, 0xA000), (0x20000, 0x20001))


class CodePoints(NamedTuple):
    """Concatenated code points, with a space after each text. Text `i` starts at `edges[i]`."""

    folded: np.ndarray
    is_upper: np.ndarray
    kind: np.ndarray
    edges: np.ndarray


class Words(NamedTuple):
    """Runs of letters, digits or symbols. Offsets are relative to the start of each text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    folded_hash: np.ndarray
    starts_upper: np.ndarray
    ends_upper: np.ndarray

    def where(self, selector: np.ndarray) -> "Words":
        """Select words by boolean mask or index array."""
        return Words(*(column[selector] for column in self))


class Lexer:
    """A vectorized word tokenizer. Builds Unicode lookup tables, so create one per task."""

    def __init__(self):
        code_points = np.arange(UNSPACED_RANGES[-1][1], dtype=np.uint32)
        chars = code_points.view("U1")
        conditions = [
            np.char.isalpha(chars),
            np.char.isdecimal(chars),
            np.char.isspace(chars),
        ]
        self._kinds = np.select(conditions, [LETTER, DIGIT, SPACE], SYMBOL).astype(
            np.uint8
        )
        for start, end in UNSPACED_RANGES:
            char_types = self._kinds[start:end]
            char_types[char_types == LETTER] = IDEOGRAPH
        uppercase = np.flatnonzero(np.char.isupper(chars))
        lowered = code_points.copy()
        lowered[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
        ]
        self._case_bits = lowered ^ code_points
        self._hasher = SpanHasher()

    def characters(self, texts: pa.Array) -> CodePoints:
        """Classify and case-fold each character. `texts` must not contain nulls."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), dtype=np.uint32
        )
        lookup_indices = np.minimum(code_points, len(self._kinds) - 1, dtype=np.intp)
        case_bits = self._case_bits[lookup_indices]
        offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
        return CodePoints(
            code_points ^ case_bits,
            case_bits != 0,
            self._kinds[lookup_indices],
            offsets,
        )

    def words(self, texts: pa.Array) -> Words:
        """Split texts into words. A period or comma between digits is part of the number."""
        folded, is_upper, char_types, offsets = self.characters(texts)
        digit_indices = np.flatnonzero(char_types == DIGIT)
        between_digits = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
        char_types[
            between_digits[np.isin(folded[between_digits], [ord("."), ord(",")])]
        ] = DIGIT

        is_boundary = np.ones(len(char_types) + 1, dtype=bool)
        is_boundary[1:-1] = (char_types[1:] != char_types[:-1]) | (
            char_types[1:] == IDEOGRAPH
        )
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(char_types[boundaries[:-1]] != SPACE)
        start = boundaries[word_indices]
        end = boundaries[word_indices + 1]
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, offsets))
        )
        hashes = mix64(self._hasher.spans(folded, start, end))
        text_start = offsets[row_indices]
        case_flags = (is_upper[start], is_upper[end - 1])
        return Words(
            row_indices,
            start - text_start,
            end - text_start,
            char_types[start],
            hashes,
            *case_flags
        )


class FeatureCounts(NamedTuple):
    """A CSR sparse matrix: row `i` spans `edges[i]:edges[i + 1]` of `features` and `counts`."""

    edges: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per stored entry, by row."""
        nonempty_rows = np.flatnonzero(np.diff(self.edges))
        sums = np.zeros(len(self.edges) - 1)
        sums[nonempty_rows] = np.add.reduceat(
            values, self.edges[nonempty_rows], dtype=np.float64
        )
        return sums

    def unit_rows(self, values: np.ndarray) -> np.ndarray:
        """L2-normalize `values`, one per stored entry, by row. All-zero rows are unchanged."""
        norms = np.sqrt(self.row_sums(values * values))
        return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(self.edges))


def count_ngrams(
    row_indices: np.ndarray,
    n_rows: int,
    streams: list[tuple[np.ndarray, int]],
    hash_bits: int,
) -> FeatureCounts:
    """Count each row's n-grams, hashed to `hash_bits` bits.

    Each stream is a (symbols, maximum n-gram length) pair. `row_indices` maps symbols to rows.
    """
    key_dtype = np.uint32 if n_rows << hash_bits < 2**32 else np.uint64
    row_bits = row_indices.astype(key_dtype) << hash_bits
    keys = []
    for symbols, max_n in streams:
        symbols = symbols.astype(np.uint32)
        hashes = np.ones(len(symbols) + 1, dtype=np.uint32)
        for offset in range(max_n):
            hashes = (hashes[:-1] + symbols[offset:]) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            start_row_bits = row_bits[: len(hashes)]
            keys.append(
                (start_row_bits | (hashes >> (32 - hash_bits)))[
                    start_row_bits == row_bits[offset:]
                ]
            )
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = find_run_starts(keys)
    unique_keys = keys[run_starts]
    return FeatureCounts(
        np.searchsorted(
            unique_keys, np.arange(n_rows + 1, dtype=key_dtype) << hash_bits
        ),
        (unique_keys & (2**hash_bits - 1)).astype(np.int32),
        np.diff(run_starts, append=len(keys)).astype(np.int32),
    )
