"""Detect benchmark contamination in a corpus, even when numbers, names and units differ.

Documents and benchmark items are normalised to templates in which those tokens become typed
slots. Sliding windows (n-grams) of the templates are joined on their hash, and windows with the
same alignment offset are merged into a match. A match is valid only if its slot values map
one-to-one: the document must repeat a name or unit exactly where the item does. Numbers are
exempt because equal values are often coincidental. Verbatim windows are also joined, to catch
copies with different capitalisation.

Items with the same tokens and slot repetition pattern share a canonical form. They match the
same passages, so a passage is checked once per form that it shares a window with.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import (
    Batches,
    SpanHasher,
    to_list_array,
    find_run_starts,
    mix64,
    rebatch_by_text_size,
)
from weatherwork.llm.frames import (
    shuffle_join_lookup,
    document_key,
    filter_documents,
    sanitize_text,
)
from weatherwork.llm.lexing import DIGIT, SYMBOL, Lexer, Words
from weatherwork.operators.joins import Lookup
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

LITERAL, NUMBER, PRONOUN, NAME, UNIT = range(5)
# Words with a fixed type. Common sentence starters are literals so they aren't mistaken for names.
WORD_TYPES = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty
        seventy eighty ninety hundred thousand million billion dozen""",
    PRONOUN: "he him his she her hers",
    LITERAL: """a after an and are as at before but by did do does each every find for from
        how i if in is it its of on so that the then there these they this to we what when
        where which who why with you""",
}
# Units are treated as slots only when they follow a number. PLURALS lists the irregular plurals.
UNITS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch ft foot yard mile mg g kg gram kilogram oz ounce lb pound ton tonne ml l
    liter litre cup pint quart gallon sec second min minute h hr hour day week month year mph
    kph cent dollar euro yen rupee percent degree acre hectare watt volt joule calorie"""
PLURALS = {"inch": "inches", "foot": "feet"}

# The Bloom filter uses one 64-bit word per benchmark window, capped at 64 MiB. Past the cap, its
# false positive rate rises.
MAX_FILTER_WORDS = 2**23
# To mitigate skew, a window shared by many forms is salted into tiles of about this many forms.
TILE_FORMS = 256


@dataclass(frozen=True)
class WindowSettings:
    """Window sizes, in words.

    An item shorter than `length` becomes a single window if it has at least `shortest` words.
    """

    length: int = 13
    shortest: int = 6


class TextView(NamedTuple):
    """A verbatim or template view of a batch of texts, with per-token symbols and slot values."""

    words: Words
    symbols: np.ndarray
    types: np.ndarray
    is_template: bool


class Canonicaliser:
    """Converts texts to hashed windows. Holds lookup tables, so create one instance per task."""

    def __init__(self):
        self._lexer, self._hasher = Lexer(), SpanHasher()
        vocab = [
            (word, word, kind)
            for kind, words in WORD_TYPES.items()
            for word in words.split()
        ]
        for unit in UNITS.split():
            vocab += [(unit, unit, UNIT), (PLURALS.get(unit, f"{unit}s"), unit, UNIT)]
        spellings, stems, types = zip(*vocab)
        hashes, stems = (
            self._lexer.words(pa.array(x)).folded_hash for x in (spellings, stems)
        )
        order = hashes.argsort()
        self._known = hashes[order]
        self._stems = stems[order]
        self._types = np.array(types)[order]
        self._may_be_known = np.zeros(2**16, dtype=bool)
        self._may_be_known[hashes.astype(np.uint16)] = True

    def views(self, texts: pa.Array) -> Iterator[TextView]:
        """Yield the verbatim and template views, both case-folded and without punctuation."""
        words = self._lexer.words(texts)
        words = words.where(np.flatnonzero(words.kind != SYMBOL))
        yield TextView(
            words, words.folded_hash, np.zeros(len(words.row), dtype=np.uint8), False
        )

        # Merge multi-word names and numbers into a single slot.
        types, fillers = self._classify(words)
        is_start = np.ones(len(types) + 1, dtype=bool)
        is_start[1:-1] = (types[1:] == LITERAL) | (types[1:] != types[:-1])
        is_start[1:-1] |= (words.start[1:] != words.end[:-1] + 1) | (
            np.diff(words.row) != 0
        )
        bounds = np.flatnonzero(is_start)
        types = types[bounds[:-1]]
        fillers = np.add.reduceat(fillers, bounds[:-1])
        words = words.where(bounds[:-1])._replace(
            end=words.end[bounds[1:] - 1], folded_hash=fillers
        )
        placeholders = mix64(np.arange(UNIT + 1, dtype=np.uint64)).take(types)
        yield TextView(
            words, np.where(types == LITERAL, fillers, placeholders), types, True
        )

    def window_hashes(self, view: TextView, length: int) -> np.ndarray:
        """Return the signed 64-bit hash of the window starting at each word."""
        hashes = self._hasher.windows(view.symbols, length)
        return mix64(hashes + np.uint64(view.is_template)).view(np.int64)

    def _classify(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's type and hash, with units normalised to the singular."""
        is_capitalised = words.starts_upper & ~words.ends_upper
        fillers = words.folded_hash.copy()
        types = is_capitalised * np.uint8(NAME) + (words.kind == DIGIT) * np.uint8(
            NUMBER
        )
        idx = np.flatnonzero(self._may_be_known.take(fillers.astype(np.uint16)))
        entry = np.searchsorted(self._known, fillers[idx]) % len(self._known)
        is_known = self._known[entry] == fillers[idx]
        is_unit = self._types[entry] == UNIT
        types[idx[is_known & ~is_unit]] = self._types[entry[is_known & ~is_unit]]
        follows_number = (
            (idx > 0)
            & (types[idx - 1] == NUMBER)
            & (words.row[idx - 1] == words.row[idx])
        )
        is_unit &= is_known & follows_number
        types[idx[is_unit]], fillers[idx[is_unit]] = UNIT, self._stems[entry[is_unit]]
        return types, fillers


def find_template_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    windows: WindowSettings = WindowSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every document passage that matches an item in `benchmark` (`item_id`, `text`).

    The output has one row per passage and matching item: the document key `doc`, `item_id`, the
    `start` and `end` offsets in code points, and `is_template` (false for verbatim matches).
    Null texts and items too short to distinguish from ordinary prose never match. Document
    windows are pre-filtered with a Bloom filter of the benchmark windows before the shuffle.
    """
    item_windows, lengths = _build_benchmark_windows(benchmark, windows)
    item_forms = Lookup.measure(item_windows.select("owner.*").distinct())
    passages = _find_form_matches(docs, item_windows, lengths, id_col, text_col)
    matches = passages.join(item_forms.hinted, "form")
    return matches.select("doc", "item_id", "start", "end", "is_template")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    windows: WindowSettings = WindowSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, a `contaminated` flag and match statistics for each input row.

    The statistics are the verbatim and template passage counts and the sorted `item_ids`.
    A passage is counted once even if it matches several items. Rows with a null or duplicate
    id are evaluated on their own text. Other columns are ignored.
    """

    def count_passages(condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct("start", "end")))).cast(
            "long"
        )

    match_stats = (
        find_template_matches(docs, benchmark, windows, id_col, text_col)
        .groupBy("doc")
        .agg(
            count_passages(~F.col("is_template")).alias("verbatim"),
            count_passages(F.col("is_template")).alias("templates"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    doc_keys = docs.select(document_key(id_col, text_col).alias("doc"))
    return shuffle_join_lookup(doc_keys, checkpoint(match_stats), "doc").select(
        F.col("doc.id").alias(id_col),
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("verbatim", F.lit(0)).alias("n_verbatim"),
        F.coalesce("templates", F.lit(0)).alias("n_templates"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    windows: WindowSettings = WindowSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match any benchmark item, leaving all columns unchanged."""
    item_windows, lengths = _build_benchmark_windows(benchmark, windows)
    matched_keys = (
        _find_form_matches(docs, item_windows, lengths, id_col, text_col)
        .select("doc")
        .distinct()
    )
    return filter_documents(
        docs, document_key(id_col, text_col), Lookup.measure(matched_keys), "anti"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, windows: WindowSettings
) -> tuple[DataFrame, list[int]]:
    """Return all item windows, tagged with `item_id` and `form`, and their distinct lengths."""

    def select_item_windows(
        view: TextView, length: int, hashes: np.ndarray
    ) -> np.ndarray:
        lengths = np.minimum(np.bincount(view.words.row), windows.length)
        return np.flatnonzero(lengths[view.words.row[: len(hashes)]] == length)

    items = benchmark.select(
        F.col("item_id").alias("owner"), sanitize_text("text").alias("text")
    )
    lengths = range(min(windows.shortest, windows.length), windows.length + 1)
    item_windows, metrics = checkpoint_with_metrics(
        _extract_windows(items, select_item_windows, lengths, as_forms=True),
        lengths=F.collect_set(F.size("fillers")),
    )
    return item_windows, list(metrics["lengths"])


def _find_form_matches(
    docs: DataFrame,
    item_windows: DataFrame,
    lengths: list[int],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the passages that match a form, as `doc`, `form`, `start`, `end` and `is_template`."""

    def select_candidates(
        view: TextView, length: int, hashes: np.ndarray
    ) -> np.ndarray:
        return _probe_bloom_filter(bloom.value, hashes)

    item = F.struct("owner.form", "place", "fillers").alias("item")
    entries = item_windows.select("window", item).distinct()
    index, metrics = checkpoint_with_metrics(entries, count=F.count("*"))
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, metrics["count"])
    )

    texts = docs.select(document_key(id_col, text_col), sanitize_text(text_col)).toDF(
        "owner", "text"
    )
    joined = _salted_window_join(
        _extract_windows(texts, select_candidates, lengths), index
    )
    filler_pairs = F.arrays_zip(
        F.col("fillers").alias("here"), F.col("item.fillers").alias("there")
    )
    passages = joined.groupBy(
        F.col("owner").alias("doc"),
        F.col("item.form").alias("form"),
        "is_template",
        F.col("place") - F.col("item.place"),
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.array_distinct(F.flatten(F.collect_set(filler_pairs))).alias("pairs"),
    )
    n_doc_fillers, n_item_fillers = (
        F.size(F.array_distinct(f"pairs.{side}")) for side in ("here", "there")
    )
    is_one_to_one = F.least(n_doc_fillers, n_item_fillers) == F.size("pairs")
    return passages.where(is_one_to_one).select(
        "doc", "form", "start", "end", "is_template"
    )


def _salted_window_join(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Join on `window`, salting skewed keys in `index` and replicating candidates per salt."""
    tile_counts = index.groupBy("window").agg(
        F.ceil(F.count("*") / TILE_FORMS).alias("n_tiles")
    )
    skewed_keys = Lookup.measure(tile_counts.where(F.col("n_tiles") > 1)).hinted
    candidates, index = (
        df.join(skewed_keys, "window", "left") for df in (candidates, index)
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    replicated = candidates.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    salted_index = index.withColumn(
        "tile", F.pmod(F.xxhash64("item.form", "item.place"), n_tiles)
    )
    return replicated.join(salted_index.hint("merge"), ["window", "tile"]).drop(
        "n_tiles"
    )


def _extract_windows(
    texts: DataFrame,
    select_starts: Callable[[TextView, int, np.ndarray], np.ndarray],
    lengths: Sequence[int],
    as_forms: bool = False,
) -> DataFrame:
    """Extract hashed windows from each (`owner`, `text`) row.

    `select_starts(view, length, hashes)` returns the start indices of the windows to extract.
    `place` is the window's word offset in its text, and `fillers` holds a hash for each name or
    unit and 0 for other words. Windows that are mostly slots are skipped. With `as_forms`,
    fillers are numbered within their text, and `owner` becomes a struct of `item_id` and `form`.
    """

    def extract_partition(batches: Batches) -> Batches:
        canonicaliser = Canonicaliser()
        for batch in rebatch_by_text_size(batches):
            for view in canonicaliser.views(batch["text"]):
                owners = batch["owner"]
                if as_forms:
                    view = _number_fillers(view)
                    fields = [owners, _hash_canonical_forms(view, len(batch))]
                    owners = pa.StructArray.from_arrays(fields, ["item_id", "form"])
                for length in lengths:
                    hashes = canonicaliser.window_hashes(view, length)
                    word_idx = select_starts(view, length, hashes)[:, None] + np.arange(
                        length
                    )
                    in_same_text = (
                        view.words.row[word_idx[:, 0]]
                        == view.words.row[word_idx[:, -1]]
                    )
                    has_enough_literals = (
                        2 * (view.types[word_idx] == LITERAL).sum(axis=1) >= length - 1
                    )
                    if len(word_idx := word_idx[in_same_text & has_enough_literals]):
                        yield _build_window_batch(owners, view, word_idx, hashes)

    owner_type = texts.schema["owner"].dataType.simpleString()
    if as_forms:
        owner_type = f"struct<item_id {owner_type}, form binary>"
    window_schema = "window long, fillers array<long>, place long, start long, end long"
    return texts.mapInArrow(
        extract_partition, f"owner {owner_type}, {window_schema}, is_template boolean"
    )


def _number_fillers(view: TextView) -> TextView:
    """Encode each name and unit as the 1-based position of its first occurrence in its text.

    All other words are encoded as 0.
    """
    words = view.words
    slots = np.flatnonzero(view.types >= NAME)
    slots = slots[np.lexsort((words.folded_hash[slots], words.row[slots]))]
    run_starts = find_run_starts(words.row[slots], words.folded_hash[slots])
    first_occurrences = np.repeat(
        slots[run_starts], np.diff(run_starts, append=len(slots))
    )
    filler_ids = np.zeros(len(words.row), dtype=np.uint64)
    filler_ids[slots] = first_occurrences - words.row.searchsorted(words.row[slots]) + 1
    return view._replace(words=words._replace(folded_hash=filler_ids))


def _hash_canonical_forms(view: TextView, n_texts: int) -> pa.Array:
    """Return one digest per text, computed over its symbols and numbered fillers."""
    content = np.column_stack([view.symbols, view.words.folded_hash])
    prefix = [view.is_template]
    offsets = view.words.row.searchsorted(np.arange(n_texts + 1))
    forms = (
        bytes(prefix) + content[start:end].tobytes() for start, end in pairwise(offsets)
    )
    return pa.array(
        [hashlib.blake2b(form, digest_size=16).digest() for form in forms], pa.binary()
    )


def _build_window_batch(
    owners: pa.Array, view: TextView, word_idx: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    words, (n_windows, length) = view.words, word_idx.shape
    fillers = np.where(
        view.types[word_idx] >= NAME, words.folded_hash[word_idx], 0
    ).view(np.int64)
    first, last = word_idx[:, 0], word_idx[:, -1]
    return pa.record_batch(
        {
            "owner": owners.take(words.row[first]),
            "window": hashes[first],
            "fillers": to_list_array(
                np.arange(n_windows + 1) * length, fillers.ravel()
            ),
            "place": first - words.row.searchsorted(words.row[first]),
            "start": words.start[first],
            "end": words.end[last],
            "is_template": np.full(n_windows, view.is_template),
        }
    )


def _build_bloom_filter(index: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter over the window hashes.

    The upper bits of a hash select a 64-bit word, and the low 18 bits select three bits in it.
    """
    n_words = min(2 ** math.ceil(math.log2(n_windows + 1)), MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))" for n in (0, 6, 12)
    )
    word_idx = F.shiftright("window", 18).bitwiseAND(n_words - 1)
    word_masks = index.groupBy(word_idx).agg(F.bit_or(F.expr(mask_sql))).toArrow()
    bloom = np.zeros(n_words, dtype=np.int64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    words = bloom.take((hashes >> 18) & (len(bloom) - 1))
    hits = np.flatnonzero((words >> (hashes & 63)) & 1)
    for shift in (6, 12):
        hits = hits[(words[hits] >> ((hashes[hits] >> shift) & 63)) & 1 == 1]
    return hits
