"""Lossless winnowing prefilter that drops text that cannot be part of a duplicate substring.

Every `depth`-byte window has an anchor, or fingerprint: the minimum hash among its substrings
of half that length (Schleimer et al., 2003). Equal windows have equal anchors, so a window
whose anchor occurs nowhere else is unique. Adjacent windows usually share an anchor, which
makes counting anchors much cheaper than sorting suffixes. Hash collisions only cause false
positives, which retain extra text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import (
    HASH_BASE,
    Batches,
    SpanHasher,
    find_run_starts,
    iter_runs,
    mix64,
    slice_by_weight,
    rebatch_by_text_size,
)
from weatherwork.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    group_by_destination,
    choose_chunk_size,
    deserialize_records,
    serialize_records,
)
from weatherwork.llm.suffix_sort import sort_rows

# Bytes of text whose anchors are shuffled as one batch; also the amount counted per task.
BUCKET_BYTES = 2**23
# Longer passages are split into overlapping chunks to fit in the suffix sort's blocks.
PASSAGE_BYTES = 2**16
PASSAGE_SCHEMA = "origin long, position long, likeness long, text binary"


def find_candidate_passages(texts: DataFrame, n_bytes: int, depth: int) -> DataFrame:
    """Return passages that cover each potentially duplicated `depth`-byte window exactly once.

    `texts` is a materialized table with `n_bytes` of binary `text` in total. Each row's `origin`
    is its offset in the corpus.
    """
    n_buckets = (
        n_bytes // choose_chunk_size(texts.sparkSession, n_bytes, BUCKET_BYTES) + 1
    )

    def emit_anchors(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for batch in batches:
            for chunk in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), BUCKET_BYTES
            ):
                anchors = [
                    _find_anchors(part, depth, hasher)
                    for part in rebatch_by_text_size([batch[chunk]])
                ]
                yield from _partition_anchors(
                    list(map(np.concatenate, zip(*anchors))), n_buckets
                ).to_batches()

    shared_anchors = (
        group_by_destination(texts.mapInArrow(emit_anchors, MESSAGE_SCHEMA))
        .applyInArrow(
            _find_shared_anchors, "origin long, start int, count int, likeness int"
        )
        .groupBy("origin")
        .agg(F.collect_list(F.struct("start", "count", "likeness")).alias("anchors"))
    )
    candidates = texts.join(shared_anchors.hint("merge"), "origin")
    return candidates.mapInArrow(
        lambda batches: _extract_passages(batches, depth), PASSAGE_SCHEMA
    )


def split_by_anchor(passages: DataFrame, depth: int, n_partitions: int) -> DataFrame:
    """Split passages by anchor and add a `part` partition key shared by equal windows.

    Every `depth`-byte window in the input is preserved.
    """

    def split_passages(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for batch in rebatch_by_text_size(batches):
            indexed = pa.record_batch(
                {"origin": np.arange(len(batch)), "text": batch["text"]}
            )
            hashes, rows, starts, counts, _ = _find_anchors(indexed, depth, hasher)
            texts, hashes = batch["text"].to_pylist(), hashes.astype(np.int64)
            spans = zip(
                rows.tolist(), starts.tolist(), (starts + counts + depth - 1).tolist()
            )
            yield pa.record_batch(
                {
                    "origin": batch["origin"].take(rows),
                    "position": batch["position"].to_numpy()[rows] + starts,
                    "likeness": hashes,
                    "text": [texts[row][start:end] for row, start, end in spans],
                    "part": hashes % n_partitions,
                }
            )

    return passages.mapInArrow(split_passages, f"{PASSAGE_SCHEMA}, part long")


def _find_anchors(texts: pa.RecordBatch, depth: int, hasher: SpanHasher) -> Columns:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's anchor hash, origin, start, window count, and whether the anchor repeats.
    """
    data = np.frombuffer(b"".join(texts["text"].to_pylist()), np.uint8)
    bounds = np.cumsum([0, *pc.binary_length(texts["text"]).to_pylist()])
    hashes = hasher.windows(data, (depth + 1) // 2) * np.uint64(HASH_BASE)
    window_size = depth // 2 + 1
    min_hashes, width = hashes, 1
    while step := min(width, window_size - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    split_points = [
        find_run_starts(min_hashes),
        bounds[:-1],
        np.arange(0, len(min_hashes), PASSAGE_BYTES),
    ]
    starts = np.sort(np.concatenate(split_points))
    # In periodic text an anchor repeats before leaving the window, so one run can hold duplicates.
    has_repeat = np.zeros(len(starts), dtype=bool)
    has_repeat[
        starts.searchsorted(
            np.flatnonzero(hashes[window_size:] == min_hashes[:-1]), "right"
        )
        - 1
    ] = True
    row = bounds[:-1].searchsorted(starts, "right") - 1
    counts = (
        np.minimum(np.append(starts[1:], len(data)), bounds[row + 1] - depth + 1)
        - starts
    )
    starts, row, counts, has_repeat = (
        column[counts > 0] for column in (starts, row, counts, has_repeat)
    )
    origins = texts["origin"].to_numpy()[row]
    offsets = (starts - bounds[row]).astype(np.int32)
    return [
        mix64(min_hashes[starts]) >> 16,
        origins,
        offsets,
        counts.astype(np.int32),
        has_repeat,
    ]


def _partition_anchors(anchors: Columns, n_buckets: int) -> pa.Table:
    """Hash-partition the first occurrence of each anchor.

    Later occurrences are already known to be duplicates, so they can go to any bucket.
    """
    hashes, *span_columns, has_repeat = anchors
    first_indices, is_shared = _find_duplicate_hashes(hashes)
    buckets = np.arange(len(hashes)) * n_buckets // max(len(hashes), 1)
    buckets[first_indices] = hashes.take(first_indices) % n_buckets
    order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    records = [
        column.take(order) for column in (hashes, *span_columns, has_repeat | is_shared)
    ]
    return serialize_records(records, buckets[order], 0)


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash's first index and a mask of hashes that occur more than once."""
    order, is_group_start = sort_rows([hashes])
    duplicates = np.flatnonzero(~is_group_start)
    is_shared = np.zeros(len(hashes), dtype=bool)
    is_shared[order.take(duplicates)] = is_shared[order.take(duplicates - 1)] = True
    return order.compress(is_group_start), is_shared


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    (hashes, origins, starts, lengths, is_shared), _ = deserialize_records(parcels)
    shared_indices = np.flatnonzero(is_shared | _find_duplicate_hashes(hashes)[1])
    similarity_keys = hashes.astype(np.int32)
    columns = {
        "origin": origins,
        "start": starts,
        "count": lengths,
        "likeness": similarity_keys,
    }
    return pa.table({name: column[shared_indices] for name, column in columns.items()})


def _extract_passages(batches: Batches, depth: int) -> Batches:
    """Merge each text's overlapping runs of candidate windows into passages."""
    for batch in rebatch_by_text_size(batches):
        rows = pc.list_parent_indices(batch["anchors"]).to_numpy()
        start, count, hashes = (
            x.to_numpy() for x in batch["anchors"].flatten().flatten()
        )
        order = np.lexsort([start, rows])
        start, end, hashes = (
            start[order],
            (start + count + depth - 1)[order],
            hashes[order],
        )
        group_ids = np.cumsum(start > np.roll(end, 1))
        origins = batch["origin"].to_pylist()
        texts = batch["text"].to_pylist()
        passages = []
        for run in iter_runs(rows, group_ids, start // PASSAGE_BYTES):
            row = rows[run.start]
            span_start = int(start[run.start])
            span_end = end[run.stop - 1]
            passages.append(
                {
                    "origin": origins[row],
                    "position": origins[row] + span_start,
                    "likeness": int(hashes[run].min()),
                    "text": texts[row][span_start:span_end],
                }
            )
        yield pa.RecordBatch.from_pylist(passages)
