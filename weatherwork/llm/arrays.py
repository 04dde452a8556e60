"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Process text in slices of about this size to bound memory use and improve CPU cache locality.
SLICE_BYTES = 2**18
ROW_BYTES = 64
# An odd multiplier (the 64-bit golden ratio constant) and its inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    offsets = [*find_run_starts(*columns).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    return iter_runs((np.cumsum(weights) - weights) // limit)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_text_size(batches: Batches) -> Batches:
    """Split batches at row boundaries into chunks of about `SLICE_BYTES` of `text`."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for row_slice in slice_by_weight(row_sizes, SLICE_BYTES):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Regroup batches sorted by the integer column `key` so that no key spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[Batches, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Fill a fixed-shape count array per partition with `count_fn` and sum them element-wise."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, dtype=np.int64)
        count_fn(batches, counts)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.take(nonzero_indices)}
        )

    cell_sums = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(shape, dtype=np.int64)
    totals.put(cell_sums[0].to_numpy(), cell_sums[1].to_numpy())
    return totals


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose i-th element is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values so that all bits look random."""
    mixed = values * np.uint64(HASH_BASE)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(HASH_BASE)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class SpanHasher:
    """Computes position-independent polynomial hashes of array spans."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, dtype=np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each `values[start:end]`. Spans must be non-empty."""
        sums = self._prefix_sums(values)
        return (sums[ends] - sums[starts]) * self._inverses[starts]

    def windows(self, values: np.ndarray, window_size: int) -> np.ndarray:
        """Return the rolling hash of each sliding window of `window_size` values."""
        sums = self._prefix_sums(values)
        n_windows = max(len(values) - window_size + 1, 0)
        return (sums[window_size:] - sums[:n_windows]) * self._inverses[:n_windows]

    def _prefix_sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self._powers):
            capacity = len(values) * 5 // 4
            self._powers = np.full(capacity, HASH_BASE, dtype=np.uint64).cumprod()
            self._inverses = np.full(
                capacity, HASH_BASE_INVERSE, dtype=np.uint64
            ).cumprod()
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.multiply(values, self._powers[: len(values)], out=sums[1:])
        return np.cumsum(sums, out=sums)
