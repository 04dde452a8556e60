"""Distributed, depth-limited DC3 suffix sort (Kärkkäinen and Sanders, 2003).

The difference-cover algorithm sorts all suffixes by their first `depth` symbols:

1. Sort the symbol triples at the sample positions (those not divisible by three) and
   assign each triple its rank as its lexicographic name.
2. Recurse on the string of names with a third of the depth to rank the sample suffixes.
3. Merge in the non-sample suffixes. Any two positions both land in the sample at a common
   offset of at most two, so comparing them takes only a few symbols and one rank.

At the last level, each name covers two triples, so a single sort on a few names ends the
recursion. Adjacent suffixes with equal prefixes then identify duplicate substrings.

The text is partitioned into blocks of whole passages. Every sort is a sample sort: each block
deduplicates its records, so that frequent strings cannot cause skew, and range-partitions them
into buckets using sampled splitters. Each bucket sorts its records and returns their ranks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import Batches, expand_ranges, find_run_starts
from weatherwork.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    ScratchStorage,
    group_by_destination,
    pack,
    build_message_table,
    choose_chunk_size,
    unpack,
    deserialize_records,
    serialize_records,
)

# Approximate maximum suffixes per block or bucket, raised only to stay within MAX_BUCKETS.
BLOCK_SIZE = 2**20
MAX_BUCKETS = 2**16
SAMPLES_PER_BUCKET = 32
# Building a block is cheaper than launching a task, so each task builds up to this many.
BLOCKS_PER_TASK = 8
# Up to this depth, a PairSort record is smaller than a MergeSort record.
PAIRED_DEPTH = 10
# Each stored block includes sampled records (`drawn`) used to pick the next sort's splitters.
BLOCK_SCHEMA = f"{MESSAGE_SCHEMA}, drawn binary"
# Sender address for state that a block passes to itself through a shuffle.
SELF_ADDRESS = -1


class Block(NamedTuple):
    """Concatenated passages and the lexicographic names computed for them during recursion.

    `positions` holds each passage's corpus offset, and `origins` the offset of its source text.
    Block addresses start after the range reserved for buckets.
    """

    address: int
    origins: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray
    text: np.ndarray
    names: tuple[np.ndarray, ...] = ()

    @classmethod
    def unpack(cls, address: int, content: bytes) -> "Block":
        """Deserialize a block from its packed content."""
        arrays = unpack(content)
        return cls(address, *arrays[:4], tuple(arrays[4:]))

    def as_parcel(self) -> pa.Table:
        """Serialize the block as a message addressed to itself."""
        return build_message_table(
            [self.address], SELF_ADDRESS, [pack([*self[1:5], *self.names])]
        )

    def symbols(self, level: int) -> np.ndarray:
        """Return the symbols at a recursion level. Level 1 encodes byte triples as integers."""
        if level != 1:
            return self.names[level - 2] if level else self.text
        text = np.pad(self.text, (0, 2)).astype(np.uint32)
        return _gather_sample(text[:-2] << 16 | text[1:-1] << 8 | text[2:])

    def has_room(self, level: int, depth: int) -> np.ndarray:
        """Return a mask of positions at `level` where `depth` symbols fit within the passage."""
        tail_lengths = np.minimum(self.lengths, depth * 3**level - 1)
        run_lengths = np.column_stack(
            [self.lengths - tail_lengths, tail_lengths]
        ).ravel()
        mask = np.repeat(np.tile([True, False], len(self.lengths)), run_lengths)
        for _ in range(level):
            mask = _gather_sample(mask)
        return mask


@dataclass(frozen=True)
class DirectSort:
    """Sorts the suffixes at a recursion level by comparing their first `depth` symbols."""

    level: int
    depth: int

    @property
    def steps(self) -> list[int]:
        """Offsets of the prefix symbols included in each record."""
        return list(range(self.depth))

    def suffixes(self, block: Block) -> np.ndarray:
        """Return the start positions of the suffixes to sort."""
        return np.flatnonzero(block.has_room(self.level, self.depth))

    def stand_ins(
        self, block: Block, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | slice]:
        """Return the representative suffixes to sort and each input suffix's index into them."""
        return starts, slice(None)

    def records(self, block: Block, starts: np.ndarray) -> Columns:
        """Return the sort key columns for the suffixes at `starts`."""
        symbols = block.symbols(self.level)
        return [symbols[offset:].take(starts) for offset in self.steps]

    def ranks(self, records: Columns) -> np.ndarray:
        """Return zero-based dense ranks. Records with equal prefixes share a rank."""
        order, is_group_start = sort_rows(records)
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = np.cumsum(is_group_start) - 1
        return ranks

    def still_needed(self, block: Block) -> Block:
        """Return the block without the name arrays that are no longer needed after this sort."""
        return block._replace(names=block.names[: max(self.level - 2, 0)])

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Return per-position values in the layout expected by the next sort."""
        return values


@dataclass(frozen=True)
class TripleSort(DirectSort):
    """Sorts sample suffixes by their leading triples. The ranks become the next level's symbols."""

    depth: int = 3

    def suffixes(self, block: Block) -> np.ndarray:
        mask = block.has_room(self.level, self.depth)
        mask[::3] = False
        return np.flatnonzero(mask)

    def still_needed(self, block: Block) -> Block:
        return block

    def arrange(self, values: np.ndarray) -> np.ndarray:
        return _gather_sample(values)


@dataclass(frozen=True)
class PairSort(DirectSort):
    """Sorts the suffixes at a level where each name encodes two consecutive symbols."""

    @property
    def steps(self) -> list[int]:
        return [*range(0, self.depth - 2, 2), self.depth - 2]


@dataclass(frozen=True)
class MergeSort(DirectSort):
    """Sorts all suffixes at a level, using the sample ranks in the block's last name array.

    Each record holds the position modulo three, the ranks at the next two sample positions,
    the first two symbols, and any trailing symbols that the ranks may not cover.
    """

    @property
    def steps(self) -> list[int]:
        return [0, 1, *range(3 * sample_depth(self.depth), self.depth)]

    def stand_ins(
        self, block: Block, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate suffixes by comparing each with the first that has a matching sample rank.

        The sample order resolves most ties, so only their representatives need to be merged.
        """
        symbols = block.symbols(self.level)
        sampled = TripleSort(self.level, 3 * sample_depth(self.depth)).suffixes(block)
        order, is_group_start = sort_rows(
            [_scatter_sample(block.names[-1], len(symbols)).take(sampled)]
        )
        by_rank = sampled.astype(np.int32).take(order)
        group_starts = np.flatnonzero(is_group_start)
        lag = np.zeros(len(symbols) + 2, dtype=np.int32)
        lag[by_rank] = by_rank - np.repeat(
            by_rank.take(group_starts), np.diff(group_starts, append=len(order))
        )
        lag = np.maximum(np.maximum(lag[:-2], lag[1:-1]), lag[2:])
        is_representative = block.has_room(self.level, self.depth)
        later = np.flatnonzero(is_representative & (lag > 0))
        earlier = later - lag.take(later)
        is_equal = (earlier >= 0) & is_representative.take(earlier)
        for offset in self.steps:
            is_equal &= symbols[offset:].take(later) == symbols[offset:].take(
                earlier, mode="clip"
            )
        later = later[is_equal]
        earlier = earlier[is_equal]
        is_representative[later] = False
        is_representative[earlier] = True
        representatives = np.flatnonzero(is_representative)
        inverse = np.empty(len(symbols), dtype=np.int32)
        inverse[representatives] = np.arange(len(representatives), dtype=np.int32)
        inverse[later] = inverse.take(earlier)
        return representatives, inverse.take(starts)

    def records(self, block: Block, starts: np.ndarray) -> Columns:
        symbols = block.symbols(self.level)
        ranks = _scatter_sample(block.names[-1], len(symbols))
        residues = np.tile(np.arange(3, dtype=np.uint8), len(symbols) // 3 + 1).take(
            starts
        )
        rank1 = ranks.take(starts + (residues == 0))
        rank2 = ranks[1:].take(starts + (residues != 1))
        return [
            residues,
            rank1,
            rank2,
            *(symbols[offset:].take(starts) for offset in self.steps),
        ]

    def ranks(self, records: Columns) -> np.ndarray:
        """Compute dense ranks by merging residue classes pairwise and counting smaller records."""
        residues, rank1, rank2, *symbols = records
        members = [np.flatnonzero(residues == residue) for residue in range(3)]
        symbols = [[column.take(indices) for column in symbols] for indices in members]
        n_smaller = [np.zeros(len(indices), dtype=np.int32) for indices in members]
        # Each entry: the offset that puts both residues in the sample, then each with its ranks.
        merge_pairs = (
            (0, 1, rank1, 2, rank1),
            (1, 0, rank1, 1, rank2),
            (2, 2, rank2, 0, rank2),
        )
        for offset, left, left_ranks, right, right_ranks in merge_pairs:
            ranks = np.concatenate(
                [left_ranks.take(members[left]), right_ranks.take(members[right])]
            )
            combined = list(map(np.concatenate, zip(symbols[left], symbols[right])))
            columns = [*combined[:offset], ranks, *combined[2 + offset :]]
            n_left = len(members[left])
            # Each residue class is `left` exactly once, so within-class counts are added only once.
            counts = _count_smaller(columns, n_left)
            n_smaller[left] += counts[:n_left]
            n_smaller[right] += counts[n_left:]
        is_used = np.zeros(len(residues), dtype=bool)
        min_ranks = np.empty(len(residues), dtype=np.int64)
        for indices, counts in zip(members, n_smaller):
            min_ranks[indices] = counts
        is_used[min_ranks] = True
        return np.cumsum(is_used, dtype=np.int32).take(min_ranks) - np.int64(1)


def sample_depth(depth: int) -> int:
    """Return how many triples fit in a prefix, allowing an offset of two to reach the sample."""
    return (depth - 2) // 3


def plan_sorts(depth: int, level: int = 0) -> list[DirectSort]:
    """Unroll the recursion into the sorts that order a level's suffixes by `depth` symbols."""
    if sample_depth(depth) < 1:
        return [DirectSort(level, depth)]
    if sample_depth(depth) <= 2:
        return [TripleSort(level, 3 * sample_depth(depth)), MergeSort(level, depth)]
    if level and sample_depth(depth) <= PAIRED_DEPTH:
        pair_sort = PairSort(level + 1, sample_depth(depth))
        return [TripleSort(level, 6), pair_sort, MergeSort(level, depth)]
    triple_sorts = [TripleSort(level)] if level else []
    return [
        *triple_sorts,
        *plan_sorts(sample_depth(depth), level + 1),
        MergeSort(level, depth),
    ]


def find_repeated_ranges(
    passages: DataFrame,
    n_bytes: int,
    depth: int,
    scratch: ScratchStorage,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the byte ranges covered by `depth`-byte substrings that also occur earlier.

    `passages` is a materialized table with `n_bytes` of `text` in total. Each row has an `origin`,
    a `position`, and a `likeness` key that co-locates similar passages in a block. Each output
    range has an `origin`, and `start` and `end` offsets relative to it.
    """
    block_size = choose_chunk_size(passages.sparkSession, n_bytes, block_size)
    block_size = max(block_size, -(-n_bytes // MAX_BUCKETS))
    n_blocks = max(-(-n_bytes // block_size), 1)
    task_size = choose_chunk_size(
        passages.sparkSession, n_bytes, BLOCKS_PER_TASK * block_size
    )
    sorts = plan_sorts(depth)
    blocks = scratch.replace(
        _build_blocks(passages, n_bytes // task_size or 1, block_size, sorts[0])
    )
    for sort, next_sort in pairwise(sorts):
        n_buckets = int(
            np.ceil(n_blocks * (2 / 3) ** (sort.level + isinstance(sort, TripleSort)))
        )
        blocks = _with_ranks(blocks, sort, next_sort, n_buckets, block_size, scratch)
    return _find_duplicate_occurrences(blocks, sorts[-1], n_blocks, block_size)


def sort_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned integer rows and a mask of group starts.

    The mask marks sorted rows that differ from the previous row. The leading bits almost
    always determine the order, so only ties that differ in later bits are sorted again.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    keys, remaining = _leading_bits(columns, 64 - index_bits)
    # Sorting keys with the row index packed into the low bits is much faster than argsort.
    order = np.arange(n_rows)
    is_group_start = np.ones(n_rows, dtype=bool)
    keys <<= index_bits
    keys |= order.view(np.uint64)
    keys.sort()
    np.bitwise_and(keys.view(np.int64), 2**index_bits - 1, out=order)
    keys >>= index_bits
    np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:])
    if remaining and len(
        tied := _find_unresolved_ties(remaining, order, is_group_start)
    ):
        rows = order.take(tied)
        group_ids = np.cumsum(is_group_start.take(tied), dtype=np.uint32)
        tie_order, is_group_start[tied] = sort_rows(
            [group_ids, *(column.take(rows) for column in remaining)]
        )
        order[tied] = rows.take(tie_order)
    return order, is_group_start


def _leading_bits(columns: Columns, n_bits: int) -> tuple[np.ndarray, Columns]:
    """Pack each row's first `n_bits` significant bits into a key; return the rest as columns."""
    keys = np.zeros(len(columns[0]), dtype=np.uint64)
    for n_consumed, column in enumerate(columns, 1):
        width = int(column.max(initial=0)).bit_length()
        keys <<= min(width, n_bits)
        if width > n_bits:
            keys |= column >> (width - n_bits)
            return keys, [column & (2 ** (width - n_bits) - 1), *columns[n_consumed:]]
        keys |= column
        n_bits -= width
    return keys, []


def _find_unresolved_ties(
    columns: Columns, order: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return the indices into `order` of tied groups whose rows differ in `columns`."""
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    rows = order.take(tied)
    is_first = is_group_start.take(tied)
    differs = np.zeros(len(tied), dtype=bool)
    for column in columns:
        values = column.take(rows)
        differs[1:] |= values[1:] != values[:-1]
    group_ids = np.cumsum(is_first)
    is_unresolved = np.zeros(len(tied) + 1, dtype=bool)
    is_unresolved[group_ids.compress(differs & ~is_first)] = True
    return tied.compress(is_unresolved.take(group_ids))


def _count_smaller(columns: Columns, n_left: int) -> np.ndarray:
    """Count the rows that are strictly smaller than each row.

    The first `n_left` rows are compared with all rows, the rest only with the first `n_left`.
    """
    order, is_group_start = sort_rows(columns)
    is_left = order < n_left
    n_before = np.arange(len(order), dtype=np.int32)
    n_left_before = np.cumsum(is_left, dtype=np.int32)
    n_left_before -= is_left
    tied = np.flatnonzero(~is_group_start)
    group_starts = np.maximum.accumulate((tied - 1) * is_group_start.take(tied - 1))
    n_before[tied], n_left_before[tied] = group_starts, n_left_before.take(group_starts)
    counts = np.empty_like(n_before)
    counts[order] = n_left_before + (n_before - n_left_before) * is_left
    return counts


def _gather_sample(values: np.ndarray) -> np.ndarray:
    """Gather positions 1 mod 3, then 2 mod 3, so adjacent outputs are three apart in the input."""
    return np.concatenate([values[1::3], values[2::3]])


def _scatter_sample(sampled: np.ndarray, length: int) -> np.ndarray:
    """Scatter sampled values back to their original positions, filling the rest with zeros."""
    values = np.zeros(length, dtype=sampled.dtype)
    values[1::3], values[2::3] = np.split(sampled, [len(values[1::3])])
    return values


def _build_blocks(
    passages: DataFrame, n_tasks: int, block_size: int, first_sort: DirectSort
) -> DataFrame:
    """Group similar passages into blocks of about `block_size` bytes, sampled for `first_sort`."""

    def build_partition_blocks(batches: Batches) -> Batches:
        total_bytes = 0

        def assign_block_id(row: dict) -> int:
            nonlocal total_bytes
            total_bytes += len(row["text"])
            return (total_bytes // block_size << 32) + row["partition"]

        rows = (row for batch in batches for row in batch.to_pylist())
        for block_id, group in groupby(rows, assign_block_id):
            origins, positions, texts = zip(
                *map(itemgetter("origin", "position", "text"), group)
            )
            metadata = np.array([origins, positions, list(map(len, texts))])
            block = Block(
                MAX_BUCKETS + block_id,
                *metadata,
                np.frombuffer(b"".join(texts), np.uint8),
            )
            yield from _serialize_block_with_samples(
                block, first_sort, block_size
            ).to_batches()

    sort_keys = ["likeness", "position"]
    sorted_df = passages.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        sort_keys
    )
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        build_partition_blocks, BLOCK_SCHEMA
    )


def _serialize_block_with_samples(
    block: Block, sort: DirectSort, bucket_size: int
) -> pa.Table:
    """Serialize a block as a `BLOCK_SCHEMA` row, including sampled records for `sort`.

    Sampling here saves the sort an extra pass over all blocks.
    """
    starts = sort.suffixes(block)
    rng = np.random.default_rng(block.address)
    n_samples = rng.binomial(len(starts), min(SAMPLES_PER_BUCKET / bucket_size, 1))
    samples = (
        pack(sort.records(block, rng.choice(starts, n_samples))) if n_samples else None
    )
    return block.as_parcel().append_column("drawn", pa.array([samples], pa.binary()))


def _deserialize_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for address, content in zip(batch["to"], batch["content"]):
            yield Block.unpack(address.as_py(), content.as_py())


class _RangePartitioner:
    """Assigns a block's distinct records to buckets covering contiguous rank ranges."""

    def __init__(
        self, blocks: DataFrame, sort: DirectSort, n_buckets: int, bucket_size: int
    ):
        self._sort, splitters = sort, []
        if n_buckets > 1 and (sample_rows := blocks.select("drawn").dropna().collect()):
            sample = list(
                map(np.concatenate, zip(*(unpack(row.drawn) for row in sample_rows)))
            )
            order = sort.ranks(sample).argsort()
            splitter_indices = order[np.arange(1, n_buckets) * len(order) // n_buckets]
            splitters = [column[splitter_indices] for column in sample]
        self._splitters = blocks.sparkSession.sparkContext.broadcast(splitters)

    def route(
        self, block: Block, starts: np.ndarray
    ) -> tuple[Columns, np.ndarray, np.ndarray]:
        """Return the sorted distinct records, their buckets, and each suffix's record index."""
        representatives, representative_indices = self._sort.stand_ins(block, starts)
        records, n_records = self._sort.records(block, representatives), len(
            representatives
        )
        if self._splitters.value:
            records = [
                np.concatenate(pair) for pair in zip(records, self._splitters.value)
            ]
        ranks, splitter_ranks = np.split(self._sort.ranks(records), [n_records])
        row_by_rank = np.full(len(records[0]), -1, dtype=np.int32)
        row_by_rank[ranks] = np.arange(n_records, dtype=np.int32)
        used_ranks = np.flatnonzero(row_by_rank >= 0)
        inverse = (np.cumsum(row_by_rank >= 0, dtype=np.uint32) - 1).take(ranks)
        row_by_rank = row_by_rank.take(used_ranks).astype(np.int64)
        distinct = [column.take(row_by_rank) for column in records]
        sizes = np.diff(
            used_ranks.searchsorted(splitter_ranks, "right"),
            prepend=0,
            append=len(used_ranks),
        )
        return (
            distinct,
            np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
            inverse[representative_indices],
        )


def _process_bucket_requests(requests: DataFrame, handler) -> DataFrame:
    """Apply `handler(bucket, records, senders)` to each bucket and pass other messages through."""

    def dispatch(messages: pa.Table) -> pa.Table:
        destination = messages["to"][0].as_py()
        if destination < MAX_BUCKETS:
            return handler(destination, *deserialize_records(messages))
        return messages.select(["to", "sender", "content"])

    return group_by_destination(requests).applyInArrow(dispatch, MESSAGE_SCHEMA)


def _deserialize_replies(messages: pa.Table, dtype: type) -> tuple[bytes, np.ndarray]:
    """Return a block's self-addressed state and the reply values in bucket order."""
    state = messages.filter(pc.field("sender") == SELF_ADDRESS)
    replies = messages.sort_by("sender")[1:]
    values = (
        deserialize_records(replies)[0][0] if len(replies) else np.empty(0, dtype=dtype)
    )
    return state["content"][0].as_py(), values


def _with_ranks(
    blocks: DataFrame,
    sort: DirectSort,
    next_sort: DirectSort,
    n_buckets: int,
    bucket_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Append globally ordered names for the sort's suffixes to each block and store the result."""
    partitioner = _RangePartitioner(blocks, sort, n_buckets, bucket_size)
    stride = 4 * bucket_size if n_buckets > 1 else 2**32
    name_dtype = np.uint32 if n_buckets * stride <= 2**32 else np.uint64

    def emit_requests(batches: Batches) -> Batches:
        for block in _deserialize_blocks(batches):
            starts = sort.suffixes(block)
            distinct, buckets, inverse = partitioner.route(block, starts)
            yield from serialize_records(distinct, buckets, block.address).to_batches()
            record_indices = np.zeros(len(block.symbols(sort.level)), dtype=np.uint32)
            record_indices[starts], pruned = inverse, sort.still_needed(block)
            pending = pruned._replace(
                names=(*pruned.names, sort.arrange(record_indices))
            )
            yield from pending.as_parcel().to_batches()

    def rank_bucket(bucket: int, records: Columns, senders: np.ndarray) -> pa.Table:
        ranks = sort.ranks(records)
        if ranks.max() >= stride:
            raise OverflowError(
                "a bucket got four times its share; try another block size"
            )
        return serialize_records(
            [(ranks + bucket * stride).astype(name_dtype)], senders, bucket
        )

    def apply_ranks(messages: pa.Table) -> pa.Table:
        state, names = _deserialize_replies(messages, name_dtype)
        block = Block.unpack(messages["to"][0].as_py(), state)
        *previous_names, record_indices = block.names
        ranked = block._replace(
            names=(*previous_names, np.pad(names, (0, 1)).take(record_indices))
        )
        return _serialize_block_with_samples(ranked, next_sort, bucket_size)

    replies = _process_bucket_requests(
        blocks.mapInArrow(emit_requests, MESSAGE_SCHEMA), rank_bucket
    )
    if not isinstance(sort, TripleSort):
        # These requests are the largest intermediate data, so free them before building new blocks.
        replies = scratch.replace(replies)
    return scratch.replace(
        group_by_destination(replies).applyInArrow(apply_ranks, BLOCK_SCHEMA)
    )


def _find_duplicate_occurrences(
    blocks: DataFrame, sort: DirectSort, n_buckets: int, bucket_size: int
) -> DataFrame:
    """Sort the suffixes and return ranges covering all but the first occurrence of each prefix."""
    partitioner = _RangePartitioner(blocks, sort, n_buckets, bucket_size)

    def emit_requests(batches: Batches) -> Batches:
        for block in _deserialize_blocks(batches):
            starts = sort.suffixes(block)
            distinct, buckets, inverse = partitioner.route(block, starts)
            positions = expand_ranges(block.positions, block.lengths).take(starts)
            min_positions = _min_position_by_rank(inverse, positions, len(buckets))
            local_duplicates = positions[positions > min_positions.take(inverse)]
            state = pack([block.origins, np.diff(local_duplicates, prepend=0)])
            yield from serialize_records(
                [*distinct, min_positions], buckets, block.address
            ).to_batches()
            yield from build_message_table(
                [block.address], SELF_ADDRESS, [state]
            ).to_batches()

    def find_duplicates(bucket: int, records: Columns, senders: np.ndarray) -> pa.Table:
        ranks = sort.ranks(records[:-1])
        positions = records[-1]
        is_duplicate = positions > _min_position_by_rank(
            ranks, positions, len(ranks)
        ).take(ranks)
        return serialize_records(
            [positions[is_duplicate]], senders[is_duplicate], bucket
        )

    def build_ranges(messages: pa.Table) -> pa.Table:
        state, cross_block_duplicates = _deserialize_replies(messages, np.int64)
        origins, deltas = unpack(state)
        duplicates = np.sort(
            np.concatenate([np.cumsum(deltas), cross_block_duplicates])
        )
        run_starts = find_run_starts(duplicates - np.arange(len(duplicates)))
        origins = np.sort(origins)
        origin = origins[origins.searchsorted(duplicates[run_starts], side="right") - 1]
        start = duplicates[run_starts] - origin
        end = start + np.diff(run_starts, append=len(duplicates)) - 1 + sort.depth
        return pa.table({"origin": origin, "start": start, "end": end})

    replies = _process_bucket_requests(
        blocks.mapInArrow(emit_requests, MESSAGE_SCHEMA), find_duplicates
    )
    return group_by_destination(replies).applyInArrow(
        build_ranges, "origin long, start long, end long"
    )


def _min_position_by_rank(
    ranks: np.ndarray, positions: np.ndarray, n_ranks: int
) -> np.ndarray:
    min_positions = np.full(n_ranks, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, ranks, positions)
    return min_positions
