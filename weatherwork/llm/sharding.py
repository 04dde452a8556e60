"""Balanced sharding that minimizes the largest shard without reordering or splitting groups.

Groups are laid out contiguously, so each shard is an offset range. A greedy pass checks
whether a capacity is feasible, and needs only the group at each candidate boundary.
The search for the minimum capacity therefore reads only a few small pages of the layout.
The module uses only built-in DataFrame functions.
"""

from array import array
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.frames import (
    shuffle_join_lookup,
    with_running_totals,
    unpack,
    to_utf8_bytes,
)
from weatherwork.workspace import checkpoint, checkpoint_to_parquet

# Page size scales with the shard count, since more shards move boundaries further during the search.
PAGE_GROUPS_PER_SHARD = 4
# Limits on the mean number of groups per page and on the groups starting in any single page.
MAX_MEAN_PAGE_GROUPS = 2**9
MAX_PAGE_GROUPS = 2**13
PAGES_PER_READ = 64
GROUPS_KEPT = 2**22


def text_size(text_col: str) -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one for a separator."""
    return F.length(to_utf8_bytes(text_col)).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Shard documents by byte size in id order, co-locating identical texts.

    Null text is treated as empty. See `assign_shards` for the output schema.
    """
    text_digest = F.unhex(F.sha2(to_utf8_bytes(text_col), 256))
    return assign_shards(
        docs, n_shards, text_size(text_col), text_digest, F.col(id_col), keep
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    keep: list[str] | None = None,
) -> DataFrame:
    """Return each row's `keep` columns (all by default) with a zero-based `shard` and `slot`.

    Groups are ordered by their minimum `sort_key`, with nulls first and ties broken by
    `group_key`. Null is a valid group key, null sizes and sizes below 1 count as 1, and
    duplicate rows each get their own slot. Trailing shards are empty if there are too few
    groups. Input columns named `shard` or `slot` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    offsets_df = _assign_offsets(
        df.select(
            F.struct(*(keep or ["*"])).alias("row"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.struct(group_key).alias("group"),
            F.struct(sort_key.alias("value"), F.monotonically_increasing_id()).alias(
                "order"
            ),
        )
    )
    layout = Layout(offsets_df.where("leads").select("start", "end", "rank"), n_shards)
    boundaries = find_balanced_boundaries(
        layout, n_shards, find_min_capacity(layout, n_shards)
    )
    first_ranks = F.lit([layout.rank_at(boundary) for boundary in boundaries]).cast(
        "array<long>"
    )
    sharded_df = offsets_df.withColumn(
        "shard", _shard_for_offset(F.col("start"), boundaries, 0)
    )
    slot = F.col("rank") - F.get(first_ranks, F.col("shard"))
    return unpack(sharded_df.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with files and rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class Layout:
    """Paged lookup of groups by offset, over a table of their `start`, `end` and first `rank`."""

    def __init__(self, groups: DataFrame, n_shards: int):
        group_size = F.col("end") - F.col("start")
        total_size, max_size, n_groups = groups.agg(
            F.max("end"), F.max(group_size), F.count("*")
        ).first()
        self.total = total_size or 0
        self.largest = max_size or 0
        groups_per_page = min(PAGE_GROUPS_PER_SHARD * n_shards, MAX_MEAN_PAGE_GROUPS)
        self._page_size = _bounded_page_size(
            groups, groups_per_page * self.total // max(n_groups, 1)
        )
        self._groups = groups
        self._pages: dict[int, list[array]] = {}

    def cuts_around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the group boundary at or before `offset` and the next, clamped to the layout.

        `stride` is a prefetch hint: the expected distance between subsequent lookups.
        """
        if not 0 <= offset < self.total:
            return (0, 0) if offset < 0 else (self.total, self.total)
        return self._group_at(offset, stride)[:2]

    def rank_at(self, boundary: int) -> int:
        """Return the number of rows before a boundary."""
        return self._group_at(boundary, 0)[2] if boundary else 0

    def _group_at(self, offset: int, stride: int) -> tuple[int, int, int]:
        if offset // self._page_size not in self._pages:
            if sum(len(starts) for starts, _, _ in self._pages.values()) > GROUPS_KEPT:
                self._pages.clear()
            prefetch_offsets = (
                offset + step * stride for step in range(PAGES_PER_READ)
            )
            prefetch_pages = {
                pos // self._page_size
                for pos in prefetch_offsets
                if 0 <= pos < self.total
            }
            self._read(prefetch_pages - self._pages.keys())
        starts, ends, ranks = self._pages[offset // self._page_size]
        index = bisect_right(starts, offset) - 1
        return starts[index], ends[index], ranks[index]

    def _read(self, pages: set[int]) -> None:
        page_ranges = {
            page: (page * self._page_size, (page + 1) * self._page_size)
            for page in pages
        }
        overlap_filter = " OR ".join(
            f"`end` > {low} AND start < {high}" for low, high in page_ranges.values()
        )
        starts, ends, ranks = zip(*sorted(self._groups.where(overlap_filter).collect()))
        for page, (low, high) in page_ranges.items():
            page_slice = slice(bisect_right(ends, low), bisect_left(starts, high))
            self._pages[page] = [
                array("q", column[page_slice]) for column in (starts, ends, ranks)
            ]


def find_min_capacity(layout: Layout, n_shards: int) -> int:
    """Find the minimum shard capacity at which greedy packing fits all groups."""

    def is_feasible(capacity: int) -> bool:
        boundary = 0
        for shards_left in range(n_shards, 0, -1):
            if layout.total - boundary > shards_left * capacity:
                return False
            boundary = layout.cuts_around(boundary + capacity, capacity)[0]
        return boundary == layout.total

    # The optimum is usually close to this lower bound, so start an exponential search there.
    low = high = max(layout.largest, -(-layout.total // n_shards))
    step = 1
    while not is_feasible(high):
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if is_feasible(middle) else (middle + 1, high)
    return low


def find_balanced_boundaries(layout: Layout, n_shards: int, capacity: int) -> list[int]:
    """Return the start offset of each non-empty shard, keeping every shard within `capacity`.

    Filling each shard to capacity would leave all the slack in the last one. Instead, each
    boundary is as close to an even split as forward and backward greedy packing allow.
    """
    lower_bounds = [layout.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(
            layout.cuts_around(lower_bounds[-1] - capacity - 1, -capacity)[1]
        )
    boundaries = [0]
    for shards_left in range(n_shards, 1, -1):
        start = boundaries[-1]
        target_size = (layout.total - start) // shards_left
        before, after = layout.cuts_around(start + target_size, target_size)
        nearest = (
            before
            if start < before and 2 * (start + target_size) < before + after
            else after
        )
        if nearest > start + capacity:
            nearest = before
        boundaries.append(max(nearest, lower_bounds[shards_left - 1]))
    return [0, *(boundary for boundary in boundaries[1:] if boundary < layout.total)]


def _bounded_page_size(groups: DataFrame, size: int) -> int:
    """Return a page size, up to `size`, with at most `MAX_PAGE_GROUPS` group starts per page."""
    while size > MAX_PAGE_GROUPS:
        page_counts = groups.groupBy(F.expr(f"start div {size}")).count()
        max_count = page_counts.agg(F.max("count")).first()[0]
        if max_count <= MAX_PAGE_GROUPS:
            break
        size = max(size * MAX_PAGE_GROUPS // (2 * max_count), MAX_PAGE_GROUPS)
    return size


def _assign_offsets(df: DataFrame) -> DataFrame:
    """Add each row's `start` and `rank`. A group's first row (`leads`) holds the group's `end`.

    Rows are range-partitioned individually, so a skewed group is numbered across many tasks.
    """
    df = checkpoint(df)
    groups = df.groupBy("group").agg(
        F.min("order").alias("first"), F.sum("size").alias("extent")
    )
    joined_df = shuffle_join_lookup(df, checkpoint(groups), "group").withColumn(
        "place", F.col("first.value")
    )
    sort_cols = ["place", "group", "order"]
    offsets_df = with_running_totals(
        joined_df, sort_cols, start=F.col("size"), rank=F.lit(1)
    )
    end = F.col("start") + F.col("extent")
    is_first = F.col("order") == F.col("first")
    layout_df = offsets_df.select(
        "row", "start", "rank", end.alias("end"), is_first.alias("leads")
    )
    return checkpoint_to_parquet(layout_df, "layout")


def _shard_for_offset(offset: Column, cuts: list[int], first_shard: int) -> Column:
    """Build a binary search expression for the index of the last boundary at or before `offset`."""
    if len(cuts) == 1:
        return F.lit(first_shard)
    middle = len(cuts) // 2
    left_branch = F.when(
        offset < cuts[middle], _shard_for_offset(offset, cuts[:middle], first_shard)
    )
    return left_branch.otherwise(
        _shard_for_offset(offset, cuts[middle:], first_shard + middle)
    )
