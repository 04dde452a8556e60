import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from weatherwork.llm import queries, sharding
from weatherwork.session import default_settings


class InMemoryLayout:
    """A test double for `sharding.Layout` built from an in-memory list of group sizes."""

    def __init__(self, sizes):
        self.cuts = list(accumulate(sizes, initial=0))
        self.total = self.cuts[-1]
        self.largest = max(sizes)

    def cuts_around(self, offset, stride):
        next_index = bisect_right(self.cuts, offset)
        return (
            self.cuts[max(next_index - 1, 0)],
            self.cuts[min(next_index, len(self.cuts) - 1)],
        )


def brute_force_min_capacity(sizes, n_shards):
    boundaries = list(accumulate(sizes, initial=0))
    candidates = combinations_with_replacement(boundaries, n_shards - 1)
    return min(
        max(b - a for a, b in pairwise([0, *candidate, boundaries[-1]]))
        for candidate in candidates
    )


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_min_capacity_search_matches_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        sizes = rng.choices([1, 1, 2, 3, 7, 40], k=rng.randint(1, 9))
        layout, n_shards = InMemoryLayout(sizes), rng.randint(1, 5)
        capacity = sharding.find_min_capacity(layout, n_shards)
        boundaries = sharding.find_balanced_boundaries(layout, n_shards, capacity)
        shard_sizes = [b - a for a, b in pairwise([*boundaries, layout.total])]
        assert capacity == max(shard_sizes) == brute_force_min_capacity(sizes, n_shards)
        assert (
            len(shard_sizes) <= n_shards
            and min(shard_sizes) > 0
            and set(boundaries) <= set(layout.cuts)
        )


def test_spare_capacity_is_spread_so_last_shard_is_not_empty():
    boundaries = sharding.find_balanced_boundaries(
        InMemoryLayout([5] * 20), 8, capacity=15
    )
    assert sorted(b - a for a, b in pairwise([*boundaries, 100])) == [10] * 4 + [15] * 4


def test_edge_cases_and_many_duplicates_across_range_partitions(spark, tmp_path):
    rows = [(n, generate_text(n if n % 3 else 0, 20 + 9 * (n % 3))) for n in range(60)]
    rows += make_edge_case_documents(9_000)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = sharding.shard_documents(create_documents_df(spark, rows), 3)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    actual = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {row["size"] for row in actual} == {"other"}
    assert_contiguous_slots(actual)
    group_sizes = Counter()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in actual:
        text = row.text or ""
        group_sizes[text] += len(text.encode()) + 1
        shard_sizes[row.shard] += len(text.encode()) + 1
        shards_by_text[text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert max(shard_sizes.values()) == brute_force_min_capacity(
        list(group_sizes.values()), 3
    )


@pytest.fixture
def page_reads(monkeypatch):
    """Record the number of groups in the largest page of each `Layout._read` call."""
    max_page_sizes = []
    original_read = sharding.Layout._read

    def record_read(layout, pages):
        original_read(layout, pages)
        max_page_sizes.append(max(len(layout._pages[page][0]) for page in pages))

    monkeypatch.setattr(sharding.Layout, "_read", record_read)
    return max_page_sizes


def compute_shard_sizes(spark, n_rows, size_col, n_shards):
    df = spark.range(n_rows).withColumn("size", size_col)
    sharded_df = sharding.assign_shards(
        df, n_shards, F.col("size"), F.col("id"), F.col("id")
    )
    return [
        shard_size
        for _, shard_size in sharded_df.groupBy("shard").sum("size").collect()
    ]


def test_hundreds_of_shards_require_few_page_reads(spark, page_reads):
    shard_sizes = compute_shard_sizes(
        spark, 200_000, 1 + F.crc32(F.col("id").cast("string")) % 8_000, 200
    )
    group_sizes = [1 + zlib.crc32(str(n).encode()) % 8_000 for n in range(200_000)]
    assert len(shard_sizes) == 200 and sum(shard_sizes) == sum(group_sizes)
    assert max(shard_sizes) == sharding.find_min_capacity(
        InMemoryLayout(group_sizes), 200
    )
    assert len(page_reads) < 30


def test_page_size_is_bounded_with_skewed_group_sizes(spark, page_reads, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_PAGE_GROUPS", 50)
    size_col = F.when(F.col("id").between(1, 2_000), 1).otherwise(2**33)
    assert compute_shard_sizes(spark, 2_002, size_col, 2) == [2**33 + 1_000] * 2
    assert max(page_reads) <= 51


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert sharding.shard_documents(create_documents_df(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="n_shards"):
        sharding.shard_documents(create_documents_df(spark, []), 0)


def test_document_shards_query_returns_eight_balanced_shards(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    texts = sorted((row.doc_id, row.text.encode()) for row in docs)
    actual = queries.document_shards(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == [
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts
    ]
    assert_contiguous_slots(actual)
    shard_sizes = [
        sum(row["size"] for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.1 * min(shard_sizes)
