import base64
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from weatherwork.llm import packing

END, PAD = 256, -1


@pytest.fixture
def byte_vocabulary(tmp_path):
    """Return the path to a tiktoken rank file in which every byte is its own token."""
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"".join(base64.b64encode(bytes([n])) + b" %d\n" % n for n in range(256))
    )
    return str(path)


def compute_padded_size(histogram, bounds):
    return sum(
        n * min(b for b in bounds if b >= length) for length, n in histogram.items()
    )


def test_bucket_bounds_minimize_padding():
    rng = random.Random(0)
    for _ in range(300):
        lengths = rng.sample(range(1, 30), rng.randint(1, 9))
        histogram = {length: rng.choice([1, 1, 2, 50]) for length in lengths}
        n_buckets, (*shorter, longest) = rng.randint(1, 5), sorted(histogram)
        candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
        bounds = packing.find_optimal_bucket_bounds(histogram, n_buckets)
        assert len(bounds) <= n_buckets
        min_size = min(
            compute_padded_size(histogram, [*candidate, longest])
            for candidate in candidates
        )
        assert compute_padded_size(histogram, bounds) == min_size


def test_batches_preserve_all_tokens_of_edge_case_documents(spark, byte_vocabulary):
    rows = make_edge_case_documents(5_000) + [
        (n, generate_text(n, n)) for n in range(80)
    ]
    options = {
        "max_length": 300,
        "n_buckets": 4,
        "token_budget": 1_000,
        "keep_tokens": True,
    }
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), byte_vocabulary, **options
    )
    batches = packing.build_padded_batches(packed_df, PAD).collect()
    sequences = [(*(text or "").encode(), END) for _, text in rows]
    expected = Counter(
        s[start : start + 300] for s in sequences for start in range(0, len(s), 300)
    )
    unpadded = (
        tuple(ids[:n]) for b in batches for ids, n in zip(b.input_ids, b.lengths)
    )
    assert Counter(unpadded) == expected
    assert sorted(batch.batch_id for batch in batches) == list(range(len(batches)))
    shapes = [
        (len(batch.input_ids), *set(map(len, batch.input_ids))) for batch in batches
    ]
    assert all(count * width <= 1_000 for count, width in shapes)
    assert sum(count < 1_000 // width for count, width in shapes) <= 4
    histogram = Counter(map(len, expected.elements()))
    assert sorted({width for _, width in shapes}) == packing.find_optimal_bucket_bounds(
        histogram, 4
    )


def test_assign_batches_follows_sort_order_and_replaces_conflicting_columns(spark):
    df = create_df(
        spark, "name string, n_tokens int", zip("abcdef", [2, 9, 3, 3, 10, 1])
    )
    batched_df = packing.assign_batches(
        with_conflicting_columns(df), ["name"], "n_tokens", 2, 10
    )
    assignments = [(3, 0, 0), (10, 2, 0), (3, 0, 1), (3, 0, 2), (10, 3, 0), (3, 1, 0)]
    actual = batched_df.select(
        "name", "padded_length", "batch_id", "slot", "rank"
    ).collect()
    assert sorted(actual) == [
        (name, *assignment, "other") for name, assignment in zip("abcdef", assignments)
    ]


def test_text_chunking_is_lossless_and_splits_on_word_boundaries():
    text = generate_text(1, 9_000) + " " * 20_000 + "end"
    chunks = packing.TEXT_CHUNK_PATTERN.findall(text)
    assert "".join(chunks) == text and all(
        chunk.startswith(" ") for chunk in chunks[1:]
    )


def test_handles_empty_input_and_rejects_null_lengths(spark, byte_vocabulary):
    assert (
        packing.pack_documents(create_documents_df(spark, []), byte_vocabulary).count()
        == 0
    )
    with pytest.raises(ValueError, match="token budget"):
        packing.assign_batches(
            create_df(spark, "n_tokens int", [(None,)]), ["n_tokens"]
        )
