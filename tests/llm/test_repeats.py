import hashlib
import random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from weatherwork.llm import queries, repeats, suffix_sort
from weatherwork.llm.repeats import remove_repeats


def remove_repeats_brute_force(rows, min_length):
    """Compute each distinct row's removed spans and remaining bytes using a set of seen substrings."""
    distinct_docs = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    seen, results = set(), {}
    sort_keys = {
        (n, text): (n is None, n, hashlib.sha256(text).digest())
        for n, text in distinct_docs
    }
    for doc_id, text in sorted(distinct_docs, key=sort_keys.get):
        spans = []
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_length))
            seen.add(text[start : start + min_length])
        remaining = bytearray(text)
        for start, end in reversed(spans):
            del remaining[start:end]
        results[doc_id, text] = (doc_id, len(text), spans, bytes(remaining))
    return [results[doc_id, (text or "").encode()] for doc_id, text in rows]


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeats(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        remove_repeats_brute_force(rows, min_length), key=repr
    )


def test_removes_only_later_occurrences_meeting_min_length(spark):
    rows = [
        (2, "..abcde--wxyz"),
        (1, "abcde wxyz"),
        (3, "abc"),
        (4, "de"),
        (5, "aaaaaaa"),
    ]
    actual = remove_repeats(create_documents_df(spark, rows), 5).collect()
    assert {row.doc_id: bytes(row.kept) for row in actual} == {
        1: b"abcde wxyz",
        2: b"..--wxyz",
        3: b"abc",
        4: b"de",
        5: b"a",
    }


def test_edge_cases_and_duplicate_passages_across_many_blocks(spark):
    rng = random.Random(1)
    passage = generate_text(1, 120) + " é漢"
    rows = make_edge_case_documents(12_000) + [
        (950, generate_text(904, 12_000)[7:]),
        (951, generate_text(906, 60)),
    ]
    for doc_id in rng.sample(range(500), 150):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.choice([98, 99, 100, 101, 400])]
        rows.append(
            (
                doc_id,
                generate_text(doc_id + 2, rng.randrange(30)) + excerpt + str(doc_id),
            )
        )
    assert_matches_brute_force(spark, rows, 100, block_size=8_000)


def test_two_letter_alphabet_with_many_ties(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("ab", [6, 1], k=rng.randrange(200)))) for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, 23, block_size=500)


def test_input_split_across_multiple_sorts_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCKS_PER_SORT", 2)
    monkeypatch.setattr(repeats, "SPLIT_GROWTH", 1)
    rows = [
        (n, generate_text(n, 20) + generate_text(0, 20 + n) + "ab" * n)
        for n in range(1, 20)
    ]
    assert_matches_brute_force(spark, rows, 16, block_size=1_600)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("depth", [1, 4, 5, 6, 7, 16, 17, 53, 100])
def test_recursive_prefix_ranks_match_builtin_sort(depth):
    text = bytes(random.Random(depth).choices(b"\x00a\xff", [1, 40, 1], k=1_501))
    lengths = np.array([700, 3, 798])
    block = suffix_sort.Block(
        0, lengths, lengths, lengths, np.frombuffer(text, np.uint8)
    )
    for sort in suffix_sort.plan_sorts(depth):
        offsets = sort.suffixes(block)
        ranks = np.zeros(len(block.symbols(sort.level)), dtype=np.uint64)
        ranks[offsets] = sort.ranks(sort.records(block, offsets))
        pruned_block = sort.still_needed(block)
        block = pruned_block._replace(
            names=(*pruned_block.names, sort.arrange(ranks << 40))
        )
    prefixes = [text[start : start + depth] for start in offsets]
    rank_by_prefix = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert ranks[offsets].tolist() == [rank_by_prefix[prefix] for prefix in prefixes]


def trace_single_block_sorts(passages, depth):
    """Yield each sort step of the recursion with its input block and suffix offsets."""
    lengths = np.array(list(map(len, passages)))
    text = b"".join(passages)
    block = suffix_sort.Block(
        0, lengths, lengths, lengths, np.frombuffer(text, np.uint8)
    )
    for sort in suffix_sort.plan_sorts(depth):
        offsets = sort.suffixes(block)
        yield sort, block, offsets
        ranks = np.zeros(len(block.symbols(sort.level)), dtype=np.uint32)
        ranks[offsets] = sort.ranks(sort.records(block, offsets))
        pruned_block = sort.still_needed(block)
        block = pruned_block._replace(names=(*pruned_block.names, sort.arrange(ranks)))


def test_default_length_substrings_are_ordered_in_four_sorts():
    text = generate_text(3, 300).encode()
    *inner_sorts, (final_sort, block, offsets) = trace_single_block_sorts(
        [text], repeats.MIN_BYTES
    )
    sorted_offsets = offsets[
        final_sort.ranks(final_sort.records(block, offsets)).argsort()
    ]
    assert sorted_offsets.tolist() == sorted(
        range(len(text) - 99), key=lambda start: text[start:]
    )
    assert len(inner_sorts) == 3


def test_repeated_passage_is_deduplicated_within_block_before_merge():
    passage = generate_text(4, 100).encode()
    *_, (merge, block, offsets) = trace_single_block_sorts(
        [passage[n:] for n in range(30)], 100
    )
    representatives, _ = merge.stand_ins(block, offsets)
    assert representatives.tolist() == list(range(len(passage) - 99))


@pytest.mark.parametrize("depth", [5, 23, 29, 40, 70, 100, 101, 300])
def test_near_identical_suffixes_have_distinct_representatives(depth):
    rng = random.Random(depth)
    sizes = [depth, 900, depth - 1, 1, depth + 1, 1_300]
    passages = [
        bytes(rng.choices(b"\x00a\xff", [1, depth, 1], k=size)) for size in sizes
    ]
    *_, (merge, block, offsets) = trace_single_block_sorts(passages, depth)
    representatives, inverse_indices = merge.stand_ins(block, offsets)
    ranks = merge.ranks(merge.records(block, representatives))[inverse_indices]
    prefixes = [block.text[start : start + depth].tobytes() for start in offsets]
    rank_by_prefix = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert ranks.tolist() == [rank_by_prefix[prefix] for prefix in prefixes]


@pytest.mark.parametrize("n_rows", [0, 1, 255, 3_000])
def test_sort_is_stable_for_rows_wider_than_64_bits(n_rows):
    rng = np.random.default_rng(n_rows)
    dtypes = [np.uint32, *[np.uint8] * 4, np.uint64, np.uint32]
    columns = [
        rng.choice(np.array([0, 1, np.iinfo(dtype).max], dtype), n_rows)
        for dtype in dtypes
    ]
    rows = list(zip(*(column.tolist() for column in columns)))
    order, is_first_occurrence = suffix_sort.sort_rows(columns)
    assert order.tolist() == sorted(range(n_rows), key=rows.__getitem__)
    assert [rows[n] for n in order[is_first_occurrence]] == sorted(set(rows))


def test_repeated_strings_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in remove_repeats_brute_force(rows, 100)
    ]
    assert sorted(
        map(tuple, queries.repeated_strings(spark, data_dir).collect())
    ) == sorted(expected)
