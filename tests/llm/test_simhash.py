import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    compute_expected_components,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df
from weatherwork.llm import hamming, queries, simhash
from weatherwork.llm.components import find_roots


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, dtype=np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_simhash_query_matches_brute_force_on_edge_cases(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 1_000)
    rows = [row for row in make_edge_case_documents(2_002) if row[0]]
    rows += [(n, f"{generate_text(n % 3, 600)} edit{n}") for n in range(30)]
    rows += [
        (40, "Two\x0bWORDS"),
        (41, "two words"),
        (42, "É a\xa0b"),
        (43, "é a\xa0b"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    roots = compute_expected_components(
        [n for n, _ in rows], find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (n, f"{fingerprint:016x}", root)
        for (n, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert sorted(queries.simhash_duplicates(spark, str(tmp_path)).collect()) == sorted(
        expected
    )
    assert len(set(roots)) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [3, 6])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(hamming, "TILE_ROWS", 30)
    rng = random.Random(distance)

    def flip_bits(fingerprint, n_flips, bit_width=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), n_flips)
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        *centres,
        *(flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)),
    }
    fingerprints = sorted(
        fingerprints
        | {flip_bits(centres[0], rng.randint(1, 12), bit_width=30) for _ in range(900)}
    )
    node_ids = np.array(fingerprints, dtype=np.uint64).astype(np.int64).tolist()
    nodes_df = create_df(spark, "node long", zip(node_ids)).repartition(3)
    roots = dict(find_roots(hamming.find_hamming_edges(nodes_df, distance)).collect())
    assert [roots.get(n, n) for n in node_ids] == compute_expected_components(
        node_ids, find_pairs_within_distance(fingerprints, distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(list(costs), 3)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for i, actual in enumerate(thresholds.T):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), i].sum(),
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 60, 4))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * (n % 2)
        for n in range(400)
    ]
    count, correlations = hamming.compute_bit_correlations(
        create_df(spark, "node long", zip(fingerprints))
    )
    bit_partitions = hamming.partition_bits(correlations, 3)
    assert count == 400 and bit_partitions[0].mask & correlated_mask == correlated_mask
    assert sorted(
        bit for partition in bit_partitions for bit in partition.positions
    ) == list(range(64))


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges_df = create_df(
        spark, "node long, other long", [*zip(chain, chain[1:]), (70, 70), (81, 80)]
    )
    assert dict(find_roots(edges_df).collect()) == {81: 80} | dict.fromkeys(
        range(1, 60), 0
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    duplicates = [(None, generate_text(906, 60)), (5, generate_text(908, 60).upper())]
    docs_df = create_documents_df(spark, make_edge_case_documents(300) + duplicates)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        5,
        901,
        904,
        905,
        906,
        907,
        910,
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
