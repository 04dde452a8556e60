"""Tests for secret detection and redaction. All passwords, keys and tokens here are fake."""

import hashlib
import json
import math
import random
from itertools import islice, product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from weatherwork.llm import credentials, guessing, queries

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef01234567"


def extract_secrets(text, frequent_words=()):
    (spans,) = credentials.SecretScanner(frequent_words).scan(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 {"API_Key" : "abcdef"}', [("assign", "abcdef")]),
        ("token=none secret:token=abcdef", [("assign", "token=abcdef")]),
        ("ſecret=aaaaaaaa", []),
        (f"x{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", ACCESS_KEY)]),
        (f"token={HEX} {HEX[1:]}", [("assign", HEX), ("hex", HEX)]),
        (f"apikey: {ACCESS_KEY}", [("assign", ACCESS_KEY), ("access", ACCESS_KEY)]),
        ("The password is Xk7#pq!v9Zr.", [("credential", "Xk7#pq!v9Zr")]),
        ("postgres://app:r7Gq!x2Lp@db.example/", [("credential", "r7Gq!x2Lp")]),
        ("passwd='Vb3kq9#z!T'", [("assign", "Vb3kq9"), ("credential", "Vb3kq9#z!T")]),
        ("The password is required. pwd: ************ --password changeme", []),
        ("pwd=${DB_PASSWORD} pwd=<your-own-value> pwd=os.getenv(name)", []),
        ("Xk7#pq!v9Zr without any context", []),
    ],
)
def test_secret_detection(text, expected):
    assert extract_secrets(text) == expected


def test_whole_matches_include_key_name_but_score_only_value():
    text = f"😀 token=aaaaa apikey: {ACCESS_KEY} passwd='Vb3kq9#z!T'"
    (spans,) = credentials.SecretScanner().scan(pa.array([text]), whole_matches=True)
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        ("assign", f"apikey: {ACCESS_KEY}"),
        ("access", ACCESS_KEY),
        ("assign", "passwd='Vb3kq9"),
        ("credential", "Vb3kq9#z!T"),
    ]


def test_frequent_corpus_words_are_not_flagged(spark):
    docs = create_documents_df(
        spark, [(1, "Erforderlich ist erforderlich pwd=zqxvkjw")] * 2 + [(2, None)]
    )
    words = credentials.get_frequent_words(docs)
    assert words == ["erforderlich"]
    assert extract_secrets("Passwort: erforderlich") and not extract_secrets(
        "Passwort: erforderlich", words
    )


def test_rarest_word_below_entropy_threshold_is_not_flagged(spark):
    max_low_entropy_rank = (
        int(2 ** (credentials.MIN_BITS - guessing.MATCH_PENALTY_BITS)) - 1
    )
    synthetic_words = (
        "q" + "".join(letters) for letters in product(ascii_lowercase, repeat=4)
    )
    filler_words = islice(
        synthetic_words, max_low_entropy_rank - len(guessing.COMMON_WORDS) - 1
    )
    docs = create_documents_df(
        spark, [(1, " ".join([*filler_words, "unverzichtbar", "zweckdienlich"]))] * 3
    )
    words = credentials.get_frequent_words(docs)
    assert not extract_secrets("The password is unverzichtbar", words)
    assert extract_secrets("The password is zweckdienlich", [*words, "zweckdienlich"])


@pytest.mark.parametrize(
    ("value", "pieces"),
    [
        ("P@ssw0rd1987-06-21", [("word", "P@ssw0rd"), ("date", "1987-06-21")]),
        ("zxcvbnm7Kq", [("walk", "zxcvbnm"), ("random", "7Kq")]),
        ("dragondragondragon", [("word", "dragon"), ("repeat", "dragondragon")]),
        ("", []),
    ],
)
def test_segmentation(value, pieces):
    segments = guessing.EntropyEstimator().segment(value)
    assert [
        (segment.pattern, value[segment.start : segment.end]) for segment in segments
    ] == pieces


def test_entropy_is_minimum_over_all_segmentations():
    estimator = guessing.EntropyEstimator()
    rng = random.Random(0)

    def compute_segment_bits(value, start, end):
        matchers = (
            estimator._words,
            guessing._match_dates,
            guessing._match_keyboard_walks,
        )
        matches = [segment for matcher in matchers for segment in matcher(value, end)]
        costs = [segment.bits for segment in matches if segment.start == start]
        for period in range(1, min(start, end - start) + 1):
            if value[start:end] == value[start - period : end - period]:
                costs.append(math.log2(period) + 3)
        costs.append(sum(map(guessing._brute_force_bits, value[start:end])))
        return min(costs) + guessing.MATCH_PENALTY_BITS

    for _ in range(60):
        value = "".join(
            rng.choices(["love", "2001", "qwe", "ab", "ab", "aaa", "7", "!"], k=5)
        )
        min_bits = [0.0]
        for end in range(1, len(value) + 1):
            min_bits.append(
                min(
                    min_bits[start] + compute_segment_bits(value, start, end)
                    for start in range(end)
                )
            )
        assert estimator.bits(value) == pytest.approx(min_bits[-1])


def test_early_exit_agrees_with_full_entropy_estimate():
    # The long word has high entropy until its last letter completes the dictionary match.
    long_word = "unquestionablyoverlong"
    estimator = guessing.EntropyEstimator([long_word])
    rng = random.Random(0)
    parts = [
        long_word,
        "love",
        "2001-02-03",
        "qwertyuiop",
        "x7#Lq9!zR4-mW2_k" * 3,
        "a" * 40,
        "7",
    ]
    for _ in range(80):
        value = "".join(rng.choices(parts, k=rng.randrange(5)))
        bits = estimator.bits(value)
        assert estimator.costs_at_least(value, bits - 0.01)
        assert not estimator.costs_at_least(value, bits + 0.01)


def test_detects_very_long_secret_without_truncation():
    value = "".join(random.Random(0).choices("ghijklmnopGHIJKLMNOP", k=2_000_000))
    assert extract_secrets(f"pwd={value}") == [("credential", value)]


def test_document_secrets_counts_and_hashes_fixed_pattern_matches(spark, tmp_path):
    prefix = generate_text(1, 30_000) + " é😀 "
    rows = make_edge_case_documents() + [
        (1, f"{prefix}token={HEX} pwd=Xk7#pq!v9Zr"),
        (2, "pwd=" + "#" * 20_000),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.document_secrets(spark, str(tmp_path)).collect()
    offset = len(prefix)
    fixed_pattern_spans = (
        f"assign:{offset}:{offset + 30},hex:{offset + 6}:{offset + 30}"
    )
    all_spans = f"{fixed_pattern_spans},credential:{offset + 35}:{offset + 46}"
    assert len(results) == len(rows)
    assert {tuple(row[1:]) for row in results} == {
        (1, 0, 1, hashlib.sha256(fixed_pattern_spans.encode()).hexdigest(), all_spans),
        (0, 0, 0, hashlib.sha256().hexdigest(), ""),
    }


def test_redaction_replaces_only_secrets(spark):
    rows = [(1, f"é token={HEX}, {ACCESS_KEY}."), (2, None), (3, "clean")]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    redacted_df = credentials.redact_secrets(
        docs, credentials.SecretScanner(), length_col="n_chars"
    )
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(redacted_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, "é token=[SECRET], [SECRET].", 27),
        (2, None, -1),
        (3, "clean", -1),
    ]
    assert (
        credentials.find_secrets(
            create_documents_df(spark, []), credentials.SecretScanner()
        ).count()
        == 0
    )


def test_redacted_config_remains_valid_json(spark):
    docs = create_documents_df(
        spark, [(1, json.dumps({"user": "app", "password": "made-up-1"}))]
    )
    redacted_row = credentials.redact_secrets(docs, credentials.SecretScanner()).first()
    assert json.loads(redacted_row.text) == {
        "user": "app",
        "password": credentials.PLACEHOLDER,
    }
