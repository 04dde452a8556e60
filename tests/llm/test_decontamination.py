"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from weatherwork.llm import decontamination, queries

QUESTION = (
    "{a} walks {n} {u} to the market and {b} walks {m} {v} to the harbour. "
    "How much farther than {c} does {p} walk?"
)
ORIGINAL = {"a": "Maria", "b": "Tom", "c": "Tom", "p": "she", "n": "12", "m": "7"}
ORIGINAL |= {"u": "km", "v": "km"}
VARIANT = {
    "a": "Émile Roy",
    "b": "Ada",
    "c": "Ada",
    "p": "he",
    "n": "1,250.5",
    "m": "twenty-one",
}
VARIANT |= {"u": "miles", "v": "mile"}
ITEMS = [
    (1, QUESTION.format(**ORIGINAL)),
    (2, "Name the longest river that flows entirely underground."),
    (2, "Name the longest river that flows entirely underground."),
    (3, ", ".join(map(str, range(20)))),
    (4, "to the market"),
    (5, None),
    (None, ""),
]
CASES = {
    QUESTION.format(**ORIGINAL): [1],
    QUESTION.format(**ORIGINAL).upper().replace(" ", "\n "): [1],
    QUESTION.format(**VARIANT): [1],
    QUESTION.format(**VARIANT | {"v": "yards", "c": "Zoe"}): [],
    QUESTION.format(**VARIANT | {"a": "Ada"}): [],
    QUESTION.format(**VARIANT)
    .replace("market", "school")
    .replace("farther", "longer"): [],
    "name the longest river, that flows entirely underground": [2],
    ", ".join(map(str, range(20))): [3],
    ", ".join(map(str, range(50, 90))): [],
}


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def test_detects_verbatim_copies_and_consistent_variants(spark):
    prefixes = [generate_text(n, 50_000 if n == 2 else 20) for n in range(len(CASES))]
    rows = [
        (n, f"{prefixes[n]} {text} {generate_text(n, 9)}")
        for n, text in enumerate(CASES)
    ]
    split_item_rows = [
        (50, "name the longest river"),
        (51, "that flows entirely underground"),
    ] * 3
    docs = create_documents_df(
        spark, rows + split_item_rows + make_edge_case_documents()
    )
    docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    results = decontamination.find_contamination(
        docs, create_benchmark_df(spark, ITEMS)
    ).collect()
    assert len(results) == docs.count()
    contaminated_by_id = {row.doc_id: row for row in results if row.contaminated}
    expected = {n: item_ids for n, item_ids in enumerate(CASES.values()) if item_ids}
    assert {n: row.item_ids for n, row in contaminated_by_id.items()} == expected
    assert contaminated_by_id[2].n_verbatim == 0 < contaminated_by_id[2].n_templates


def test_items_sharing_a_template_are_matched_independently(spark):
    third_names = {1: "Maria", 2: "Zoe", 3: "Ida", 4: "Zoe"}
    benchmark_df = create_benchmark_df(
        spark,
        [(n, QUESTION.format(**ORIGINAL | {"c": third_names[n]})) for n in third_names],
    )
    names = ["Émile Roy", "Noor", "Ada"]
    rows = [
        (n, QUESTION.format(**VARIANT | {"c": name})) for n, name in enumerate(names)
    ]
    docs = create_documents_df(spark, rows)
    assert sorted(decontamination.find_contamination(docs, benchmark_df).collect()) == [
        (0, True, 0, 1, [1]),
        (1, True, 0, 1, [2, 3, 4]),
        (2, False, 0, 0, []),
    ]
    assert [
        row.doc_id
        for row in decontamination.drop_contaminated(docs, benchmark_df).collect()
    ] == [2]


def test_high_frequency_window_reports_all_matching_items(spark):
    shared_prefix = generate_text(1_000, 15)
    items = [(n, f"{shared_prefix} {generate_text(n, 20)}") for n in range(700)]
    docs = create_documents_df(spark, [(1, shared_prefix)])
    result_df = decontamination.find_contamination(
        docs, create_benchmark_df(spark, items)
    )
    assert result_df.collect() == [(1, True, 1, 1, list(range(700)))]


def test_match_spans_are_correct_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    text = f"😀 {generate_text(1, 200)} {ITEMS[1][1]} {generate_text(2, 200)}"
    docs = create_documents_df(spark, [(1, text)])
    matches_df = decontamination.find_template_matches(
        docs, create_benchmark_df(spark, ITEMS)
    )
    assert {text[row.start : row.end] + "." for row in matches_df.collect()} == {
        ITEMS[1][1]
    }


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    rows = [
        (doc_id, text) for doc_id in (1, None) for text in (ITEMS[1][1], "clean", None)
    ] * 2
    docs = create_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        docs, create_benchmark_df(spark, ITEMS)
    )
    assert clean_df.columns == docs.columns
    assert (
        sorted(row.text or "" for row in clean_df.collect()) == [""] * 4 + ["clean"] * 4
    )


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, ITEMS[0][1])])
    assert (
        decontamination.drop_contaminated(docs, create_benchmark_df(spark, [])).count()
        == 1
    )
    assert (
        decontamination.find_contamination(
            docs.limit(0), create_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )


def test_benchmark_leaks_flags_all_verbatim_matches_and_few_others(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, sf_dir, "documents").collect()
    items = queries.read_table(spark, sf_dir, "benchmark").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    contaminated_df = queries.benchmark_leaks(spark, sf_dir).where("contaminated")
    flagged_ids = {row.doc_id for row in contaminated_df.collect()}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
