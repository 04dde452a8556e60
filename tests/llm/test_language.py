from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from weatherwork.llm import language, queries

# Synthetic languages: two similar pairs that each differ by one syllable, and one unrelated language.
SYLLABLES = {
    "da": "sk je or en ud hv æg",
    "nb": "sk je or en ud hv øy",
    "es": "la do que ra mi co ño",
    "pt": "la do que ra mi co ão",
    "xx": "жи до ва ну",
}


def make_labelled_samples(first_id, n_per_language):
    languages = [lang for lang in SYLLABLES for _ in range(n_per_language)]
    return [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages, first_id)
    ]


def test_distinguishes_similar_languages_and_handles_edge_cases(spark):
    train_rows = make_labelled_samples(0, 30) + [
        (None, None, "zz"),
        (1, "123", "zz"),
        (2, "unlabelled", None),
    ]
    model = language.fit_language_model(
        create_documents_df(spark, train_rows + make_labelled_samples(0, 1)[:1] * 100)
    )
    assert [family.languages for family in model.families] == [
        ["da", "nb"],
        ["es", "pt"],
        ["xx"],
    ]

    held_out_rows = make_labelled_samples(1_000, 10)
    numeric_prefix_row = (2_000, "12 " * 50_000 + held_out_rows[0][1].upper(), "da")
    rows = [*held_out_rows, numeric_prefix_row]
    docs = create_documents_df(
        spark,
        [(n, text, "misleading") for n, text, _ in rows] + make_edge_case_documents(),
    )
    results = language.identify_languages(docs, model).collect()
    assert len(results) == len(rows) + len(make_edge_case_documents()) and all(
        0 <= r.score <= 1 for r in results
    )
    predicted = {row.doc_id: row.lang_pred for row in results}
    assert [predicted[n] for n, _, _ in rows] == [lang for _, _, lang in rows]
    assert {predicted[n] for n in (901, 902, 903)} == {"und"} and predicted[
        910
    ] in SYLLABLES


def test_empty_and_single_language_models(spark):
    docs = create_documents_df(spark, [(1, "words")])
    empty_model = language.fit_language_model(create_documents_df(spark, []))
    assert language.identify_languages(docs, empty_model).collect() == [(1, "und", 0.0)]
    assert (
        language.identify_languages(create_documents_df(spark, []), empty_model).count()
        == 0
    )
    single_language_model = language.fit_language_model(
        create_documents_df(spark, [(1, "ord", "da")])
    )
    assert (
        language.identify_languages(docs, single_language_model).first().lang_pred
        == "da"
    )


def test_held_out_accuracy(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).where("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 200
