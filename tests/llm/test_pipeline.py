"""End-to-end tests for the corpus pipeline. The secret and low-quality texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df
from weatherwork.llm import packing
from weatherwork.workspace import checkpoint_to_parquet

QUESTION = generate_text(500, 30)


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_tables(docs, labels):
        tables = {
            "documents": create_documents_df(spark, docs).selectExpr(
                "*", "bigint(length(text)) AS n_chars"
            ),
            "labels": create_df(spark, "doc_id long, quality int", labels),
            "benchmark": create_df(spark, "item_id long, text string", [(1, QUESTION)]),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_or_redacts_expected_documents(spark, data_folder):
    rows = [
        (n, generate_text(n, 80).replace(" ", "$$$ " if n < 15 else " "))
        for n in range(60)
    ]
    rows += [
        (100, generate_text(100, 2_000)),
        (101, generate_text(100, 2_000) + " more"),
        (102, generate_text(100, 2_000)),
    ]
    rows += [
        (103, f"{generate_text(103, 80)} {QUESTION}"),
        (104, f"{generate_text(104, 80)} password=made-up-1"),
    ]
    data_dir = data_folder(
        rows + make_edge_case_documents(), [(n, int(n >= 15)) for n in range(60)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    remaining_ids = {n for n, _ in rows}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == expected_dtypes
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [set(range(15)), {101, 102}, {103}, set()]
    redacted_row = docs_df.where("doc_id = 104").first()
    assert redacted_row.text == f"{generate_text(104, 80)} password=[SECRET]"
    assert redacted_row.n_chars == len(redacted_row.text)
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert packed_df.where("token_start = 0").count() == docs_df.count()


def test_output_is_sufficient_to_build_batches_of_redacted_text(spark, data_folder):
    prefix = f"{generate_text(1, 80)} password="
    packed_df = corpus_pipeline.run(spark, data_folder([(1, f"{prefix}made-up-1")], []))
    redacted_df = packing.tokenize(
        create_documents_df(spark, [(1, f"{prefix}[SECRET]")]), keep_tokens=True
    )
    (batch,) = packing.build_padded_batches(packed_df, pad_token=0).collect()
    assert batch.input_ids == [redacted_df.first().tokens]


def test_empty_corpus_returns_no_batches(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([], [])).count() == 0
