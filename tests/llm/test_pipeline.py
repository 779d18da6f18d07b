"""Tests for the corpus pipeline, using synthetic documents."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.samples import DOCUMENTS_SCHEMA, documents, generate_text
from tests.support import make_arrow_table, assert_rows_equal, collect_rows

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(i, generate_text(i)) for i in range(40)] + [
    (40, generate_text(40, 50_000))
]
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(i).upper().replace(" ", "!! ")) for i in range(20)
]
EMPTY_DOCS = [(200, None), (201, "")]
DUPLICATE_DOC = (300, generate_text(1).replace(" ", "\n", 1))
NEAR_DUPLICATE_DOC = (301, generate_text(2) + " besides")
CONTAMINATED_DOC = (302, f"{generate_text(302)} {BENCHMARK_ITEM}")
ROWS = [
    *CLEAN_DOCS,
    *LOW_QUALITY_DOCS,
    *EMPTY_DOCS,
    DUPLICATE_DOC,
    NEAR_DUPLICATE_DOC,
    CONTAMINATED_DOC,
    CLEAN_DOCS[0],
]

DROPPED_BY_STAGE = {
    "quality_classifier": LOW_QUALITY_DOCS + EMPTY_DOCS,
    "exact_dedup": [EMPTY_DOCS[1], DUPLICATE_DOC, CLEAN_DOCS[0]],
    "ngram_jaccard_join": [DUPLICATE_DOC, NEAR_DUPLICATE_DOC],
    "benchmark_decontamination": [CONTAMINATED_DOC],
}


def write_corpus_tables(data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    tables = {
        "documents": make_arrow_table(
            DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in doc_rows]
        ),
        "labels": make_arrow_table("doc_id BIGINT, quality INT", label_rows),
        "benchmark": make_arrow_table("item_id BIGINT, text STRING", benchmark_rows),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS[:30] + LOW_QUALITY_DOCS[:15]
    ]
    return write_corpus_tables(tmp_path, ROWS, labels, [(1, BENCHMARK_ITEM)])


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_each_stage_drops_only_expected_rows(spark, folder, name):
    docs_df = documents(spark, [*ROWS, (None, generate_text(400))])
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    expected = list(ROWS)
    for row in DROPPED_BY_STAGE[name]:
        expected.remove(row)
    assert tuple(filtered_df.columns) == DOCUMENT_COLUMNS
    assert_rows_equal(filtered_df.select("doc_id", "text"), expected)


def test_pipeline_packs_exactly_the_clean_documents(spark, folder, tokenizer):
    chunks_df = corpus_pipeline.run(spark, folder).selectExpr(
        "inline(arrays_zip(doc_ids, lengths))"
    )
    token_counts = dict(collect_rows(chunks_df.groupBy("doc_ids").sum("lengths")))
    assert token_counts == {
        doc_id: len(tokenizer.encode(text)) + 1 for doc_id, text in CLEAN_DOCS
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(tmp_path, [], [], [])
    ).isEmpty()
