from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import (
    LEDGER,
    deduplicate,
    read_duplicate_groups,
    start_dedup_stream,
)
from tests.llm.samples import query_corpus, documents, generate_text
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    failing_commit,
    drop_last_checkpoint_commit,
    reopen_store,
)


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "new documents"
    source_dir.mkdir()
    return source_dir


def write_source_file(source_dir, name, rows):
    pq.write_table(
        make_arrow_table("doc_id BIGINT, text STRING", rows),
        source_dir / f"{name}.parquet",
    )


def run_dedup_stream(store, source_dir, **options):
    query = start_dedup_stream(reopen_store(store), str(source_dir), **options)
    query.awaitTermination()
    return query


def test_query_matches_reference_sql(spark, data):
    expected = query_corpus(data, queries.EXACT_DUPLICATES_SQL)
    assert_rows_equal(queries.exact_duplicates(spark, data), expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 300_000)
    groups = {
        "a b": [
            (3, "a b"),
            (2, "a \t\r\n b"),
            (4, "a\x0bb"),
            (3, "a b"),
            (None, "a b"),
        ],
        " a b": [(5, "\na b")],
        "A b": [(6, "A b")],
        "a b": [(7, "a b")],
        "": [(9, None), (8, "")],
        " ": [(10, "  "), (6, " ")],
        long_text: [(11, long_text), (12, long_text)],
        long_text + "!": [(13, long_text + "!")],
    }
    expected = []
    for text, rows in groups.items():
        ids, digest = {doc_id for doc_id, _ in rows} - {None}, sha256(
            text.encode()
        ).hexdigest()
        expected += [
            (doc_id, min(ids), len(ids), doc_id == min(ids), digest) for doc_id in ids
        ]
    docs_df = documents(spark, [row for rows in groups.values() for row in rows])
    assert_rows_equal(deduplicate(docs_df), expected)


def test_handles_empty_input(spark, store, source):
    assert deduplicate(documents(spark, [])).isEmpty()
    run_dedup_stream(store, source)
    assert read_duplicate_groups(reopen_store(store)).isEmpty()


def test_rocksdb_state_retains_first_document_across_restarts(store, source):
    write_source_file(source, "monday", [(5, "a"), (6, "b")])
    run_dedup_stream(store, source)
    drop_last_checkpoint_commit(store, "exact_dedup")
    write_source_file(source, "tuesday", [(1, "a"), (7, "c"), (8, "b")])
    with failing_commit():
        run_dedup_stream(store, source)
    progress = run_dedup_stream(store, source).lastProgress

    [state] = progress.stateOperators
    assert progress.numInputRows == 3
    assert state.numRowsTotal == 3 and "rocksdbSstFileSize" in state.customMetrics
    ledger_df = reopen_store(store).read(LEDGER).select("doc_id", "first_id")
    assert_rows_equal(ledger_df, [(5, 5), (6, 6), (1, 5), (7, 7), (8, 6)])
    groups_df = read_duplicate_groups(reopen_store(store)).select("doc_id", "keep_id")
    assert_rows_equal(groups_df, [(1, 1), (5, 1), (6, 6), (7, 7), (8, 6)])


def test_hash_collisions_do_not_merge_distinct_documents(store, source):
    for batch in range(2):
        write_source_file(
            source, batch, [(100 * batch + i, "x" * i) for i in range(60)]
        )
    run_dedup_stream(store, source, digest_digits=1, bytes_per_batch=1)
    assert_rows_equal(
        read_duplicate_groups(reopen_store(store)).select(
            "doc_id", "keep_id", "group_size"
        ),
        [(100 * batch + i, i, 2) for batch in range(2) for i in range(60)],
    )


def test_stream_fails_when_hash_match_cannot_be_verified(store, source):
    write_source_file(source, "monday", [(1, "a")])
    run_dedup_stream(store, source)
    (source / "monday.parquet").unlink()
    write_source_file(source, "tuesday", [(2, "a")])
    with pytest.raises(StreamingQueryException, match="copy of document 2 is missing"):
        run_dedup_stream(store, source)
