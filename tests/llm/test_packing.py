import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import PackingPattern, pack_sequences, plan_packing_patterns
from tests.llm.samples import query_corpus, documents, generate_text
from tests.support import assert_rows_equal


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_packs_every_chunk_with_bounded_pattern_count(histogram):
    patterns = plan_packing_patterns(histogram, 32)
    packed_counts = Counter()
    for lengths, num_sequences in patterns:
        assert sum(lengths) <= 32
        for length in lengths:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_plan_fills_shortest_sequences_first():
    assert plan_packing_patterns({7: 2, 6: 3, 2: 3}, 10) == [
        PackingPattern((7,), 2),
        PackingPattern((6, 2), 3),
    ]
    assert plan_packing_patterns({3: 7}, 10) == [
        PackingPattern((3, 3, 3), 2),
        PackingPattern((3,), 1),
    ]
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_packing_patterns({11: 1}, 10)


def test_query_packs_every_token_once_with_little_padding(spark, data, tokenizer):
    rows = query_corpus(data, "SELECT doc_id, text FROM documents")
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in rows
    }
    chunks = queries.packed_pieces(spark, data).collect()

    tokens_per_doc = Counter()
    tokens_per_seq = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_per_doc[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        tokens_per_doc[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == tokens_per_seq[chunk.sequence_id]
        tokens_per_seq[chunk.sequence_id] += chunk.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(tokens_per_seq) == list(range(len(tokens_per_seq)))
        and max(tokens_per_seq.values()) == 1_024
    )
    assert tokens_per_seq.total() > 0.99 * 1_024 * len(tokens_per_seq)


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, id_bytes):
    texts = [
        None,
        "",
        " the" * 63,
        " the" * 64,
        "🙂 <|endoftext|>",
        "x" * 50_000,
        generate_text(0, 30_000),
    ]
    rows = [*enumerate(texts), (None, "No id."), (9, "Twice."), (9, "Twice.")]
    packed_df = pack_sequences(
        documents(spark, rows), sequence_length=64, id_bytes=id_bytes
    )

    actual = defaultdict(list)
    expected = defaultdict(list)
    for sequence in packed_df.collect():
        token_ids = np.frombuffer(sequence.input_ids, f"<u{id_bytes}")
        *chunks, padding = np.split(token_ids, np.cumsum(sequence.lengths))
        assert len(padding) == 64 - sequence.n_tokens and not padding.any()
        for doc_id, start, chunk in zip(sequence.doc_ids, sequence.starts, chunks):
            actual[doc_id] += enumerate(chunk.tolist(), start)
    for doc_id, text in rows:
        expected[doc_id] += enumerate([*tokenizer.encode(text or "").ids, 0])
    assert actual.keys() == expected.keys()
    assert all(
        sorted(actual[doc_id]) == sorted(expected[doc_id]) for doc_id in expected
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "same length") for doc_id in range(500)])
    first_df, second_df = (
        pack_sequences(docs_df.repartition(n), sequence_length=30) for n in (1, 5)
    )
    assert first_df.count() == 50
    assert_rows_equal(
        first_df.selectExpr("string(struct(*))"),
        second_df.selectExpr("string(struct(*))"),
    )


def test_handles_empty_input(spark):
    assert pack_sequences(documents(spark, [])).isEmpty()
