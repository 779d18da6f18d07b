"""Tests for executor memory overhead: Python workers and the Arrow batches sent to them.

All test texts are synthetic.
"""

import re
import tracemalloc
from collections import deque
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tallyhouse.llm import stages
from tallyhouse.llm.batches import MEBIBYTE
from tallyhouse.llm.corpus import materialize_large_table
from tallyhouse.llm.decontamination import ContaminationConfig, _find_benchmark_matches
from tallyhouse.llm.incidence import _iter_stripe_cells
from tallyhouse.llm.quality import CoTrainingConfig, filter_by_quality
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def bulky(spark):
    """Return 30 MB of text in one partition; the last document exceeds the batch size."""
    length_expr = "if(id < 250, 100000, 5000000)"
    return spark.range(0, 251, 1, 1).selectExpr(
        "id AS doc_id",
        f"repeat('x', {length_expr}) AS text",
        "'en' AS lang",
        "'web' AS source",
        f"{length_expr} AS n_chars",
    )


def collect_python_input_sizes(docs_df):
    """Return each text's length in the Python worker and whether its batch exceeded 10 MB."""
    max_batch_bytes = 10 * MEBIBYTE

    def measure_batches(batches):
        for batch in batches:
            lengths = [len(text) for text in batch["text"].to_pylist()]
            columns = [
                batch["doc_id"],
                lengths,
                [batch.nbytes > max_batch_bytes] * len(batch),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_chars", "oversized"])

    return docs_df.mapInArrow(
        measure_batches, "doc_id BIGINT, n_chars BIGINT, oversized BOOLEAN"
    )


def test_quality_filter_classifies_each_row_in_single_python_operator(spark, capsys):
    spam_text = "BUY!! NOW!! " * 40
    good_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(20)]
    bad_rows = [(doc_id, spam_text) for doc_id in range(20, 40)]
    labels_df = make_df(
        spark, "doc_id BIGINT, quality INT", [(n, int(n < 20)) for n in range(40)]
    )
    good_rows += [
        (50, generate_text(50, 300_000)),
        (51, generate_text(51)),
        (None, generate_text(52)),
        good_rows[1],
    ]
    bad_rows += [(51, spam_text), (None, spam_text), (53, None), (54, " \n")]

    filtered_df = filter_by_quality(
        documents(spark, good_rows + bad_rows), labels_df, CoTrainingConfig(exchanges=1)
    )
    filtered_df.explain()
    assert len(re.findall(r"MapIn\w+|EvalPython", capsys.readouterr().out)) == 1
    assert_rows_equal(filtered_df, documents(spark, good_rows))


def test_materialization_uses_small_batches_without_truncating_text(bulky):
    assert_rows_equal(
        materialize_large_table(collect_python_input_sizes(bulky)),
        bulky.selectExpr("doc_id", "n_chars", "false"),
    )


def test_decontamination_stage_uses_small_batches(spark, bulky, monkeypatch):
    monkeypatch.setattr(stages, "read_corpus_table", lambda *_: None)
    monkeypatch.setattr(
        stages,
        "benchmark_matches",
        lambda docs_df, _: collect_python_input_sizes(docs_df).filter("oversized"),
    )
    assert stages.drop_contaminated(spark, bulky, "unused").count() == bulky.count()


@pytest.mark.parametrize(
    "task",
    [
        partial(_iter_stripe_cells, 5, 10, 60 * MEBIBYTE),
        partial(
            _find_benchmark_matches,
            SimpleNamespace(value=[(1, generate_text(900, 30))]),
            ContaminationConfig(),
        ),
    ],
    ids=["shingles", "leaks"],
)
def test_task_releases_memory_between_batches(task):
    texts = [generate_text(seed, 500) for seed in range(400)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})

    def measure_peak_bytes(batches):
        tracemalloc.start()
        try:
            deque(task(batches), maxlen=0)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Discard the first run as a warm-up, since it also imports modules.
    _, one_batch_peak, three_batch_peak = (
        measure_peak_bytes([batch] * count) for count in (1, 1, 3)
    )
    assert three_batch_peak < 1.05 * one_batch_peak
