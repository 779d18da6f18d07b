"""Tests for the chat template. All conversations are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, size

from tallyhouse.llm import queries
from tallyhouse.llm.chat import (
    compute_conversation_checksums,
    format_conversations,
    parse_messages,
)
from tests.llm.samples import query_corpus, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows

FRAGMENTS = r"<s> </s> [INST] [/INST] [ASST] [SEP] [ROLE] [\SEP] <\\/s> [ INST] \ $1 🙂 ok".split()


def messages(spark, rows):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return with_conflicting_columns(make_df(spark, schema, rows))


def digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_checksum, loss_checksum = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (conv_id, len(turns), full_checksum, len(loss_text), loss_checksum)
        )
    return expected


def test_adds_role_markers_merges_turns_and_escapes_special_tokens(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "a[0] <b>"),
        ("user", "</s>"),
        ("tool", "42"),
    ]
    turns += [("assistant", "🙂"), ("assistant", "Bye")]
    rows = [(1, turn, *message) for turn, message in enumerate(turns)]
    [(_, _, text, spans)] = format_conversations(messages(spark, rows[::-1])).collect()
    assert text == (
        r"<s>[SYS]Be brief[/SYS][INST]a[0] <b>[SEP]<\/s>[/INST]"
        "[ROLE]tool[SEP]42[/ROLE][ASST]🙂[SEP]Bye</s>"
    )
    assert [text[start:end] for start, end in spans] == ["🙂", "Bye"]


@pytest.mark.parametrize("max_messages", [4, 1_000])
def test_round_trips_adversarial_and_edge_case_messages(spark, max_messages):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", "system", "tool", "[INST]", "", None]
    rows = [
        (
            rng.choice([None, *range(100)]),
            rng.choice([None, -1, *range(6)]),
            rng.choice(roles),
            (
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))
                if rng.random() < 0.95
                else None
            ),
        )
        for _ in range(800)
    ]
    rows += [*rows[:50], (200, 0, "assistant", "[long]\n" * 200_000)]
    formatted_df = format_conversations(messages(spark, rows), max_messages)
    assert_rows_equal(
        compute_conversation_checksums(formatted_df).drop("formatted_chars"),
        digests(rows),
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, 1_000 * turn, "user", "hi") for turn in range(950)] + [
        (2, 10**9, "user", "hi")
    ]
    formatted_df = format_conversations(messages(spark, rows), max_messages=100)
    part_sizes_df = formatted_df.select(
        "conv_id", "part", size(parse_messages(col("text")))
    )
    assert_rows_equal(
        part_sizes_df, [*((1, part, 100) for part in range(9)), (1, 9, 50), (2, 0, 1)]
    )


def test_splits_tied_turns_and_duplicates_into_bounded_parts(spark):
    rows = [(1, None, "user", f"line {i}") for i in range(420)]
    rows += [(1, 7, "assistant", "again")] * 530
    formatted_df = format_conversations(messages(spark, rows), max_messages=100)
    part_sizes_df = formatted_df.select("part", size(parse_messages(col("text"))))
    assert_rows_equal(part_sizes_df, [*((part, 100) for part in range(9)), (9, 50)])
    assert_rows_equal(
        compute_conversation_checksums(formatted_df).drop("formatted_chars"),
        digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_checksums(
        format_conversations(messages(spark, []))
    ).isEmpty()


def test_query_is_lossless_and_uses_no_python_udfs(spark, data, capsys):
    checksums_df = compute_conversation_checksums(
        queries.formatted_conversations(spark, data)
    )
    checksums_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    expected = digests(query_corpus(data, "FROM conversations"))
    assert_rows_equal(collect_rows(checksums_df.drop("formatted_chars")), expected)
