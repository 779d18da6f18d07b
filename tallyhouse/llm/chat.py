"""Format conversations for chat training using only native Spark expressions.

The template is::

    <s>[SYS]text[/SYS][INST]text[SEP]text[/INST][ASST]text</s>[ROLE]tool[SEP]text[/ROLE]

Consecutive messages with the same role are merged into one turn, separated by ``[SEP]``. A control
token within message text is escaped by inserting a backslash after its first character, in addition
to any backslashes already there. Nothing else is changed, so ``parse_messages`` recovers every
message exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tallyhouse.llm.corpus import text_of
from tallyhouse.operators.ordered import with_running_aggregates
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import materialize_to_parquet

ASSISTANT = "assistant"

# Control tokens that start a conversation, separate messages and delimit turns.
_BOS_TOKEN = "<s>"
_SEP_TOKEN = "[SEP]"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ASST]", "</s>"),
}
_DEFAULT_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")

_OPENERS, _CLOSERS = zip(*_ROLE_DELIMITERS.values(), _DEFAULT_ROLE_DELIMITERS)
_TURNS_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def format_conversations(messages: DataFrame, max_messages: int = 1_000) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, loss_spans``.

    ``loss_spans`` are the zero-based, end-exclusive code point ranges of the assistant's messages.

    Messages are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form a single
    conversation.

    A conversation is returned as part 0 unless it has more than ``max_messages`` messages. Longer
    ones are split into consecutive parts of that size, even across ties and duplicates, so that no
    task collects an unbounded group.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be positive")
    normalized = messages.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        text_of("role"),
        text_of("text"),
    )
    sorted_messages = sort_array(collect_list(struct("turn", "role", "text")))
    # Repartition first, since map-side aggregation would not reduce the shuffle size.
    parts = _assign_parts(normalized, max_messages).repartition("conv_id", "part")
    return (
        parts.groupBy("conv_id", "part")
        .agg(
            flatten(
                transform(_merge_into_turns(sorted_messages), _render_turn_fragments)
            ).alias("fragments")
        )
        .select(
            "conv_id",
            "part",
            concat(lit(_BOS_TOKEN), array_join("fragments.text", "")).alias("text"),
            _compute_loss_spans(col("fragments")).alias("loss_spans"),
        )
    )


def parse_messages(text: Column) -> Column:
    """Parse formatted ``text`` back into an array of ``role, text`` structs."""

    def build_messages(role: Column, texts: Column) -> Column:
        return transform(
            texts,
            lambda escaped: struct(
                role.alias("role"), _unescape_control_tokens(escaped).alias("text")
            ),
        )

    def parse_turn(turn: Column) -> Column:
        body = regexp_replace(turn, _regex_alternation(_BOS_TOKEN, *_OPENERS), "")
        fields = split(body, _regex_alternation(_SEP_TOKEN))
        result = build_messages(
            _unescape_control_tokens(fields[0]), F.slice(fields, 2, size(fields))
        )
        for role, (opener, _) in _ROLE_DELIMITERS.items():
            result = when(
                turn.contains(opener), build_messages(lit(role), fields)
            ).otherwise(result)
        return result

    turns = F.filter(
        split(text, _regex_alternation(*_CLOSERS)), lambda turn: turn != ""
    )
    return flatten(transform(turns, parse_turn))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return _unescape_control_tokens(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def compute_conversation_checksums(formatted: DataFrame) -> DataFrame:
    """Compute audit checksums of the content parsed back from formatted conversations.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. Each
    message counts as a turn and is hashed as its role and text, each followed by a line feed.
    SHA-256 digests of separate parts cannot be merged, so unlike in formatting, each conversation
    is collected into a single value.
    """

    def serialize_message(message: Column) -> Column:
        return concat(message["role"], lit("\n"), message["text"], lit("\n"))

    parts = formatted.withColumn("messages", parse_messages(col("text"))).select(
        "conv_id",
        "part",
        size("messages").alias("n_turns"),
        length("text").alias("chars"),
        array_join(transform("messages", serialize_message), "").alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        expr("sum(n_turns) AS n_turns"),
        expr("sum(chars) AS formatted_chars"),
        expr("sort_array(collect_list(struct(part, turns, loss))) AS parts"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _assign_parts(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add a ``part`` column. Only conversations that exceed ``max_messages`` are ranked."""
    messages = messages.withColumn("key", expr("coalesce(string(conv_id), '')"))
    oversized_keys = materialize_to_parquet(
        messages.groupBy("key")
        .count()
        .filter(f"count > {max_messages:d}")
        .select("key")
    )
    if oversized_keys.isEmpty():
        return messages.withColumn("part", expr("0L"))
    within_limit, oversized = (
        lookup_join(messages, oversized_keys, ["key"], spread_by="text", how=how)
        for how in ("left_anti", "left_semi")
    )
    return within_limit.withColumn("part", expr("0L")).unionByName(
        _chunk_messages(oversized, max_messages)
    )


def _chunk_messages(messages: DataFrame, chunk_size: int) -> DataFrame:
    """Split conversations into parts of ``chunk_size`` messages, ranking duplicates as one row."""
    sort_columns = ["key", "turn", "role", "text"]
    # The rows are distinct and fully sorted, so their IDs are deterministic across task retries.
    indexed = materialize_to_parquet(
        messages.groupBy(*messages.columns)
        .agg(expr("count(*) AS copies"))
        .orderBy(*sort_columns)
        .withColumn("place", monotonically_increasing_id())
    )
    ranked = with_running_aggregates(
        indexed, ["key"], ["place"], sums={"until": "copies"}
    )
    part_expr = f"explode(sequence((until - copies) DIV {chunk_size:d}, (until - 1) DIV {chunk_size:d}))"
    copies_in_part = f"least(until, (part + 1) * {chunk_size:d}) - greatest(until - copies, part * {chunk_size:d})"
    return (
        ranked.withColumn("part", expr(part_expr))
        .repartition("key", "part")
        .withColumn("copy", expr(f"explode(sequence(1, {copies_in_part}))"))
        .select(*messages.columns, "part")
    )


def _merge_into_turns(messages: Column) -> Column:
    """Merge consecutive same-role messages into turns, each with a role and its escaped texts."""

    def append_message(turns: Column, message: Column) -> Column:
        last_turn = try_element_at(turns, lit(-1))
        is_same_role = last_turn["role"].eqNullSafe(message["role"])
        texts = array_append(
            when(is_same_role, last_turn["texts"]).otherwise(array()),
            _escape_control_tokens(message["text"]),
        )
        completed_turns = F.slice(turns, 1, size(turns) - is_same_role.cast("int"))
        turn = struct(message["role"].alias("role"), texts.alias("texts"))
        return array_append(completed_turns, turn)

    return aggregate(messages, array().cast(_TURNS_TYPE), append_message)


def _render_turn_fragments(turn: Column) -> Column:
    """Render a turn as text fragments, with ``learned`` marking those included in the loss."""
    role = turn["role"]

    def build_fragment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("learned"))

    opener = concat(
        lit(_DEFAULT_ROLE_DELIMITERS[0]), _escape_control_tokens(role), lit(_SEP_TOKEN)
    )
    closer = lit(_DEFAULT_ROLE_DELIMITERS[1])
    for role_name, delimiters in _ROLE_DELIMITERS.items():
        opener = when(role == role_name, delimiters[0]).otherwise(opener)
        closer = when(role == role_name, delimiters[1]).otherwise(closer)

    def render_message(text: Column, index: Column) -> Column:
        prefix = when(index == 0, opener).otherwise(_SEP_TOKEN)
        return array(build_fragment(prefix), build_fragment(text, role == ASSISTANT))

    return array_append(
        flatten(transform(turn["texts"], render_message)), build_fragment(closer)
    )


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        end = acc["at"] + length(fragment["text"])
        span = struct(acc["at"].alias("start"), end.alias("end"))
        extended_spans = array_append(acc["spans"], span)
        spans = when(fragment["learned"], extended_spans).otherwise(acc["spans"])
        return struct(end.alias("at"), spans.alias("spans"))

    initial_state = struct(lit(len(_BOS_TOKEN)), array()).cast(
        f"STRUCT<at: INT, spans: {_SPANS_TYPE}>"
    )
    return aggregate(
        fragments, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )


def _regex_alternation(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


def _control_token_pattern(escape_pattern: str) -> str:
    """Build a regex for the first character of a control token, followed by ``escape_pattern``.

    The token matches regardless of how many times it has been escaped.
    """
    tokens = (_BOS_TOKEN, _SEP_TOKEN, *_OPENERS, *_CLOSERS)
    suffix_pattern = "|".join(
        rf"(?<={re.escape(token[0])})\\*{re.escape(token[1:])}" for token in tokens
    )
    return rf"([<\[])(?={suffix_pattern}){escape_pattern}"


def _escape_control_tokens(text: Column) -> Column:
    return regexp_replace(text, _control_token_pattern(""), r"$1\\")


def _unescape_control_tokens(text: Column) -> Column:
    return regexp_replace(text, _control_token_pattern(r"\\"), "$1")
