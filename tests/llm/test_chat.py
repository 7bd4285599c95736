"""Tests for chat formatting: spans, history rewrite detection and lossless round trips. All turns are synthetic."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from filmlake.llm import chatml, queries
from filmlake.llm.chat import (
    format_conversations,
    parse_and_digest,
    render_incrementally,
)
from tests.llm.support import EDGE_CASE_TEXTS, sample, sha256
from tests.support import create_df, sort_rows, rows

CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
TURNS = [
    ("user", "hi"),
    ("assistant", "<think>hm</think>a b"),
    ("user", "a b"),
    ("assistant", "<think>so</think>bye"),
]
SPECIAL_TOKEN_STRATEGY = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "a", "%0A", "<|im_end|>", "<|im_start|>"])
).map("".join)


def compute_expected_digests(records):
    def sort_key(record):
        conv_id, turn, role, text = record
        return conv_id is None, conv_id, turn is None, turn, role or "", text or ""

    for conv_id, group in groupby(
        sorted(records, key=sort_key), lambda record: record[0]
    ):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), sha256(loss_text)


def extract_spans(rendering, spans):
    return [rendering.text[start:end] for start, end in spans]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | SPECIAL_TOKEN_STRATEGY, SPECIAL_TOKEN_STRATEGY)
    )
)
def test_arbitrary_turns_round_trip_and_cannot_inject_special_tokens(turns):
    rendering = render_incrementally(chatml.render, turns, {"assistant"})
    assert chatml.parse(rendering.text) == turns and rendering.text.count(
        "<|"
    ) == 2 * len(turns)
    assert [
        chatml.parse(turn_text)
        for turn_text in extract_spans(rendering, rendering.turn_spans)
    ] == [[turn] for turn in turns]
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert (
        list(map(chatml.unescape, extract_spans(rendering, rendering.loss_spans)))
        == assistant_texts
    )


def test_finds_spans_when_template_numbers_and_transforms_turns():
    def template(turns):
        return "<s>" + "".join(
            f"[{10**index} {role}] {text.upper()} a"
            for index, (role, text) in enumerate(turns)
        )

    rendering = render_incrementally(template, TURNS, {"user"})
    assert rendering.first_rewrite is None and extract_spans(
        rendering, rendering.loss_spans
    ) == ["HI", "A B"]
    assert extract_spans(rendering, rendering.turn_spans)[::2] == [
        "<s>[1 user] HI a",
        "[100 user] A B a",
    ]


def test_detects_template_that_drops_earlier_reasoning(spark):
    def template(turns):
        *earlier, last = (text for _, text in turns)
        return (
            "".join(f"({text.rpartition('</think>')[2]})" for text in earlier)
            + f"({last})"
        )

    conversation_df = create_df(
        spark,
        CONVERSATIONS_SCHEMA,
        [(1, index, *turn) for index, turn in enumerate(TURNS)],
    )
    (rendering,) = format_conversations(conversation_df, template).collect()
    assert (rendering.first_rewrite, rendering.turn_spans) == (2, None)
    assert extract_spans(rendering, rendering.loss_spans) == [
        "a b",
        "<think>so</think>bye",
    ]


def test_turn_dropped_by_template_has_no_loss_span():
    rendering = render_incrementally(
        lambda turns: chatml.render(turns[-2:]), TURNS, {"assistant"}
    )
    assert rendering.first_rewrite == 2 and extract_spans(
        rendering, rendering.loss_spans
    ) == [TURNS[-1][1]]


def test_sample_conversations_round_trip(spark):
    conversations_df = sample(spark, "conversations")
    assert rows(
        queries.conversation_digests(conversations_df), *DIGEST_COLUMNS
    ) == sort_rows(compute_expected_digests(conversations_df.collect()))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_formats_edge_case_rows_and_long_conversations_in_bounded_parts(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    records = [
        (1, index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        (2, None, "user", "last"),
        (2, 0, None, "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
    ]
    records += [
        (None, index // 3 * 1000, ("user", "assistant")[index % 2], str(index))
        for index in range(500)
    ]
    conversations_df = create_df(spark, CONVERSATIONS_SCHEMA, records).withColumns(
        {"part": lit("mine"), "position": lit(0)}
    )
    formatted_df = format_conversations(conversations_df.repartition(4), part_turns=7)
    assert rows(formatted_df.filter("conv_id IS NULL"), "part", "n_turns") == [
        *((part, 7) for part in range(71)),
        (71, 3),
    ]
    assert rows(parse_and_digest(formatted_df), *DIGEST_COLUMNS) == sort_rows(
        compute_expected_digests(records)
    )


def test_handles_empty_input(spark):
    assert (
        queries.conversation_digests(
            create_df(spark, CONVERSATIONS_SCHEMA, [])
        ).collect()
        == []
    )
