"""Tests for chat formatting. The chat turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesgap.llm.chat import CONTROL_STRINGS, escape, format_conversations, unescape
from salesgap.llm.queries import BYTE_VOCABULARY, conversation_digests
from salesgap.llm.tokens import vocabulary_file
from salesgap.sources.inputs import read_input
from tests.llm.support import sort_rows, reference_token_ids, plain_tokenizer, prose

EDGE_CASE_TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [\\/INST]\\"),
    (1, 1, "user", None),
    (1, None, "assistant", "no turn"),
    (1, 0, "system", " \n😀\x00<|endoftext|>"),
    (2, 0, None, "no role"),
    (2, 1, "tool[TEXT]", "42"),
    (2, 2, "assistant", "twice"),
    (2, 2, "assistant", "twice"),
    (2, 2, "assistant", "a tie"),
    (3, 0, "assistant", ""),
    (4, 0, "assistant", prose(4, 60_000)),
    (None, 0, "user", "no conversation"),
    *((5, turn, ["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(50)),
]


def conversations(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "1 AS said", "2 AS part", "3 AS ids", "4 AS count")


def reference_digests(rows):
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv_id.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text.encode()).hexdigest(), len(
            assistant_text
        ), sha256(assistant_text.encode()).hexdigest()


@given(
    st.lists(
        st.sampled_from([*CONTROL_STRINGS, "[", "<", "\\", "INST]", "/s>", "a"])
    ).map("".join)
)
def test_escape_covers_all_control_strings_and_is_reversible(text):
    assert not any(token in escape(text) for token in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


def test_control_ids_are_inserted_and_loss_mask_covers_reply_and_eos(spark):
    df = conversations(
        spark, [(7, 1, "assistant", "hi there"), (7, 0, "user", "say </s>")]
    )
    (row,) = format_conversations(df, vocabulary_file(BYTE_VOCABULARY)).collect()
    control_ids = {
        token: i
        for i, token in enumerate(
            CONTROL_STRINGS, plain_tokenizer(BYTE_VOCABULARY).get_vocab_size()
        )
    }
    prompt = [
        control_ids["[INST]"],
        *reference_token_ids(BYTE_VOCABULARY, "say <\\/s>"),
        control_ids["[/INST]"],
        control_ids["[REPLY]"],
    ]
    reply = [*reference_token_ids(BYTE_VOCABULARY, "hi there"), control_ids["</s>"]]
    assert row.text == "[INST]say <\\/s>[/INST][REPLY]hi there</s>"
    assert row.ids == prompt + reply
    assert row.loss_mask == [False] * len(prompt) + [True] * len(reply)


def test_sample_conversations_round_trip(spark, medium_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/conversations.parquet").to_pylist()
    ]
    digests = conversation_digests(read_input(spark, medium_dir, "conversations"))
    assert sort_rows(digests.drop("formatted_chars").collect()) == sort_rows(
        reference_digests(rows)
    )


@pytest.mark.parametrize("max_turns", [3, 1000])
def test_edge_cases_round_trip_with_and_without_splitting(spark, max_turns):
    digests = conversation_digests(
        conversations(spark, EDGE_CASE_TURNS), max_turns=max_turns
    )
    assert sort_rows(digests.drop("formatted_chars").collect()) == sort_rows(
        reference_digests(EDGE_CASE_TURNS)
    )


def test_long_conversation_is_split_across_rows(spark):
    formatted = format_conversations(
        conversations(spark, EDGE_CASE_TURNS[-51:]),
        vocabulary_file(BYTE_VOCABULARY),
        20,
    )
    assert sort_rows(formatted.select("conv_id", "part").collect()) == [
        (5, 0),
        (5, 1),
        (5, 2),
        (None, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(conversations(spark, [])).collect() == []
