"""Exact round-trip tests for chat formatting. All turns here are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.__main__ import main
from shoptrail.llm.chat import (
    ChatCodec,
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    decode_chats,
    concat_segments,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, make_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = ChatTemplate().controls
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*CONTROL_TOKENS, "\\", "[", "<", "s>", "INST]", "<\\", "/", " ok ", "é"]
    ),
    max_size=8,
).map("".join)


@pytest.fixture(scope="module")
def codec(ranks) -> ChatCodec:
    return ChatCodec(ranks, ChatTemplate())


def compute_digests(rows: list[tuple]) -> list[tuple]:
    conversations, results = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, unsorted_turns in conversations.items():
        turns = [row[2:] for row in sorted(unsorted_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        results.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash)
        )
    return sort_rows(results)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_text_and_roles_cannot_inject_control_tokens(codec, turns):
    encoded = concat_segments(
        [segment for turn in turns for segment in codec.segments(*turn)]
    )
    assert [tuple(turn.values()) for turn in codec.parse(encoded["input_ids"])] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert codec.loss_text(*encoded.values()) == assistant_text
    assert not any(
        token in codec.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )


def test_template_layout_and_loss_mask_with_closing_token(ranks):
    codec = ChatCodec(ranks, ChatTemplate(learn_closing=True))
    segments = [*codec.segments("user", "a\\b"), *codec.segments("assistant", "</s>")]
    ids, mask = concat_segments(segments).values()
    assert codec.render(ids) == r"[INST]a\b[/INST]<s><\/s></s>"
    assert codec.render(ids[mask]) == r"<\/s></s>"
    assert np.count_nonzero(ids > max(ranks.values())) == 4


def test_long_whitespace_run_round_trips(codec):
    text = " " * 1_200_000 + "[INST] end"
    assert (
        codec.loss_text(*concat_segments(codec.segments("assistant", text)).values())
        == text
    )


def test_long_and_short_text_paths_produce_same_ids(codec, monkeypatch):
    text = "".join(filter(None, EDGE_CASE_TEXTS)) + generate_text(1, 500)
    expected_segments = codec.segments("user", text)
    monkeypatch.setattr("shoptrail.llm.chat._MAX_MATCHED_CHARS", 0)
    assert codec.segments("user", text) == expected_segments


def test_edge_case_and_large_conversations_round_trip(spark, ranks):
    roles = ["user", "assistant", None, "tool"]
    rows = [
        *[(1, n, roles[n % 4], text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        *[(2, n - 50, roles[n % 2], f"turn {n} [INST]") for n in range(300)],
        *[
            (3, 0, "assistant", "same"),
            (3, 0, "assistant", "same"),
            (3, 0, "user", "tie"),
        ],
        *[(3, None, "assistant", "[\\"), (3, None, "assistant", "INST]")],
        (None, None, None, None),
        (None, 2**63 - 1, "assistant", generate_text(1, 60_000)),
        *[
            (10 + row["conv_id"], *list(row.values())[1:])
            for row in read_sample_rows("conversations")
        ],
    ]
    turns_df = with_conflicting_columns(
        make_dataframe(spark, TURNS_SCHEMA, rows).repartition(3)
    )
    sequences_df = format_chats(turns_df, ranks, section_turns=40, part_tokens=200)
    assert sequences_df.filter("conv_id = 2").select("section").distinct().count() > 5
    actual_rows = compute_chat_digests(decode_chats(sequences_df, ranks)).collect()
    assert sort_rows(row[:5] for row in actual_rows) == compute_digests(rows)
    assert all(row.formatted_chars > row.loss_chars for row in actual_rows)


def test_empty_input(spark, ranks):
    sequences_df = format_chats(make_dataframe(spark, TURNS_SCHEMA, []), ranks)
    assert compute_chat_digests(decode_chats(sequences_df, ranks)).count() == 0


def test_cli_saves_one_sequence_per_conversation(spark, output_dir):
    main(["chat_sequences", "--data", get_data_dir("sf0.001"), "--save", output_dir])
    saved_ids = [row.conv_id for row in spark.read.parquet(output_dir).collect()]
    input_ids = {row["conv_id"] for row in read_sample_rows("conversations", "sf0.001")}
    assert sorted(saved_ids) == sorted(input_ids)
