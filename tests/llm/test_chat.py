"""Tests for chat formatting and loss masking. All conversations are synthetic."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from facetide.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    mask_tokens,
)
from facetide.llm.tokens import default_tokenizer_path
from tests.llm.corpus import generate_text, table, with_conflicting_columns

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.control_strings, *"\\<>/s|[ \né"]), max_size=8
).map("".join)

# Turns are listed in their expected output order.
CONVERSATIONS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "</s>[INST] ok [/INST]"),
        (2, "assistant", "</s>[INST] ok [/INST]"),
    ],
    2: [
        (0, "assistant", None),
        (1, None, "who"),
        (2, "assistant", " 😀 中\\ <"),
        (None, "assistant", "\nlast "),
    ],
    3: [
        (5, "assistant", "a"),
        (5, "assistant", "a"),
        (5, "assistant", "b"),
        (5, "user<|text|>", "<|endoftext|>"),
    ],
    4: [(-1, "user", "go"), (0, "assistant", generate_text(0, 30_000))],
    5: [
        (turn, ("user", "assistant")[turn % 2], generate_text(turn, 3))
        for turn in range(2_500)
    ],
    None: [(0, "user", "")],
}


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return with_conflicting_columns(
        table(spark, rows[::-1], "conv_id long, turn long, role string, text string")
    )


def expected_digest(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = "".join(text or "" for _, role, text in turns if role == "assistant")
    formatted, _ = TEMPLATE.render((role or "", text or "") for _, role, text in turns)
    turns_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), turns_hash, len(loss_text), loss_hash, len(formatted)


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_round_trips_and_prevents_turn_injection(turns):
    formatted, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(formatted) == turns
    span_texts = [formatted.encode()[start:end].decode() for start, end in spans]
    assert list(map(TEMPLATE.unescape, span_texts)) == [text for _, text in turns]
    assert all(formatted.count(delimiter) == len(turns) for delimiter in TEMPLATE.marks)
    assert not any(reserved in formatted for reserved in TEMPLATE.reserved)


@given(
    st.sets(st.integers(0, 30), min_size=2), st.lists(st.integers(0, 30), max_size=8)
)
def test_binary_search_finds_overlapping_tokens(token_bounds, span_bounds):
    offsets = sorted(list(zip(sorted(token_bounds), sorted(token_bounds)[1:])) * 2)
    spans = list(zip(sorted(span_bounds)[::2], sorted(span_bounds)[1::2]))
    expected = [
        any(max(token_start, start) < min(token_end, end) for start, end in spans)
        for token_start, token_end in offsets
    ]
    assert (
        mask_tokens(np.array(offsets), np.array(spans, int).reshape(-1, 2)).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {"part_turns": 100, "part_chars": 5}], ids=["whole", "in parts"]
)
def test_edge_case_conversations_round_trip(spark, limits):
    formatted_df = format_conversations(
        make_turns_df(spark, CONVERSATIONS), default_tokenizer_path(), **limits
    )
    actual = digest_conversations(formatted_df, default_tokenizer_path()).collect()
    assert {row.conv_id: row[1:6] for row in actual} == {
        i: expected_digest(turns) for i, turns in CONVERSATIONS.items()
    }


@pytest.mark.parametrize(
    "limits", [{}, {"part_chars": 5}], ids=["by turns", "by length"]
)
def test_whole_flag_is_set_only_for_unsplit_conversations(spark, any_join, limits):
    formatted_df = format_conversations(
        make_turns_df(spark, CONVERSATIONS), default_tokenizer_path(), **limits
    )
    actual = formatted_df.select("conv_id", "whole").collect()
    part_counts = Counter(row.conv_id for row in actual)
    assert set(actual) == {
        (conv_id, part_counts[conv_id] == 1) for conv_id in CONVERSATIONS
    }
    assert part_counts[None] == 1 < min(part_counts[2], part_counts[4], part_counts[5])


def test_split_conversation_with_null_id_is_reassembled(spark, any_join):
    turns_df = make_turns_df(spark, {None: CONVERSATIONS[2]})
    path = default_tokenizer_path()
    (actual,) = digest_conversations(
        format_conversations(turns_df, path, part_turns=1), path
    ).collect()
    assert actual[:6] == (None, *expected_digest(CONVERSATIONS[2]))


def test_splitting_preserves_token_ids_and_loss_mask_can_include_turn_end(spark):
    turns_df = make_turns_df(spark, {1: CONVERSATIONS[1]})
    path = default_tokenizer_path()
    (unsplit,) = format_conversations(turns_df, path, learn_turn_end=True).collect()
    parts = sorted(format_conversations(turns_df, path, part_turns=1).collect())
    assert [token for part in parts for token in part.input_ids] == unsplit.input_ids
    assert [in_loss for part in parts for in_loss in part.loss_mask] == [
        *unsplit.loss_mask[:-1],
        False,
    ]
    assert unsplit.loss_mask[-1]
    assert (
        sum(
            token >= Tokenizer.from_file(path).get_vocab_size()
            for token in unsplit.input_ids
        )
        == 9
    )


def test_delimiters_requiring_tokenizer_offsets_produce_same_ids_and_masks(spark):
    turns_df = make_turns_df(spark, {1: CONVERSATIONS[2], 2: CONVERSATIONS[5][:9]})
    default_rows, custom_rows = (
        sorted(
            format_conversations(turns_df, default_tokenizer_path(), template)
            .drop("text", "first_turn")
            .collect()
        )
        for template in (TEMPLATE, ChatTemplate("[TURN]", "[TEXT]", "[FINÉ]"))
    )
    assert default_rows == custom_rows


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_start="##")


def test_empty_table(spark):
    formatted_df = format_conversations(
        make_turns_df(spark, {}), default_tokenizer_path()
    )
    assert digest_conversations(formatted_df, default_tokenizer_path()).collect() == []
