"""Test chat formatting against a pure-Python reference. All chat turns defined here are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import read_rows, sha256, with_conflicting_columns
from threadmill.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
    unescape,
)
from threadmill.sources.tables import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        messages = [turn[2:] for turn in sorted(conv_turns)]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [(1, 1, "assistant", "é\\</s>"), (1, 0, "user", "😀 [INST]")]
    (row,) = format_conversations(
        with_conflicting_columns(create_small_dataframe(spark, turns, TURNS_SCHEMA))
    ).collect()
    assert row.text == "<|user|>\n😀 [\\INST]</s>\n<|assistant|>\né\\\\<\\/s></s>\n"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "é\\\\<\\/s>"
    ]


def test_round_trip_preserves_turns_and_assistant_text(spark, small_forum):
    turns = read_rows(small_forum, "conversations", "conv_id", "turn", "role", "text")
    turns += [
        (-1, 0, None, None),
        (-1, None, "assistant", "last"),
        (-1, -3, "assistant", ""),
        (None, 0, "user", "x"),
    ]
    turns += [(-2, 0, "user", "b"), (-2, 0, "user", "a"), (-2, 0, "user", "a")]
    turns += [(-3, 2**62, "assistant", "é" * 3_000_000)]
    digests_df = compute_conversation_digests(
        format_conversations(create_small_dataframe(spark, turns, TURNS_SCHEMA))
    )
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(turns))


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("«a»", "«b»\n", "«c»", ("«a»", "«b»", "«c»"))],
)
def test_escaping_prevents_control_token_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "\n",
        "x",
        *template.controls,
        *"".join(template.controls),
        template.separator,
        template.closing,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            i // 3,
            i % 3,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(3000)
    ]
    for row in format_conversations(
        create_small_dataframe(spark, turns, TURNS_SCHEMA), template
    ).collect():
        messages = [turn[2:] for turn in turns[3 * row.conv_id : 3 * row.conv_id + 3]]
        loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        assert template.parse(row.text) == messages
        assert list(map(unescape, loss_texts)) == [
            text for role, text in messages if role == "assistant"
        ]
        assert not any(
            control in text for text in loss_texts for control in template.controls
        )


def test_splits_large_conversation_into_bounded_parts(spark):
    turns = [
        (1, min(turn, 700), ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(1000)
    ]
    formatted_df = format_conversations(
        create_small_dataframe(spark, turns, TURNS_SCHEMA),
        part_turns=50,
        part_bytes=1000,
    )
    assert max(len(row.text) for row in formatted_df.collect()) < 1040
    assert_same_rows(
        compute_conversation_digests(formatted_df).drop("formatted_chars"),
        reference_digests(turns),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_small_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "change", [{"separator": "\n"}, {"controls": ("<",)}, {"closing": "</s></s>"}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
