"""Tests for chat formatting and auditing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, to_records
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, has_python_stage
from wattloom.llm import chat
from wattloom.llm.chat import ChatTemplate, format_conversations
from wattloom.llm.chat_audit import audit_conversations
from wattloom.llm.tables import SCHEMAS

TURNS_SCHEMA = SCHEMAS["conversations"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
ADVERSARIAL_FRAGMENTS = [
    "\\",
    "\\0",
    "\\1",
    "#",
    "###",
    "### assistant: ",
    "</turn>",
    "</turn>\n",
    "</tur",
    "n>",
    ": ",
    "\n",
    "2",
]


def reference_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256_hex(transcript),
        len(loss_text),
        sha256_hex(loss_text),
    )


def reference_outcome(role_sequence: str) -> tuple[str, int]:
    valid_turns = re.match("s?(ua)*u?", role_sequence).end()
    return (
        "out_of_order"
        if valid_turns < len(role_sequence)
        else "complete" if role_sequence[-1] == "a" else "unfinished"
    ), valid_turns


def test_segments_and_loss_flags(frame):
    formatted_df = format_conversations(
        frame(TURNS_SCHEMA, [(1, 1, "assistant", "No </turn>"), (1, 0, "user", "Hi")])
    )
    (row,) = to_records(formatted_df)
    assert row["text"] == "### user: Hi</turn>\n### assistant: No \\2</turn>\n"
    assert "".join(segment["text"] for segment in row["segments"]) == row["text"]
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "No \\2"
    ]
    assert not has_python_stage(audit_conversations(formatted_df))


def test_status_matches_reference_for_all_role_sequences(frame):
    role_sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in itertools.product(ROLES, repeat=length)
    ]
    rows = [
        (n, turn, ROLES[initial], "x")
        for n, sequence in enumerate(role_sequences)
        for turn, initial in enumerate(sequence)
    ]
    outcomes_df = format_conversations(frame(TURNS_SCHEMA, rows)).select(
        "conv_id", "status", "valid_turns"
    )
    assert_same_rows(
        outcomes_df,
        [
            (n, *reference_outcome(sequence))
            for n, sequence in enumerate(role_sequences)
        ],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|begin|>", "<|says|>", "<|end|>\n", "#")],
)
def test_adversarial_texts_and_roles_round_trip(frame, template):
    rng = random.Random(7)

    def make_adversarial_text() -> str:
        return "".join(
            rng.choices(
                [*ADVERSARIAL_FRAGMENTS, template.closing, template.divider],
                k=rng.randrange(6),
            )
        )

    conversations = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (n, turn, *message)
        for n, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    digests_df = audit_conversations(
        format_conversations(frame(TURNS_SCHEMA, rows), template), template
    ).drop("formatted_chars", "status")
    assert_same_rows(
        digests_df,
        [reference_digests(n, messages) for n, messages in enumerate(conversations)],
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(frame):
    texts = [*EDGE_CASE_TEXTS, prose(0, 50_000)]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    rows += [(None, 2, None, "first")]
    turns_df = frame(TURNS_SCHEMA, rows).withColumns(
        {name: lit(0) for name in ("segments", "part", "slice_no", "status")}
    )
    null_id_messages = [
        ("", "first"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        reference_digests(1, [("assistant", text or "") for text in texts]),
        reference_digests(None, null_id_messages),
    ]
    assert_same_rows(
        audit_conversations(format_conversations(turns_df)).drop(
            "formatted_chars", "status"
        ),
        expected,
    )


def test_long_conversations_are_split_into_parts(frame, tiny_groups):
    role_sequences = {
        1: "s" + "ua" * 60,
        2: "ua" * 40 + "a" + "ua" * 30,
        None: "ua" * 35 + "u",
        4: "ua",
    }
    conversations = {
        n: [(ROLES[initial], str(turn)) for turn, initial in enumerate(sequence)]
        for n, sequence in role_sequences.items()
    }
    rows = [
        (n, turn, *message)
        for n, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(frame(TURNS_SCHEMA, rows))
    parts = to_records(formatted_df)
    assert max(len(part["segments"]) for part in parts) <= 3 * 20
    outcomes = {
        (part["conv_id"], part["status"], part["valid_turns"]) for part in parts
    }
    assert outcomes == {
        (n, *reference_outcome(sequence)) for n, sequence in role_sequences.items()
    }
    expected = [reference_digests(n, messages) for n, messages in conversations.items()]
    assert_same_rows(
        audit_conversations(formatted_df).drop("formatted_chars", "status"), expected
    )


def test_conversations_with_large_turns_are_split_by_byte_size(frame, monkeypatch):
    monkeypatch.setattr(chat, "PART_BYTES", 1000)
    messages = [
        (ROLES[initial], str(turn % 10) * 300) for turn, initial in enumerate("ua" * 8)
    ]
    formatted_df = format_conversations(
        frame(
            TURNS_SCHEMA,
            [(1, turn, *message) for turn, message in enumerate(messages * 4)],
        )
    )
    parts = to_records(formatted_df)
    assert max(len(part["segments"]) for part in parts) <= 3 * 4
    assert {(part["parts"], part["status"]) for part in parts} == {
        (len(parts), "complete")
    }
    assert_same_rows(
        audit_conversations(formatted_df).drop("formatted_chars", "status"),
        [reference_digests(1, messages * 4)],
    )


def test_short_conversations_require_one_shuffle(frame, capsys):
    audit_conversations(
        format_conversations(
            frame(TURNS_SCHEMA, [(1, 0, "user", "Hi"), (2, 0, "user", "Ho")])
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_template_supports_custom_role_transitions(frame):
    transitions = {"idle": {"tool": "called"}, "called": {"user": "idle"}}
    template = ChatTemplate(
        transitions=transitions,
        final_states=("idle",),
        trained_roles=("tool",),
        train_closing=True,
    )
    (row,) = to_records(
        format_conversations(
            frame(TURNS_SCHEMA, [(1, 0, "tool", "x"), (1, 1, "user", "y")]), template
        )
    )
    assert row["status"] == "complete"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "x",
        "</turn>\n",
    ]


@pytest.mark.parametrize(
    "markers",
    [{"closing": "\n"}, {"closing": "<e<"}, {"opening": "<h1>"}, {"escape": "#"}],
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_empty_table(frame):
    assert (
        audit_conversations(format_conversations(frame(TURNS_SCHEMA, []))).collect()
        == []
    )
