"""Tests for conversation validation and chat template round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.samples import LONG_TEXT
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.chat import CHAT_ML, ChatTemplate, audit_chats, format_chats

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digests(turns):
    """Return the expected audit values: turn count, conversation hash, loss text length and loss text hash."""
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_loss_mask_includes_only_assistant_text(table):
    chats = format_chats(
        table(
            TURNS_SCHEMA, (1, 1, "assistant", r"a\b ### c"), (1, 0, "user", "hi</turn>")
        )
    )
    (chat,) = chats.collect()
    assert (
        chat.formatted == "### user: hi\\2</turn>\n### assistant: a\\0b \\1 c</turn>\n"
    )
    assert [
        (segment.kind, segment.state, segment.loss) for segment in chat.segments
    ] == [
        *[(kind, "asked", False) for kind in ("header", "text", "end")],
        *[(kind, "answered", kind == "text") for kind in ("header", "text", "end")],
    ]
    assert chat.is_valid
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(chats))


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_state_machine_accepts_only_valid_role_sequences(table, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(seq)
        for length in range(1, 6)
        for seq in itertools.product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, roles[role], "")
        for conv_id, seq in enumerate(sequences)
        for turn, role in enumerate(seq)
    ]
    parts = format_chats(table(TURNS_SCHEMA, *rows), turns_per_part=turns_per_part)
    expected = [
        (conv_id, bool(re.fullmatch("s?(ua)+", seq)))
        for conv_id, seq in enumerate(sequences)
    ]
    assert (
        collect_sorted_rows(parts.select("conv_id", "is_valid").distinct()) == expected
    )
    assert parts.agg(F.max(size("segments"))).first()[0] == 3 * min(turns_per_part, 5)


def test_adversarial_roles_and_texts_round_trip(table):
    rng, fragments = random.Random(0), [
        "\\",
        "0",
        "1",
        "3",
        "#",
        "###",
        "### user: ",
        "</turn>",
        "</tu",
        "\n",
        ":",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    audit = audit_chats(format_chats(table(TURNS_SCHEMA, *rows), turns_per_part=2))
    assert [row[1:5] for row in collect_sorted_rows(audit)] == list(map(digests, chats))


def test_edge_case_turns_are_ordered_deterministically(table):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -5, None, None),
    ]
    turns = table(
        TURNS_SCHEMA,
        *rows,
        (None, 0, "user", ""),
        (None, 2**63 - 1, "assistant", LONG_TEXT),
    )
    conflicting_df = turns.withColumns(
        {name: lit("x") for name in ("id", "part", "state", "segments", "formatted")}
    )
    assert collect_sorted_rows(
        audit_chats(format_chats(conflicting_df)).drop("formatted_chars")
    ) == [
        (None, *digests([("user", ""), ("assistant", LONG_TEXT)]), True),
        (
            1,
            *digests(
                [
                    ("", ""),
                    ("user", "a"),
                    ("user", "a"),
                    ("user", "b"),
                    ("user", "last"),
                ]
            ),
            False,
        ),
    ]
    assert audit_chats(format_chats(table(TURNS_SCHEMA))).isEmpty()


def test_template_can_include_end_of_turn_token_in_loss(table):
    (chat,) = format_chats(
        table(TURNS_SCHEMA, (1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "no")),
        CHAT_ML,
    ).collect()
    assert (
        chat.formatted
        == "<|im_start|>user\n\\2<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "no",
        "<|im_end|>\n",
    ]


@pytest.mark.parametrize(
    "settings", [{"controls": ("###",)}, {"role_end": "\\"}, {"turn_end": "###"}]
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
