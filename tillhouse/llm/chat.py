"""Validate conversations and format them as training text with a loss mask, using only Spark SQL.

A template defines a finite-state machine over roles and the delimiters around each turn. The state machine processes
a conversation's turns in order and emits three segments per turn: header, text and end marker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.quoting import named

START, REJECTED = "start", "rejected"
TURNS_PER_PART = 1_024
_ESCAPE = "\\"
_SEGMENTS_TYPE = "array<struct<turn: bigint, role: string, state: string, kind: string, text: string, loss: boolean>>"

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_TRANSITIONS = {
    START: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat format that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    All ``controls`` strings in a role or text are escaped: a backslash becomes ``\0``, the first control string
    ``\1``, and so on. ``transitions`` maps a state and a role to the next state; any other role is rejected.
    The loss covers the text of ``trained_roles``, plus their end markers if ``train_turn_end`` is set.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        reserved = (*self.controls, self.role_end)
        if len(reserved) > 9 or any(
            not marker or marker[0].isdigit() or _ESCAPE in marker
            for marker in reserved
        ):
            raise ValueError(
                "use up to 8 controls; they and role_end must start with no digit and hold no backslash"
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "turn_start and turn_end must each hold a control string, or a text could forge them"
            )
        if any(
            self.turn_end.endswith(self.turn_end[:length])
            for length in range(1, len(self.turn_end))
        ):
            raise ValueError(
                "turn_end must not end as it starts, or the end of a text could be taken for it"
            )

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        reserved = [_ESCAPE, *self.controls, *self.role_end[:in_role]]
        return [
            (lit(marker), lit(f"{_ESCAPE}{index}"))
            for index, marker in enumerate(reserved)
        ]

    def escape(self, text: Column, *, in_role: bool = False) -> Column:
        """Escape control strings in ``text``. With ``in_role``, also escape the first character of ``role_end``."""
        for marker, code in self._codes(in_role):
            text = replace(text, marker, code)
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original role or text."""
        for marker, code in reversed(self._codes(in_role=True)):
            text = replace(text, code, marker)
        return text

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        branches = [
            when((state == source) & (role == allowed_role), target)
            for source, targets in self.transitions.items()
            for allowed_role, target in targets.items()
        ]
        return coalesce(*branches, lit(REJECTED))

    def emit(self, turn: Column, state: Column) -> Column:
        """Build the header, text and end segments for a turn that transitioned to ``state``."""
        role = turn["role"]
        is_trained = turn["role"].isin(*self.trained_roles)
        header = concat(
            lit(self.turn_start), self.escape(role, in_role=True), lit(self.role_end)
        )
        segments = (
            ("header", header, lit(False)),
            ("text", self.escape(turn["text"]), is_trained),
            ("end", lit(self.turn_end), is_trained & self.train_turn_end),
        )
        structs = [
            struct(turn["turn"], role, state, lit(kind), text, loss)
            for kind, text, loss in segments
        ]
        return array(*structs).cast(_SEGMENTS_TYPE)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with ``role`` and ``text``."""
        raw_turns = split(formatted, f"\\Q{self.turn_end}\\E")

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.turn_start) + 1))
            role = substring_index(body, self.role_end, 1)
            text = substr(body, F.length(role) + len(self.role_end) + 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn
        )


CHAT_ML = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_end|>"),
    train_turn_end=True,
)


def _collect_sorted_turns(*columns: str) -> Column:
    """Collect a group's turns into an array, sorted by turn number (nulls last) and then by ``columns``."""
    return sort_array(
        collect_list(struct(isnull("turn").alias("is_unnumbered"), "turn", *columns))
    )


def _compute_entry_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's entry ``state``, along with its conversation's ``n_parts`` and ``is_valid``.

    Each part is first evaluated from every state, using only roles. Composing these small maps gives the actual states.
    """
    states = lit(list(template.transitions))
    exit_states = transform(
        states, lambda state: aggregate(col("roles"), state, template.step)
    )
    parts = turns.groupBy("id", "part").agg(
        _collect_sorted_turns("role")["role"].alias("roles")
    )
    summary = struct(
        isnull("part").alias("is_unnumbered"), "part", exit_states.alias("exits")
    )
    chats = (
        parts.select("id", summary.alias("summary"))
        .groupBy("id")
        .agg(collect_list("summary").alias("parts"))
    )

    def append_next_state(history: Column, part: Column) -> Column:
        next_state = try_element_at(
            map_from_arrays(states, part["exits"]), element_at(history, -1)
        )
        return array_append(history, coalesce(next_state, lit(REJECTED)))

    def build_entry_states(history: Column) -> Column:
        is_valid = element_at(history, -1).isin(*template.final_states)
        chat_cols = size("parts").alias("n_parts"), is_valid.alias("is_valid")
        return transform(
            sort_array("parts"),
            lambda part, index: struct(
                part["part"].alias("part"),
                get(history, index).alias("state"),
                *chat_cols,
            ),
        )

    entry_states = aggregate(
        sort_array("parts"),
        lit([START]).cast("array<string>"),
        append_next_state,
        build_entry_states,
    )
    return chats.select("id", inline(entry_states))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of turn, role and text as id, ``part``, ``n_parts``, ``is_valid``, ``segments`` and ``formatted``.

    A part covers ``turns_per_part`` consecutive turn numbers, so most conversations fit in one row and very long ones
    are spread across tasks. Concatenating the parts in order (null part last) gives the full text. Each segment has
    ``turn``, ``role``, ``kind``, ``text``, a ``loss`` flag and the ``state``, which is "rejected" from the first
    invalid transition onward. A conversation is valid if it ends in a final state; invalid ones are still formatted.

    A null text or role is treated as empty, and null turn numbers sort last. Ties sort by role, then text; duplicates
    are kept. Null ids form a single conversation. Other columns are ignored, and empty input gives empty output.
    """
    turn = col("turn").cast("bigint")
    turns = turns.select(
        named(id_column).alias("id"),
        floor(turn / turns_per_part).alias("part"),
        turn.alias("turn"),
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    # A struct key makes the join null-safe and reuses the groupBy partitioning, so the text is shuffled only once.
    join_key = struct("id", "part").alias("place")
    entry_states = _compute_entry_states(turns, template).select(
        join_key, "state", "n_parts", "is_valid"
    )
    parts = (
        turns.select(join_key, "turn", "role", "text")
        .groupBy("place")
        .agg(_collect_sorted_turns("role", "text").alias("turns"))
    )

    def append_turn(acc: Column, next_turn: Column) -> Column:
        state = template.step(acc["state"], next_turn["role"])
        segments = concat(acc["segments"], template.emit(next_turn, state))
        return struct(state.alias("state"), segments.alias("segments"))

    initial = struct("state", array().cast(_SEGMENTS_TYPE).alias("segments"))
    segments = aggregate(
        "turns", initial, append_turn, lambda acc: acc["segments"]
    ).alias("segments")
    segmented = parts.join(entry_states.hint("merge"), "place").select(
        "place.*", "n_parts", "is_valid", segments
    )
    formatted = array_join("segments.text", "").alias("formatted")
    return segmented.select(
        col("id").alias(id_column), "part", "n_parts", "is_valid", "segments", formatted
    )


def audit_chats(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
) -> DataFrame:
    """Parse the output of ``format_chats`` and hash each conversation to verify a lossless round trip.

    ``turns_sha256`` covers the role, newline, text and newline of each turn parsed from the formatted text.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text included in the loss. Hashing is sequential,
    so each conversation is processed by a single task, which shuffles the text of multi-part conversations.
    """
    turns = template.parse(col("formatted"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        F.filter("segments", lambda seg: seg["loss"]),
        lambda seg: template.unescape(seg["text"]),
    )

    def compute_digests(text: Column, loss_text: Column) -> Column:
        return struct(
            sha2(text, 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
        )

    is_single_part = col("n_parts") == 1
    texts = {"all": array_join(lines, ""), "loss": array_join(loss_texts, "")}
    sorted_parts = sort_array(
        collect_list(when(~is_single_part, struct(isnull("part"), "part", *texts)))
    )
    single_part_digests = F.max(when(is_single_part, compute_digests(*map(col, texts))))
    audit = (
        parts.withColumn("turns", turns)
        .withColumns(texts)
        .groupBy(named(id_column))
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            coalesce(
                single_part_digests,
                compute_digests(
                    *[array_join(sorted_parts[name], "") for name in texts]
                ),
            ).alias("digests"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            bool_and("is_valid").alias("is_valid"),
        )
    )
    return audit.select(
        named(id_column), "n_turns", "digests.*", "formatted_chars", "is_valid"
    )
