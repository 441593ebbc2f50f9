"""Format conversations for training: validate turn order with a state machine and split text into loss-masked segments.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    greatest,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    octet_length,
    posexplode,
    replace,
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

from wattloom.llm.columns import or_empty
from wattloom.operators.ordering import POSITION, SLICE, UNSLICED_GROUP, slice_groups
from wattloom.runtime import get_max_group_rows

COMPLETE = "complete"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"
PART_BYTES = 8 * 2**20

# An optional system turn, followed by alternating user and assistant turns.
ALTERNATING_ROLES = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``divider``, text, ``closing``.

    ``transitions`` maps each state to its allowed roles and their next states; the first key is the initial state.
    Text from ``trained_roles`` is included in the loss, as is its closing marker if ``train_closing`` is set.

    Within a text, the ``escape`` character and the markers are replaced by that character plus a digit. This
    prevents turn injection, even with a tokenizer that matches on the markers.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>\n"
    escape: str = "\\"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_ROLES.copy
    )
    final_states: tuple[str, ...] = ("answered",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = False

    def __post_init__(self) -> None:
        escape, *markers = self._controls(in_role=True)
        if (
            len(escape) != 1
            or not all(markers)
            or re.search(rf"\d|{re.escape(escape)}", "".join(markers))
        ):
            raise ValueError(
                "Markers must be visible, without digits and without the one escape character."
            )
        if escape.isdigit() or any(
            re.fullmatch(r"(?s)(.+).*\1", marker)
            for marker in (self.divider, self.closing)
        ):
            raise ValueError(
                "The escape can't be a digit, and the divider and the closing can't end as they begin."
            )

    def escaped(self, text: Column, *, in_role: bool = False) -> Column:
        """Replace the control strings in the text with escape sequences."""
        for code, control in enumerate(self._controls(in_role)):
            text = replace(text, lit(control), lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column, *, in_role: bool = False) -> Column:
        """Restore the original text. This is the exact inverse of :meth:`escaped`."""
        for code, control in reversed(list(enumerate(self._controls(in_role)))):
            text = replace(text, lit(f"{self.escape}{code}"), lit(control))
        return text

    def segments(self, turn: Column) -> Column:
        """Render a ``role, text`` turn as header, body and closing segments, each a ``text, loss`` struct."""
        is_trained = turn["role"].isin(*self.trained_roles)
        header = concat(
            lit(self.opening),
            self.escaped(turn["role"], in_role=True),
            lit(self.divider),
        )
        segments = [
            (header, lit(False)),
            (self.escaped(turn["text"]), is_trained),
            (lit(self.closing), is_trained & lit(self.train_closing)),
        ]
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``role, text`` turns."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.opening) + 1))
            role = substring_index(body, self.divider, 1)
            text = substr(body, length(role) + len(self.divider) + 1)
            return struct(
                self.unescaped(role, in_role=True).alias("role"),
                self.unescaped(text).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def _controls(self, in_role: bool) -> list[str]:
        markers = (
            [self.opening, self.closing, self.divider]
            if in_role
            else [self.opening, self.closing]
        )
        return [self.escape, *map(str.strip, markers)]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, parts, text, segments, status, valid_turns``.

    ``text`` is the concatenation of ``segments``. A conversation has a single ``part``, numbered 0, unless it exceeds
    8 MB or ``spark.wattloom.maxGroupRows`` turns. In that case it is split at turn boundaries, and the state machine
    runs across all its ``parts``. ``status`` is ``complete``, ``unfinished`` if the state machine ends in a non-final
    state, or ``out_of_order`` if it rejects a turn. ``valid_turns`` counts the turns accepted up to that point.
    All turns are formatted regardless of status.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows count as separate turns. Null
    roles and texts become empty strings, and text is never truncated. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    df = turns.select(
        "conv_id",
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    equivalent_rows = ceil(
        F.sum(octet_length("text"))
        / PART_BYTES
        * get_max_group_rows(turns.sparkSession)
    )
    sizes = df.groupBy("conversation").agg(
        greatest(count("*"), equivalent_rows).alias("count")
    )
    sliced = slice_groups(df, ["conversation"], sort_cols, sizes=sizes)
    df = _split_by_bytes(sliced.rows) if sliced.any_cut else sliced.rows
    parts = df.groupBy("conv_id", SLICE).agg(
        sort_array(collect_list(struct(*sort_cols))).alias("turns")
    )
    outcome = _run(
        template,
        _state_struct(lit(next(iter(template.transitions)))),
        col("turns.role"),
    )
    if sliced.any_cut:
        chained = _run_state_machine(
            template, parts.filter(col(SLICE) != UNSLICED_GROUP)
        )
        parts = parts.withColumn("conversation", struct("conv_id")).join(
            chained, ["conversation", SLICE], "left"
        )
        parts = parts.fillna({"part": 0, "parts": 1}).withColumn(
            "outcome", coalesce("outcome", outcome)
        )
    else:
        parts = parts.withColumns({"part": lit(0), "parts": lit(1), "outcome": outcome})

    state = col("outcome.state")
    status = when(state.isNull(), OUT_OF_ORDER).when(
        state.isin(*template.final_states), COMPLETE
    )
    return parts.withColumn(
        "segments", flatten(transform("turns", template.segments))
    ).select(
        "conv_id",
        "part",
        "parts",
        concat_ws("", "segments.text").alias("text"),
        "segments",
        status.otherwise(UNFINISHED).alias("status"),
        "outcome.valid_turns",
    )


def _split_by_bytes(turns: DataFrame) -> DataFrame:
    """Subdivide the slices of long conversations so that each has at most ``PART_BYTES`` after its first turn."""
    slice_keys = ["conversation", SLICE]
    bucket = floor(
        F.sum(octet_length("text")).over(
            Window.partitionBy(slice_keys).orderBy(POSITION)
        )
        / PART_BYTES
    )
    bucketed = turns.filter(col(SLICE) != UNSLICED_GROUP).withColumn("filled", bucket)
    renumbered = bucketed.withColumn(
        SLICE, F.min(POSITION).over(Window.partitionBy(*slice_keys, "filled"))
    )
    return turns.filter(col(SLICE) == UNSLICED_GROUP).union(renumbered.drop("filled"))


def _state_struct(state: Column, valid_turns: Column | int = 0) -> Column:
    """Build a struct of the current state (null after a rejected turn) and the number of accepted turns."""
    return struct(state, lit(valid_turns)).cast(
        "struct<state string, valid_turns long>"
    )


def _run(template: ChatTemplate, start: Column, roles: Column) -> Column:
    def apply_transition(acc: Column, role: Column) -> Column:
        cases = [
            when((acc["state"] == state) & (role == allowed_role), next_state)
            for state, allowed in template.transitions.items()
            for allowed_role, next_state in allowed.items()
        ]
        state = coalesce(*cases)
        return _state_struct(state, acc["valid_turns"] + state.isNotNull().cast("long"))

    return aggregate(roles, start, apply_transition)


def _run_state_machine(template: ChatTemplate, parts: DataFrame) -> DataFrame:
    """Run each part from every state in parallel, then compose the small transition tables per conversation."""
    states = lit(list(template.transitions))
    table = map_from_arrays(
        states,
        transform(
            states, lambda s: _run(template, _state_struct(s), col("turns.role"))
        ),
    )
    tables = sort_array(
        collect_list(struct(SLICE, map_entries(table).alias("entries")))
    )

    def apply_part(acc: Column, part: Column) -> Column:
        outcome = try_element_at(map_from_entries(part["entries"]), acc["state"])
        return _state_struct(
            outcome["state"],
            acc["valid_turns"] + coalesce(outcome["valid_turns"], lit(0)),
        )

    return (
        parts.groupBy(struct("conv_id").alias("conversation"))
        .agg(tables.alias("tables"))
        .withColumns(
            {
                "outcome": aggregate("tables", _state_struct(states[0]), apply_part),
                "parts": size("tables"),
            }
        )
        .select(
            "conversation",
            "outcome",
            "parts",
            posexplode(f"tables.{SLICE}").alias("part", SLICE),
        )
    )
