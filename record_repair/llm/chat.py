"""Formatting conversations as training text with loss flags.

A template says how turns are marked and which roles are trained on. A finite-state
machine over the roles checks the order of turns. Characters that could begin a
mark are escaped inside texts, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that marks are made of, and what stands for them inside texts and role names.
ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}


@dataclass(frozen=True)
class Template:
    """How turns become text.

    A turn is written as ``### role: text</turn>`` and a line break. ``trained``
    roles have their text under the loss mask. ``steps`` maps each state of the
    turn order to the roles that may follow and the states they lead to; the
    machine begins in ``start``, and a conversation may end in any of ``ends``.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    ends: frozenset[str] = frozenset({"asked", "answered"})
    steps: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )


def escape(text: Column) -> Column:
    """The text without any character that can begin a mark; undone by :func:`unescape`."""
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    # A doubled backslash is set aside first, so that it cannot join the letter after it.

    def without_marks(piece: Column) -> Column:
        for plain, written in list(ESCAPES.items())[1:]:
            piece = F.replace(piece, F.lit(written), F.lit(plain))
        return piece

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), without_marks), "\\")


def _state_after(roles: Column, template: Template) -> Column:
    """The state the machine ends in, or ``refused`` from the first role that may not follow."""
    steps = F.create_map(
        *(
            F.lit(part)
            for state, after in template.steps.items()
            for role, to in after.items()
            for part in (f"{state}>{role}", to)
        )
    )
    return F.aggregate(
        roles,
        F.lit(template.start),
        lambda state, role: F.coalesce(steps[F.concat(state, F.lit(">"), role)], F.lit("refused")),
    )


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of ``conversations`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``n_turns``, ``in_order`` (whether the roles pass the
    template's state machine), ``segments`` (an array of ``text`` and ``loss``) and
    ``formatted``, the segments joined. Conversations out of order are formatted too;
    filter on ``in_order`` to leave them out.

    Turns are sorted by ``turn``, nulls first, then role and text, so repeated rows
    stand next to each other. Null roles and texts count as empty; rows with a null
    ``conv_id`` make one conversation.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.opening), escape(t["role"]), F.lit(template.after_role))
        trained = t["role"].isin(sorted(template.trained))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), trained.alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        )

    state = _state_after(F.transform("turns", lambda t: t["role"]), template)
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        state.isin(sorted(template.ends)).alias("in_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    written = F.filter(
        F.split(formatted, r"\Q" + template.closing + r"\E", -1), lambda turn: turn != ""
    )

    def turn(written_turn: Column) -> Column:
        body = F.substring(written_turn, F.lit(len(template.opening) + 1), F.length(written_turn))
        role = F.substring_index(body, template.after_role, 1)
        text = F.substring(body, F.length(role) + len(template.after_role) + 1, F.length(body))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(written, turn)


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def formatted_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line
    break for each turn), ``loss_chars`` and ``loss_sha256`` (the text under the loss
    mask), ``formatted_chars`` and ``in_order``.
    """
    formatted = format_conversations(conversations, template).select(
        "conv_id",
        "in_order",
        read_turns(F.col("formatted"), template).alias("turns"),
        read_loss_text(F.col("segments")).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
