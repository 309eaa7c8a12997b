"""Conversations as training text, with the parts to learn from marked.

A template says in data what opens and closes a turn, which roles are learned
and which role may follow which. Control strings that occur inside a text are
escaped, so the formatted text can always be taken apart again. Everything is a
DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the learned roles, and the turn order as a state machine over roles.

    Both marks must begin with ``<|``, the sequence that texts never keep as it is.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that ``<|`` no longer occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation: conv_id, in_order, and segments of (text, learn) whose texts joined are the training text.

    ``turns`` has conv_id, turn, role and text. Turns go by number, then by role
    and text where numbers repeat; repeated rows stay. Null texts and roles are
    empty ones. ``in_order`` tells whether the roles follow the template; a
    conversation that does not is formatted all the same. Rows with a null
    conv_id form one conversation. Other columns are ignored. A conversation is
    one row of the result, so it has to fit into one.
    """
    step = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for role in roles
                          for x in (f"{state}>{role}", role)))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    said = (turns.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text")))).alias("turns")))
    state = F.aggregate("turns", F.lit(START),
                        lambda s, t: F.coalesce(F.try_element_at(step, F.concat(s, F.lit(">"), t["role"])), F.lit(INVALID)))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False)))))
    return said.select("conv_id", state.isin(*template.last).alias("in_order"), segments.alias("segments"))


def joined(segments: str | Column) -> Column:
    """The training text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: str | Column, template: Template = Template()) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``, as they were before escaping."""
    parts = F.split(formatted, F.lit("\\Q" + template.opening + "\\E"))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, F.lit("\n")) + 1,
                             F.char_length(p) - F.instr(p, F.lit("\n")) - len(template.closing))).alias("text")))


def learned_text(segments: str | Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
