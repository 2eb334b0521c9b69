"""Conversations as training text, from a declarative template.

The template says how turns begin and end, which roles may follow which, and whose text is learned.
Control strings inside a role or text get a backslash after their first character (one more if they
have some), so they never end a turn early and reading back restores them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>"
    separator: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; "" stands for the start.
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)


def _escaped(text: Column, *controls: str) -> Column:
    for c in controls:
        first, rest = re.escape(c[0]), re.escape(c[1:])
        text = F.regexp_replace(text, F.lit(f"({first})(\\\\*)(?={rest})"), F.lit(r"$1\\$2"))
    return text


def _restored(text: Column, *controls: str) -> Column:
    for c in reversed(controls):
        first, rest = re.escape(c[0]), re.escape(c[1:])
        text = F.regexp_replace(text, F.lit(f"({first})\\\\(\\\\*)(?={rest})"), F.lit("$1$2"))
    return text


def _valid(roles: Column, template: Template) -> Column:
    """Whether a machine that knows only the last role accepts the roles in order."""
    moves = [F.lit(f"{a}>{b}") for a, after in template.next_roles.items() for b in after]
    state = F.aggregate(roles, F.lit(""), lambda at, role: F.when(
        F.array_contains(F.array(*moves), F.concat(at, F.lit(">"), role)), role).otherwise(F.lit("!")))
    return state.isin(*template.last_roles)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, text``.

    Returns one row per conversation: ``conv_id``, ``valid`` (whether the turn order is allowed),
    ``segments`` (array of ``text`` and ``loss``, in order; ``loss`` marks text to learn) and ``formatted``, their
    concatenation.  Turns are ordered by ``turn``, ties by role and text, repeated rows stay.  A NULL role or text
    is empty; rows with a NULL ``conv_id`` form one conversation.  Other columns are ignored.
    """
    t = template
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    convs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    off = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        piece(F.concat(F.lit(t.opening), _escaped(x["role"], t.opening, t.closing, t.after_role), F.lit(t.after_role)), off),
        piece(_escaped(x["text"], t.opening, t.closing), x["role"].isin(*t.learned)),
        piece(F.lit(t.closing + t.separator), off))))
    convs = convs.select("conv_id", _valid(F.col("turns.role"), t).alias("valid"), segments.alias("segments"))
    return convs.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    t = template
    pieces = F.split(formatted, re.escape(t.closing + t.separator))
    bodies = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.substring(p, F.lit(len(t.opening) + 1), F.length(p)))
    return F.transform(bodies, lambda b: F.struct(
        _restored(F.substring_index(b, t.after_role, 1), t.opening, t.closing, t.after_role).alias("role"),
        _restored(F.substring(b, F.length(F.substring_index(b, t.after_role, 1)) + len(t.after_role) + 1, F.length(b)), t.opening, t.closing).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was before formatting."""
    marked = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(marked, lambda s: _restored(s["text"], template.opening, template.closing)), "")
