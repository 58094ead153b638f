"""Conversations as training text, with a loss flag on every segment.

A finite-state machine over the roles checks the order of turns, and a declarative
template gives the text around each turn. Control strings inside a turn are escaped
reversibly, so the formatted text can always be read back into its turns.

Turns are ordered by turn number, role and text, nulls first. A null text is empty,
a null role is the empty role, and an unknown role or a turn out of order marks the
conversation as invalid but keeps it. Repeated rows are repeated turns. An empty
table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, which roles are trained on, and which turn may follow which.

    A turn is written as opening, role, closing, text and end. ``escapes`` are applied in
    order to roles and texts; after them, none of the three marks may be left. The first one
    must escape the character that begins the replacements, so that they can be read back.
    """

    opening: str = "<|"
    closing: str = "|>"
    end: str = "<|end|>"
    escapes: tuple[tuple[str, str], ...] = (("&", "&amp;"), ("<|", "&lt;|"), ("|>", "|&gt;"))
    loss_roles: tuple[str, ...] = ("assistant",)
    #: (state, role) -> next state; a state is the role of the last turn.
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Text in which no mark of the template occurs."""
    for plain, escaped in template.escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The text that ``escape`` was given."""
    for plain, escaped in reversed(template.escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, whether its turns are in order, and its segments.

    ``segments`` is an array of (text, loss); the formatted conversation is their
    texts joined, and a model is trained on those with ``loss``.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    moves = F.create_map(*[F.lit(x) for (s, r), t in template.transitions.items() for x in (f"{s}\n{r}", t)])
    state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda s, t: F.coalesce(F.element_at(moves, F.concat(s, F.lit("\n"), t["role"])), F.lit("error")),
    )
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                _segment(F.concat(F.lit(template.opening), escape(t["role"], template), F.lit(template.closing)), F.lit(False)),
                _segment(escape(t["text"], template), t["role"].isin(*template.loss_roles)),
                _segment(F.lit(template.end), F.lit(False)),
            ),
        )
    )
    return grouped.select("conv_id", (state != "error").alias("in_order"), segments.alias("segments"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back: their text, turns (role, text) and the text under the loss mask."""
    template = template or ChatTemplate()
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template))
    split = F.split("formatted", re.escape(template.end))

    def turn(part: Column) -> Column:
        # The opening may hold the closing mark, so it is taken off first.
        part = F.substring(part, F.lit(len(template.opening) + 1), F.length(part))
        role = F.substring_index(part, template.closing, 1)
        body = F.substring(part, F.length(role) + len(template.closing) + 1, F.length(part))
        return F.struct(unescape(role, template).alias("role"), unescape(body, template).alias("text"))

    joined = formatted.withColumn("formatted", text).withColumn("learned", F.array_join(learned, ""))
    # The last part stands after the end of the last turn and is empty.
    return joined.withColumn("turns", F.transform(F.slice(split, 1, F.size(split) - 1), turn))
