"""Formatting conversations as training text with a loss mask, in native expressions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.expressions import let, prefix_sums, span, substrings
from ledgerline.llm.reply_trees import best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, role, `role_end`, text, `turn_end`.

    Within roles and texts, backslashes are doubled, and a backslash is put after the first
    character of each marker and `reserved` string. So no message can pose as another turn, and
    `unescape` gives back exactly what was said.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that never appear in an escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """`text` without any control string."""
        any_control = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(text, rf"(?s)\\|(?={any_control}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The turns (``role``, ``text``) of a formatted conversation."""

        def turn(written: Column) -> Column:
            body = F.substring(written, len(self.turn_start) + 1, F.length(written))
            role, text = (
                F.split_part(body, F.lit(self.role_end), F.lit(n)) for n in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        written = F.split(formatted, re.escape(self.turn_end))
        return F.transform(F.filter(written, lambda one: one != ""), turn)

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text under each span of the loss mask."""
        return F.transform(
            substrings(formatted, loss_spans), lambda text: self.unescape(text)
        )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """`conversations` plus the ``formatted`` text of their ``turns``, and its ``loss_spans``.

    The spans, in code points, cover the text of each turn in a trained role. A null role or text
    is empty, no turns give an empty text, and null turns give null.
    """

    def written(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(turn[n], F.lit(""))) for n in ("role", "text")
        )
        return F.struct(
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias(
                "head"
            ),
            text.alias("body"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def whole(part: Column) -> Column:
        return F.concat(part["head"], part["body"], F.lit(template.turn_end))

    def masked(part: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return F.when(part["trained"], span(end - F.length(part["body"]), end))

    def laid_out(parts: Column) -> Column:
        ends = prefix_sums(F.transform(parts, lambda part: F.length(whole(part))))
        return F.struct(
            F.array_join(F.transform(parts, whole), "").alias("formatted"),
            F.array_compact(F.zip_with(parts, ends, masked)).alias("loss_spans"),
        )

    layout = let(F.transform("turns", written), laid_out)
    return conversations.drop("formatted", "loss_spans").select(
        "*", F.inline(F.array(layout))
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Each path that `best_branches` chooses, formatted as one conversation.

    An empty table gives no rows.
    """
    return format_turns(best_branches(messages, branches), template).drop("turns")
