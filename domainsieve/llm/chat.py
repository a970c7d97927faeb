"""Rendering canonical turns as training text with a loss mask, and reading that text back. Built-in functions only."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    zip_with,
)

from domainsieve.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, the role, a line feed, the text, ``closing`` and a line feed.

    Inside roles and texts, the first character of these markers and of the ``reserved`` strings of other templates is
    written as a numeric entity, as in HTML. So no text can forge a turn, and every text can be restored.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or set(control) & set("&#;") for control in self._controls
        ):
            raise ValueError("control strings need two characters and none of & # ;")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def escape(self, text: Column, *more: str) -> Column:
        for control in ("&#", *self._controls, *more):
            text = replace(
                text, lit(control), lit(f"&#{ord(control[0])};{control[1:]}")
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in dict.fromkeys(
            [*(control[0] for control in self._controls), "\n", "&"]
        ):
            text = replace(text, lit(f"&#{ord(character)};"), lit(character))
        return text

    def blocks(self, turns: Column) -> Column:
        """Each turn as its ``head``, ``body`` and ``tail``, and whether the body is ``trained`` on."""
        return transform(
            turns,
            lambda turn: struct(
                concat(
                    lit(self.opening), self.escape(turn.role, "\n"), lit("\n")
                ).alias("head"),
                self.escape(turn.text).alias("body"),
                lit(f"{self.closing}\n").alias("tail"),
                turn.role.isin(*self.trained_roles).alias("trained"),
            ),
        )

    def read_turns(self, formatted: Column) -> Column:
        """The turns that a formatted text was made from."""
        pattern = lit(
            f"(?s){re.escape(self.opening)}([^\n]*)\n(.*?){re.escape(self.closing)}\n"
        )
        return zip_with(
            regexp_extract_all(formatted, pattern, 1),
            regexp_extract_all(formatted, pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """The texts under the loss mask, as they were before escaping."""
        return transform(
            loss_spans,
            lambda at: self.unescape(formatted.substr(at.start + 1, at.end - at.start)),
        )


def group_turns(rows: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``(conv_id, part, turns)`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A long conversation comes in parts of ``turns_per_part`` turn numbers, so that no task has to hold it whole; the
    formatted parts, in order, are the formatted conversation. Rows without a turn number come last. Rows with the same
    number all stay, ordered by role and text. Null roles and texts become empty, and null ids form one conversation.
    """
    last = lit(2**63 - 1)
    numbered = rows.select(
        "conv_id",
        coalesce(col("turn").cast("long"), last).alias("turn"),
        struct(
            *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
        ).alias("said"),
    )
    parts = numbered.groupBy(
        "conv_id", expr(f"turn div {turns_per_part}").alias("part")
    )
    return parts.agg(
        array_sort(collect_list(struct("turn", "said")))["said"].alias("turns")
    )


def format_chats(
    records: DataFrame,
    keys: Sequence[str],
    record: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """The ``keys`` of each JSON ``record`` with its ``layout``, its ``formatted`` text and its ``loss_spans``.

    The spans count code points from 0, the end excluded, and cover exactly the texts of the trained roles. Long texts
    are kept whole. A record that ``canonical_turns`` cannot map gives nulls; see there for odd rows.
    """
    keyed = records.select(struct(*keys).alias("id"), col(record).alias("json"))
    converted = normalize_turns(keyed, ["id"], "json", layouts)
    return converted.withColumn("blocks", template.blocks(col("turns"))).selectExpr(
        "id.*",
        "layout",
        "array_join(transform(blocks, block -> concat(block.head, block.body, block.tail)), '') AS formatted",
        """aggregate(
            blocks,
            named_struct('chars', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>)),
            (done, block) -> named_struct(
                'chars', done.chars + length(block.head) + length(block.body) + length(block.tail),
                'spans', if(NOT block.trained, done.spans, concat(done.spans, array(named_struct(
                    'start', done.chars + length(block.head),
                    'end', done.chars + length(block.head) + length(block.body))))))
        ).spans AS loss_spans""",
    )
