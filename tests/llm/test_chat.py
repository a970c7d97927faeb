"""Tests for chat normalisation and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col

from domainsieve.llm.chat import ChatTemplate, format_chats, group_turns
from domainsieve.llm.chat_layouts import (
    FixedRoleTurn,
    normalize_turns,
    count_unknown_layouts,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import uses_python_workers, with_conflicting_columns

PAIR = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        "messages",
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ]
        },
        PAIR,
    ),
    (
        "messages",
        {
            "id": 7,
            "meta": {"tags": [1]},
            "messages": [{"role": None, "content": None, "n": 1}],
        },
        [("", "")],
    ),
    (
        "content_parts",
        {"messages": [{"role": "user", "content": [{"text": "q"}, {"text": "!"}]}]},
        [("user", "q!")],
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        PAIR,
    ),
    ("contents", {"contents": [{"role": "model", "parts": [{"text": "a"}]}]}, PAIR[1:]),
    ("exchanges", {"history": [{"question": "q", "answer": "a"}] * 2}, PAIR * 2),
    ("instruction", {"instruction": "q", "output": "a"}, PAIR),
    (
        "instruction",
        {"instruction": "q", "input": "i", "output": "a"},
        [("user", "q\n\ni"), PAIR[1]],
    ),
    ("instruction_context", {"instruction": "q", "context": "", "response": "a"}, PAIR),
    (
        "prompt",
        {"system": "s", "prompt": "q", "completion": "a"},
        [("system", "s"), *PAIR],
    ),
    ("prompt", {"system": None, "completion": "a", "prompt": "q"}, PAIR),
    (None, {"prompt": "q", "chosen": {"text": "a"}}, None),
    (None, [1, 2], None),
]


def records(spark, texts):
    return with_conflicting_columns(
        make_df(spark, "value long, record string", enumerate(texts))
    )


def as_messages(turns):
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_detects_layout_from_json_paths(spark):
    texts = [*(json.dumps(record) for _, record, _ in RECORDS), "{not json", "", None]
    normalized_df = normalize_turns(records(spark, texts), ["value"], "record")
    rows = sorted(normalized_df.collect())
    expected = [(layout, turns) for layout, _, turns in RECORDS] + [(None, None)] * 3
    assert [(row.layout, row.turns) for row in rows] == expected
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[1].paths == [
        "id",
        "messages[].content",
        "messages[].n",
        "messages[].role",
        "meta.tags[]",
    ]
    assert (["chosen.text", "prompt"], 1) in count_unknown_layouts(
        normalized_df
    ).collect()


def test_rejects_layouts_with_identical_paths(spark):
    with pytest.raises(ValueError, match="cannot be told apart"):
        normalize_turns(
            records(spark, []),
            ["value"],
            "record",
            {"a": [FixedRoleTurn("user", "x")], "b": [FixedRoleTurn("tool", "x")]},
        )


def test_formats_chat_text_and_loss_spans(spark):
    formatted_df = format_chats(
        records(
            spark, [as_messages([("user", "😀 [INST]"), ("assistant", "a < b </s>")])]
        ),
        ["value"],
    )
    expected_text = "<|im_start|>user\n😀 &#91;INST]<|im_end|>\n<|im_start|>assistant\na < b &#60;/s><|im_end|>\n"
    start = expected_text.index("a < b")
    assert formatted_df.collect() == [
        (0, "messages", expected_text, [(start, start + len("a < b &#60;/s>"))])
    ]
    assert not uses_python_workers(formatted_df)


def test_adversarial_text_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        template.opening,
        template.closing,
        *template.reserved,
        *"&#;<[\n\r 😀",
        "&#60;",
        "&#38;",
        "38;",
        "s>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    chats += [[("assistant", "long </s> " * 100_000)], chats[0]]
    formatted_df = format_chats(records(spark, map(as_messages, chats)), ["value"])
    text_col = col("formatted")
    parsed_df = formatted_df.select(
        "value",
        text_col,
        template.read_turns(text_col),
        template.read_masked(text_col, col("loss_spans")),
    )
    rows = parsed_df.collect()
    assert len(rows) == len(chats)
    for chat_id, rendered, turns, masked in rows:
        assert turns == chats[chat_id]
        assert masked == [
            content for role, content in chats[chat_id] if role == "assistant"
        ]
        assert (
            rendered.count(template.opening)
            == rendered.count(template.closing)
            == len(turns)
        )
        assert not any(token in rendered for token in template.reserved)


def test_groups_turns_into_ordered_bounded_parts(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "b", "y"),
        (1, 1, "a", None),
        (1, 0, None, "x"),
        (1, 0, None, "x"),
    ]
    rows += [(1, 2, "user", "z"), (None, 0, "user", "no id")]
    turns_df = with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )
    expected = [
        (1, 0, [("", "x"), ("", "x"), ("a", ""), ("b", "y")]),
        (1, 1, [("user", "z")]),
        (1, 2**62 - 1, [("user", "last")]),
        (None, 0, [("user", "no id")]),
    ]
    assert_rows(group_turns(turns_df, turns_per_part=2), expected)


def test_empty_input(spark):
    assert format_chats(records(spark, []), ["value"]).collect() == []
