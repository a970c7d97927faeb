"""Turning JSON records of many chat and instruction layouts into canonical turns, with built-in functions only.

A record's fingerprint is a hash of its nested field paths. Each layout declares where its turns are, which determines
the fingerprints that it can have. So one lookup picks a record's mapping, whatever the order of its fields.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    struct,
    substr,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _string_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _list_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


@dataclass(frozen=True)
class FixedRoleTurn:
    """One turn of a fixed role, whose text is at ``path``. A text at ``addition`` follows after an empty line."""

    role: str
    path: str
    optional: bool = False
    addition: str | None = None

    def paths(self) -> dict[str, bool]:
        """The paths that are read, and whether each must be there."""
        return {self.path: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, value: Column) -> Column:
        text = _string_at(value, self.path)
        if self.addition:
            text = concat_ws(
                "\n\n", text, nullif(_string_at(value, self.addition), lit(""))
            )
        turns = array(_turn_struct(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageTurn:
    """One turn that names its own role, in the words that ``roles`` translates. Other roles stay as they are."""

    role_path: str
    text_path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        return {self.role_path: True, self.text_path: True}

    def turns(self, value: Column) -> Column:
        named = _string_at(value, self.role_path)
        role = coalesce(
            *(when(named == theirs, ours) for theirs, ours in self.roles.items()), named
        )
        parts, _, inner = self.text_path.partition("[].")
        if not inner:
            return array(_turn_struct(role, _string_at(value, self.text_path)))
        texts = transform(_list_at(value, parts), lambda part: _string_at(part, inner))
        return array(_turn_struct(role, array_join(texts, "")))


@dataclass(frozen=True)
class RepeatedTurns:
    """The turns that ``parts`` find in each element of the list at ``path``."""

    path: str
    parts: Sequence[FixedRoleTurn | MessageTurn | RepeatedTurns]

    def paths(self) -> dict[str, bool]:
        return {
            f"{self.path}[].{path}": needed
            for part in self.parts
            for path, needed in part.paths().items()
        }

    def turns(self, value: Column) -> Column:
        return flatten(
            transform(
                _list_at(value, self.path),
                lambda element: _extract_turns(self.parts, element),
            )
        )


Layouts = Mapping[str, Sequence[FixedRoleTurn | MessageTurn | RepeatedTurns]]

_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_TURN,
        RepeatedTurns("messages", [MessageTurn("role", "content")]),
    ],
    "content_parts": [
        _SYSTEM_TURN,
        RepeatedTurns("messages", [MessageTurn("role", "content[].text")]),
    ],
    "speakers": [
        _SYSTEM_TURN,
        RepeatedTurns(
            "conversations",
            [MessageTurn("from", "value", {"human": "user", "gpt": "assistant"})],
        ),
    ],
    "contents": [
        RepeatedTurns(
            "contents", [MessageTurn("role", "parts[].text", {"model": "assistant"})]
        )
    ],
    "exchanges": [
        _SYSTEM_TURN,
        RepeatedTurns(
            "history",
            [FixedRoleTurn("user", "question"), FixedRoleTurn("assistant", "answer")],
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", addition="input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "instruction_context": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", addition="context"),
        FixedRoleTurn("assistant", "response"),
    ],
    "prompt": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
}


def _extract_turns(
    parts: Sequence[FixedRoleTurn | MessageTurn | RepeatedTurns], value: Column
) -> Column:
    return concat(*(part.turns(value) for part in parts))


def _child_nodes(node: Column) -> Column:
    """The fields of an object or the elements of a list, each with its path; of any other value, itself."""

    def child(step: Column, value: Column) -> Column:
        return struct(concat(node.path, step).alias("path"), value.alias("value"))

    fields = map_entries(try_variant_get(node.value, "$", "map<string, variant>"))
    elements = try_variant_get(node.value, "$", "array<variant>")
    return coalesce(
        transform(
            fields, lambda entry: child(concat(lit("."), entry.key), entry.value)
        ),
        transform(elements, lambda element: child(lit("[]"), element)),
        array(node),
    )


def field_paths(value: Column, depth: int) -> Column:
    """The sorted distinct paths, such as ``messages[].role``, of a variant's leaves, down to ``depth`` steps."""
    nodes = array(struct(lit("").alias("path"), value.alias("value")))
    for _ in range(depth):
        nodes = flatten(transform(nodes, _child_nodes))
    paths = transform(nodes, lambda node: substr(node.path, lit(2)))
    return array_sort(array_remove(array_distinct(paths), ""))


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(paths, "\n"))


def _iter_layout_path_sets(
    parts: Sequence[FixedRoleTurn | MessageTurn | RepeatedTurns],
) -> Iterator[tuple[str, ...]]:
    """The sorted paths of a layout, with and without each optional one."""
    paths = {path: needed for part in parts for path, needed in part.paths().items()}
    for choice in itertools.product(
        *([path] if needed else [path, None] for path, needed in paths.items())
    ):
        yield tuple(sorted(filter(None, choice)))


def normalize_turns(
    records: DataFrame, keys: Sequence[str], record: str, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """The ``keys`` of each JSON ``record`` with its ``paths``, ``fingerprint``, ``layout`` and ``turns``.

    Paths that no layout reads, such as ids and metadata, are left out of the fingerprint. A record that is null, is
    not JSON, fits no layout, or has a text beyond the JSON parser's 20 million characters keeps its row, with a null
    layout and null turns. Null roles and texts become empty. Every row gives one row, also repeated ones, and other
    columns are ignored. Nothing is shuffled.
    """
    names = {}
    for name, parts in layouts.items():
        for shape in _iter_layout_path_sets(parts):
            if names.setdefault(shape, name) != name:
                raise ValueError(
                    f"the layouts {names[shape]} and {name} cannot be told apart"
                )
    known = sorted({path for shape in names for path in shape})
    depth = max(1 + path.count(".") + path.count("[]") for path in known)
    fingerprints = array(*(_fingerprint(lit(list(shape))) for shape in names))
    registry = map_from_arrays(fingerprints, lit(list(names.values())))
    mapped = (
        when(col("layout") == name, _extract_turns(parts, col("value")))
        for name, parts in layouts.items()
    )
    return (
        records.select(
            struct(*keys).alias("key"), try_parse_json(record).alias("value")
        )
        .withColumn("paths", field_paths(col("value"), depth))
        .withColumn("fingerprint", _fingerprint(array_intersect("paths", lit(known))))
        .withColumn("layout", try_element_at(registry, "fingerprint"))
        .select(
            "key.*",
            "paths",
            "fingerprint",
            "layout",
            coalesce(*mapped).cast(TURNS_SCHEMA).alias("turns"),
        )
    )


def count_unknown_layouts(converted: DataFrame) -> DataFrame:
    """The field paths of the records that ``canonical_turns`` could not map, and how many records have them."""
    return (
        converted.filter("layout IS NULL")
        .groupBy("paths")
        .agg(count("*").alias("records"))
    )
