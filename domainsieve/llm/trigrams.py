"""Build a trigram index of documents and derive Boolean trigram queries from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both the index and the queries ignore ASCII
case and do not distinguish non-ASCII characters, which can cause false positives but no false negatives.
"""

from __future__ import annotations

import operator
import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    lower,
    regexp_replace,
    shiftright,
    struct,
    when,
)

_MAX_EXPANSIONS = 16
_CHUNK_BYTES = 1 << 14
# Syntax that Python parses differently from Java, which runs the patterns: nested and intersected character classes,
# some escapes, and the flags for Unicode case and comments.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-zA-Z-]*[uUx]")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over ``terms`` (trigrams or subqueries): AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _expand_character_class(members: Sequence[tuple]) -> set[str] | TrigramQuery:
    code_points = set()
    for opcode, value in members:
        if opcode is _parser.LITERAL and value < 127:
            code_points.add(value)
        elif opcode is _parser.RANGE and value[1] < 127:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    chars = {chr(code_point).lower() for code_point in code_points}
    return chars if len(chars) <= _MAX_EXPANSIONS // 2 else MATCH_ALL


def _analyse_element(opcode: object, value: object) -> set[str] | TrigramQuery:
    """Return the strings a regex element can match if there are few, otherwise a query that all its matches satisfy."""
    if opcode is _parser.LITERAL:
        return _expand_character_class([(opcode, value)])
    if opcode is _parser.IN:
        return _expand_character_class(value)
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {""}
    if opcode is _parser.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is _parser.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if max_repeats == 1 and isinstance(expansions := _analyse_sequence(body), set):
            return expansions if min_repeats else expansions | {""}
        return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_sequence(elements: Iterable[tuple]) -> set[str] | TrigramQuery:
    expansions, clauses = {""}, []
    for element in elements:
        result = _analyse_element(*element)
        if isinstance(result, TrigramQuery):
            clauses += [_as_query(expansions), result]
            expansions = {""}
        elif len(expansions) * len(result) > _MAX_EXPANSIONS:
            clauses.append(_as_query(expansions))
            expansions = result
        else:
            expansions = {prefix + suffix for prefix in expansions for suffix in result}
    return _all_of([*clauses, _as_query(expansions)]) if clauses else expansions


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text matching ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyse_sequence(_parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def build_trigram_index(texts: DataFrame) -> DataFrame:
    """Build an inverted index with a bitmap of matching ``documents`` per ``trigram`` and ``block`` of 64 ids.

    Save the index to search a corpus repeatedly. If it is used directly, Spark builds only the queried postings.
    """
    normalised = lower(regexp_replace("text", r"[^\x00-\x7F]+", "\x7f")).cast("binary")
    return (
        texts.select("doc_id", normalised.alias("bytes"))
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(length(bytes) - 2, 1), {_CHUNK_BYTES})) AS start",
        )
        .selectExpr("doc_id", f"substring(bytes, start, {_CHUNK_BYTES + 2}) AS chunk")
        .selectExpr(
            "*",
            "explode(if(length(chunk) > 2, sequence(1, length(chunk) - 2), NULL)) AS start",
        )
        .groupBy(
            expr("string(substring(chunk, start, 3)) AS trigram"),
            shiftright("doc_id", 6).alias("block"),
        )
        .agg(expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS documents"))
    )


def _match_bitmap(term: TrigramQuery | str) -> Column:
    """Aggregate a block's postings into a bitmap of the documents that satisfy ``term``."""
    if isinstance(term, str):
        return bit_or(when(col("trigram") == term, col("documents")).otherwise(0))
    return reduce(
        Column.bitwiseAND if term.needs_all else Column.bitwiseOR,
        map(_match_bitmap, term.terms),
    )


def search_index(index: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """Return ``(doc_id, candidate_for)`` for each matching document, with the names of the ``queries`` it satisfies."""
    query_trigrams = sorted(
        reduce(operator.or_, (query.trigrams() for query in queries.values()), set())
    )
    results = [
        struct(lit(name).alias("name"), _match_bitmap(query).alias("bits"))
        for name, query in queries.items()
    ]
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(array(*results).alias("results"))
    )
    return (
        blocks.selectExpr("block", "inline(results)")
        .filter("bits != 0")
        .selectExpr(
            "block",
            "name",
            "explode(filter(sequence(0, 63), at -> bit_get(bits, at) = 1)) AS at",
        )
        .groupBy(expr("shiftleft(block, 6) | at").alias("doc_id"))
        .agg(collect_list("name").alias("candidate_for"))
    )
