"""Tests for secret scanning and redaction. All credentials are fake."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domainsieve.llm.secret_scans import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    secret_scan,
)
from domainsieve.llm.trigrams import (
    MATCH_ALL,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    max_text_by_id,
    documents,
    uses_python_workers,
    sample_rows,
    sha256,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
    *((rule.kind, rule.pattern, 0, 1) for rule in FORMAT_RULES),
]
TEXTS = [
    '😀é PassWord\' = "abcdefghijkl" and api_key:abcdefghijk then APIKEY=' + "0" * 16,
    "token=secret: abcdefghijklmnop",
    "toKen=abcdefghijklmnop",
    "AKIA" + "X" * 13 + " AKIA" + "1" * 16 + " akia" + "X" * 20,
    "f" * 15 + "g" + "f" * 16,
    "ghp_"
    + "x" * 36
    + " postgres://nobody:madeup@host.test -----BEGIN FAKE PRIVATE KEY-----",
    "x" * (2**14 - 2) + "AKIA" + "Z" * 16,
    " ".join(f"{number:016x}" for number in range(20_000)),
]


def reference_findings(text):
    findings = (
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return sorted(findings)


def satisfies(query, text):
    if isinstance(query, str):
        return query in ascii_lower(text)
    return (all if query.needs_all else any)(
        satisfies(term, text) for term in query.terms
    )


def test_findings_match_reference_scan(spark, both_routes):
    rows = [*EDGE_CASE_ROWS, *enumerate(TEXTS, 60), (-70, TEXTS[0])]
    findings_df = find_secrets(documents(spark, rows)).select("doc_id", "secrets")
    assert sorted(findings_df.collect()) == [
        (doc_id, reference_findings(text))
        for doc_id, text in max_text_by_id(rows).items()
    ]


def test_index_returns_only_documents_with_matching_trigrams(spark):
    index = build_trigram_index(
        documents(
            spark, {-1: "Colour", 63: "COLOR", 64: "col or", 65: "grey colo", 66: None}
        )
    )
    candidates_df = search_index(
        index,
        {
            "hue": build_trigram_query("colou?r"),
            "shade": build_trigram_query(r"gr[ae]y\s+\w+"),
        },
    )
    assert_rows(candidates_df, [(-1, ["hue"]), (63, ["hue"]), (65, ["shade"])])
    assert not uses_python_workers(candidates_df)


def test_verifies_only_candidates_unless_rule_has_no_trigram(spark):
    docs_df = documents(spark, {1: "key-1 22", 2: "key-2 33"})
    findings_df = find_secrets(
        docs_df,
        [SecretRule("key", r"key-\d"), SecretRule("pin", r"\d\d")],
        build_trigram_index(docs_df.filter("doc_id = 1")),
    )
    assert_rows(
        findings_df.select("doc_id", "secrets.kind"),
        [(1, ["key", "pin"]), (2, ["pin"])],
    )


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)*", r"\p{L}abc", "[a[bc]]def", "(?iu)key", "éàü"]
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "bC", "abc", "cab", "é", "[ab]", "[a-z]", "[^a]", "."]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(inner, st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4}"])).map(
            lambda p: f"(?:{p[0]}){p[1]}"
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    assert satisfies(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcCzé")),
    )


def test_redaction_merges_overlapping_findings(spark):
    docs_df = documents(
        spark, {1: f"é token={'a' * 16}, {'b' * 16}.", 2: "clean", 3: None}
    )
    assert_rows(
        find_secrets(docs_df).select("doc_id", redact_secrets()),
        [(1, "é [assign], [hex]."), (2, "clean"), (3, None)],
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_tables):
    expected = []
    for doc_id, text in sample_rows(sample_tables, "documents", "doc_id", "text"):
        findings = [
            (rule_index, f"{kind}:{start}:{end}")
            for start, rule_index, kind, end in reference_findings(text)
        ]
        counts = [
            sum(rule_index == base_rule_index for rule_index, _ in findings)
            for base_rule_index in range(3)
        ]
        digest = sha256(
            ",".join(span for rule_index, span in findings if rule_index < 3)
        )
        expected.append(
            (doc_id, *counts, digest, ",".join(span for _, span in findings))
        )
    assert_rows(secret_scan(spark, sample_tables), expected)
    assert any(row[-1] for row in expected)
