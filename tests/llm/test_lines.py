from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from domainsieve.llm import lines
from domainsieve.llm.lines import (
    SIMILARITY_PERCENT,
    drop_duplicate_lines,
    line_dedup,
    remove_duplicate_lines,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    max_text_by_id,
    documents,
    apply_random_edits,
    random_text,
    uses_python_workers,
    sample_rows,
    split_words,
)


def reference_dedup(rows, threshold_percent=SIMILARITY_PERCENT):
    """Deduplicate lines by Jaccard similarity, comparing each with every earlier line that shares a word."""
    set_sizes = []
    inverted_index = defaultdict(list)
    result = []
    for doc_id, text in max_text_by_id(rows).items():
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = set(split_words(line))
            overlap_counts = Counter(
                candidate_id for word in words for candidate_id in inverted_index[word]
            )
            if any(
                100 * n
                >= threshold_percent * (len(words) + set_sizes[candidate_id] - n)
                for candidate_id, n in overlap_counts.items()
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            for word in words:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(words))
        result.append((doc_id, removed_indices, text and "\n".join(retained_lines)))
    return result


def make_similar_lines(seed, n_lines):
    rng = random.Random(seed)
    base_lines = [
        random_text(
            line_seed, rng.choice([6, 9, 14, 30, 66, 72, 200]), rng.choice([12, 400])
        )
        for line_seed in range(40)
    ]
    return [
        apply_random_edits(
            rng.choice(base_lines), rng.random(), rng.choice([0, 1, 1, 2, 3, 5])
        )
        for _ in range(n_lines)
    ]


def test_removes_duplicate_line_even_if_earlier_match_is_removed(spark):
    docs = {2: "a b c d e f\nA b c d\n\n\nq", 1: "a b c d\r\nd c  b a e\nq"}
    expected = [(1, [1], "a b c d\r\nq"), (2, [0, 4], "A b c d\n\n")]
    assert_rows(
        remove_duplicate_lines(documents(spark, docs), rarity_cells=64), expected
    )


@pytest.mark.parametrize(
    "percent, common", [(SIMILARITY_PERCENT, 20), (50, 10**9), (100, 0)]
)
def test_matches_brute_force(spark, monkeypatch, percent, common):
    monkeypatch.setattr(lines, "_COMMON", common)
    rows = [(doc_id, "\n".join(make_similar_lines(doc_id, 8))) for doc_id in range(100)]
    assert_rows(
        remove_duplicate_lines(documents(spark, rows), percent, 1000),
        reference_dedup(rows, percent),
    )


def test_prefixes_use_rarest_words_without_python_workers_or_per_row_lookup_table(
    spark,
):
    docs_df = documents(
        spark, {i: f"all own{i} half{i % 2} tenth{i % 10}" for i in range(100)}
    )
    signatures_df = lines._build_signatures(
        lines._tokenise_lines(docs_df).selectExpr("*", "1 AS copies"), 50, 1 << 16
    )
    levels_df = lines._build_postings(signatures_df).select("rest", "level").distinct()
    assert_rows(
        levels_df,
        [
            (n_remaining, int(4 * math.log2(1 + frequency)))
            for n_remaining, frequency in ((4, 1), (3, 10), (2, 50))
        ],
    )
    assert not uses_python_workers(signatures_df)
    assert not re.search(
        r"Subquery subquery#\d+, \[id=#\d+\] AS levels",
        signatures_df._jdf.queryExecution().toString(),
    )


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = lines._verified
    candidate_counts = []

    def verify_spy(texts_df, candidates_df, threshold_percent):
        candidate_counts.append(candidates_df.count())
        return original_verify(texts_df, candidates_df, threshold_percent)

    monkeypatch.setattr(lines, "_verified", verify_spy)
    docs = {doc_id: f"{random_text(0, 30)} own{doc_id}" for doc_id in range(5000)}
    non_empty_df = remove_duplicate_lines(
        documents(spark, docs), rarity_cells=1 << 16
    ).filter("text != ''")
    assert [row.doc_id for row in non_empty_df.collect()] == [0]
    assert sum(candidate_counts) < 3 * len(docs)


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    docs_df = documents(
        spark, {1: "a b\nc", 2: "c\n\na b", 3: "c\nnew", 4: None, 5: ""}
    ).selectExpr("*", "9 AS n_chars")
    expected = [(1, "a b\nc", 9), (3, "new", 3), (4, None, 9), (5, "", 9)]
    deduplicated_df = drop_duplicate_lines(docs_df, rarity_cells=64)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df,
        [
            (doc_id, text, *CONFLICTING_COLUMNS, n_chars)
            for doc_id, text, n_chars in expected
        ],
    )


def test_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, []), rarity_cells=64).collect() == []


def test_sample_corpus_matches_reference(spark, tiny_tables):
    reference_rows = reference_dedup(
        sample_rows(tiny_tables, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, len(removed_indices), ",".join(map(str, removed_indices)), text)
        for doc_id, removed_indices, text in reference_rows
    ]
    assert_rows(line_dedup(spark, tiny_tables), expected)
