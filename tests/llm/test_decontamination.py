from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
import pytest

from domainsieve.llm.decontamination import (
    benchmark_contamination,
    compile_patterns,
    find_contamination,
)
from domainsieve.llm.words import Words
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    max_text_by_id,
    documents,
    random_text,
    sample_rows,
    sha256,
    with_conflicting_columns,
)


def reference_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_search(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in max_text_by_id(rows).items():
        words = reference_words(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(words[start : start + ngram_size]):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def search(spark, rows, items, **options):
    benchmark_df = with_conflicting_columns(
        make_df(spark, "item_id long, text string", items)
    )
    result_df = find_contamination(documents(spark, rows), benchmark_df, **options)
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids")


@pytest.mark.parametrize("shard_bytes", [1 << 20, 900])
def test_matches_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    items = [
        (item_id, random_text(item_id, length, 3))
        for item_id, length in enumerate([4, 5, 7, 9, 10, 11, 30, 60] * 2)
    ]
    items += [
        (20, "ONE!"),
        (20, "ONE!"),
        (21, None),
        (22, " ... "),
        (None, "comes-twice"),
        (23, "straße ÉtÉ "),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, random_text(-doc_id, doc_id * 9, 3).replace("0 w", "0, \nW"))
            for doc_id in range(60)
        ),
    ]
    assert_rows(
        search(spark, rows, items, shard_bytes=shard_bytes),
        reference_search(rows, items),
    )


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(doc_id, "b a") for doc_id in range(40)]
    assert_rows(
        search(spark, rows, [(1, "a b")]), [(doc_id, 2, 0, []) for doc_id in range(40)]
    )


def test_shift_table_skips_most_uncontaminated_text(monkeypatch):
    (patterns,) = compile_patterns(
        pa.table({"item_id": ["1"], "text": [random_text(1, 500)]}), 10
    )
    original_cells = patterns._cells
    lookup_counts = []
    monkeypatch.setattr(
        patterns,
        "_cells",
        lambda hashes, end_positions: lookup_counts.append(len(end_positions))
        or original_cells(hashes, end_positions),
    )
    patterns.stops(Words(pa.array([random_text(2, 50_000)])).hashes())
    assert sum(lookup_counts) < 50_000 / 7


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]).collect() == []
    assert search(spark, [(1, "a")], []).collect() == [(1, 1, 0, [])]


def test_sample_corpus_matches_reference(spark, sample_tables):
    rows = sample_rows(sample_tables, "documents", "doc_id", "text")
    reference_rows = list(
        reference_search(
            rows, sample_rows(sample_tables, "benchmark", "item_id", "text")
        )
    )
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in reference_rows
    ]
    assert_rows(benchmark_contamination(spark, sample_tables), expected)
    assert any(row[-1] for row in expected)
