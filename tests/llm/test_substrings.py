from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from domainsieve.llm.substrings import (
    WindowCountConfig,
    _preaggregate_windows,
    _build_super_kmers,
    _count_ngrams,
    remove_repeated_passages,
    substring_dedup,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    max_text_by_id,
    documents,
    apply_random_edits,
    random_text,
    sample_rows,
    sha256,
    split_words,
)


def reference_removal(rows, window_size):
    words_by_id = {
        doc_id: split_words(text) for doc_id, text in max_text_by_id(rows).items()
    }
    windows_by_id = {
        i: [
            " ".join(doc_words[pos : pos + window_size])
            for pos in range(len(doc_words) - window_size + 1)
        ]
        for i, doc_words in words_by_id.items()
    }
    window_counts = Counter(
        window for doc_windows in windows_by_id.values() for window in doc_windows
    )
    for doc_id, words in words_by_id.items():
        removed_positions = {
            pos + offset
            for pos, window in enumerate(windows_by_id[doc_id])
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), sha256(
            " ".join(
                word for pos, word in enumerate(words) if pos not in removed_positions
            )
        )


def collect_with_text_hashes(df):
    return [(*row[:3], sha256(" ".join(split_words(row.text)))) for row in df.collect()]


@pytest.mark.parametrize(
    "counting",
    [
        WindowCountConfig(),
        WindowCountConfig(bucket_words=500, frequent_count=3),
        WindowCountConfig(3, bucket_words=900),
    ],
)
def test_matches_brute_force(spark, monkeypatch, counting):
    monkeypatch.setattr("domainsieve.llm.parcels.FAN_OUT", 4)
    passage = random_text("passage", 90)
    texts = [
        f"{random_text(i, i)} {apply_random_edits(passage, i, i % 3)}\n{random_text(-i, 40)}"
        for i in range(100)
    ]
    texts += [
        "a " * 9000,
        "b " * 35,
        "c " * 36,
        random_text(1, 34),
        random_text("twice", 35) + " , " + random_text("twice", 35),
    ]
    texts += [
        random_text("case", 50),
        random_text("case", 50).upper(),
        random_text("gap", 50),
        random_text("gap", 50).replace(" ", "\t "),
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeated_passages(documents(spark, rows), counting)
    assert_rows(
        collect_with_text_hashes(result_df),
        reference_removal(rows, counting.window_words),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, {1: "é\tx a b c\ny", 2: "a  b c", 3: None, 4: " z\n"})
    result_df = remove_repeated_passages(docs_df, WindowCountConfig(3))
    assert_rows(
        result_df,
        [(1, 6, 3, "é\tx \ny"), (2, 3, 3, ""), (3, 0, 0, None), (4, 1, 0, " z\n")],
    )


def test_passage_shared_by_all_documents_does_not_cause_bucket_skew():
    texts = [
        f"{random_text(i, 60)} {random_text('hot', 50)} {random_text(-i, 60)}"
        for i in range(1, 2001)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    config = WindowCountConfig()
    frequent_ngrams = np.sort(
        _count_ngrams(config, batch)["gram"].drop_null().to_numpy().astype(np.uint64)
    )
    bucket_sizes = np.bincount(
        _preaggregate_windows(
            _build_super_kmers(config, frequent_ngrams, 100, batch), 35, 100
        )["bucket"].to_numpy()
    )
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_tables):
    expected = reference_removal(
        sample_rows(sample_tables, "documents", "doc_id", "text"), 35
    )
    assert_rows(substring_dedup(spark, sample_tables), expected)
