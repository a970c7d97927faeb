from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from domainsieve.llm.language import (
    filter_by_language_confidence,
    language_id,
    predict_language,
    compute_text_code_lengths,
    train_context_trees,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_conflicting_columns,
)

TRAINING = [
    ("en", "the cat sat on the mat and the other cat sat there"),
    ("en", "then the weather was better"),
    ("fr", "le chat était là où le thé est resté"),
    ("en", None),
    ("en", "a"),
    (None, "zzzz"),
]


def train(spark, rows=TRAINING, **options):
    return train_context_trees(
        make_df(spark, "lang string, text string", rows), **options
    )


def with_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def reference_code_length(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in with_contexts(training_text, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0
    for context, byte in with_contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    trees = train(spark, order=order)
    texts = ["the cat was there", "t", "", "où est le thé ?", "😀\x00"]
    training_sets = [
        [text for label, text in TRAINING if label == lang and text]
        for lang in ("en", "fr")
    ]
    expected = [
        [
            reference_code_length(training_texts, text, order)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert list(trees) == ["en", "fr"]
    assert compute_text_code_lengths(
        list(trees.values()), pa.array(texts)
    ) == pytest.approx(np.array(expected))


def test_pruned_trees_respect_max_grams_and_probabilities_sum_to_one(spark):
    trees = train(spark, max_grams=40)
    assert (
        sum(len(level.grams) for tree in trees.values() for level in tree.levels) == 40
    )
    for context in (b" the", b"zzzt", b"qqqq"):
        ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
        assert np.exp2(-trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_prediction_handles_edge_cases_and_breaks_ties_alphabetically(spark):
    trees = train(spark, [("b", "the same text"), ("a", "the same text")])
    rows = [*EDGE_CASE_ROWS, (1, "12 ?! 😀"), (2, "漢")]
    predictions_df = documents(spark, rows).select(
        "doc_id", predict_language(spark, trees, "text").alias("found")
    )
    expected = [
        (i, "a", 0.5) if any(map(str.isalpha, text or "")) else (i, "und", 0.0)
        for i, text in rows
    ]
    assert_rows(
        predictions_df.select("doc_id", "found.lang_pred", "found.score"), expected
    )


def test_filters_out_unknown_languages_and_non_alphabetic_text(spark):
    rows = [
        (None, *TRAINING[0]),
        (None, *TRAINING[2]),
        (1, None, "the cat"),
        (2, None, "漢字の文章"),
        (3, None, "1 2"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, lang string, text string", rows)
    )
    assert_rows(
        filter_by_language_confidence(docs_df),
        [(*row, *CONFLICTING_COLUMNS) for row in rows[:3]],
    )
    assert_rows(
        filter_by_language_confidence(docs_df.filter("lang IS NULL")).select("doc_id"),
        [(1,), (2,)],
    )
    assert filter_by_language_confidence(docs_df.limit(0)).collect() == []


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, "hidden" if zlib.crc32(b"%d" % i) % 4 == 2 else "en", f"text {i}")
        for i in range(20)
    ]
    make_df(spark, "doc_id long, lang string, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions_df = language_id(spark, str(tmp_path)).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert_rows(predictions_df, [(i, lang == "hidden", "en") for i, lang, _ in rows])


def test_accuracy_on_held_out_documents(spark, sample_tables):
    labels = dict(sample_rows(sample_tables, "documents", "doc_id", "lang"))
    predictions = language_id(spark, sample_tables).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.98 * len(is_correct) > 0
    )
