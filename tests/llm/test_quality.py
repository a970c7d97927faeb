from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import sentencepiece

from domainsieve.llm.quality import (
    VOCABULARIES,
    fertility_quality,
    evaluate_quality,
    measure_fertility,
)
from domainsieve.llm.vocabularies import Vocabulary
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.read(name) for name in VOCABULARIES]


def reference_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_reference_on_edge_cases(spark, vocabularies):
    half_repeated = "a b c d e " * 10 + random_text(1, 50, 10**6)
    texts = [
        "a a a a",
        "x\n\n \nx\n \nx\r\nx",
        "<#> 5%",
        random_text(0, 49),
        random_text(0, 50),
    ]
    texts += [half_repeated, "e " + half_repeated]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    quality_df = evaluate_quality(documents(spark, rows), vocabularies)
    assert_rows(
        quality_df.select(*BASE_COLUMNS), [reference_base_counts(*row) for row in rows]
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_fertility_metrics_match_full_text_encoding(spark, vocabularies):
    text = "The quick brown fox meets the other fox 🦩 at noon."
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    token_ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(token_ids) * math.log2(n / len(token_ids))
        for n in Counter(token_ids).values()
    )
    row = measure_fertility(documents(spark, {1: text}), vocabularies[:1]).first()
    assert row.chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(token_ids)
    )
    assert row.fallback_share == pytest.approx(4 / len(token_ids))
    assert row.token_entropy == pytest.approx(entropy / math.log2(len(token_ids)))


def test_thresholds_are_per_script_and_unaffected_by_duplicates(spark, vocabularies):
    def generate_text(seed, alphabet):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(200)
        )

    latin_docs = {i: generate_text(i, "aeioulnrstdmk") for i in range(20)}
    tamil_docs = {100 + i: generate_text(i, "கசடதபறயரலவழள") for i in range(20)}
    low_quality_docs = dict.fromkeys(
        range(200, 240), " ".join(f"{word}🦩🦩" for word in latin_docs[0].split())
    )
    quality_by_id = {
        row.doc_id: row
        for row in evaluate_quality(
            documents(spark, latin_docs | tamil_docs | low_quality_docs), vocabularies
        ).collect()
    }
    assert {
        doc_id for doc_id, row in quality_by_id.items() if not row.kept
    } == low_quality_docs.keys()
    assert (quality_by_id[0].script, quality_by_id[100].script) == ("Latin", "Tamil")
    assert {"chars_per_token", "fallback_share"} <= set(quality_by_id[200].out_of_band)


def test_empty_input(spark, vocabularies):
    assert evaluate_quality(documents(spark, []), vocabularies).collect() == []


def test_sample_corpus_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_tables
):
    quality_rows = fertility_quality(spark, sample_tables).collect()
    rows = sample_rows(sample_tables, "documents", "doc_id", "text")
    assert_rows(
        [row[: len(BASE_COLUMNS)] for row in quality_rows],
        [reference_base_counts(*row) for row in rows],
    )
    labels = dict(sample_rows(sample_tables, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in quality_rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]
