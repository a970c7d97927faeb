from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from domainsieve.llm import near_duplicates
from domainsieve.llm.near_duplicates import (
    find_near_duplicate_groups,
    ngram_jaccard_join,
)
from domainsieve.llm.segments import JaccardSimilarity, post_signatures, scatter_crowded
from tests.helpers import assert_rows
from tests.llm.corpus import (
    ascii_lower,
    max_text_by_id,
    documents,
    apply_random_edits,
    random_text,
    sample_rows,
    split_words,
)


def reference_groups(rows, shingle_size=5, threshold_percent=75):
    """Group documents by Jaccard similarity, comparing each with every earlier one that shares a shingle."""
    set_sizes, inverted_index, component_ids = {}, defaultdict(list), {}
    for doc_id, text in max_text_by_id(rows).items():
        words = split_words(ascii_lower(text))
        shingles = {
            " ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        set_sizes[doc_id], component_ids[doc_id] = len(shingles), doc_id
        overlap_counts = Counter(
            candidate_id
            for shingle in shingles
            for candidate_id in inverted_index[shingle]
        )
        matched_components = {
            component_ids[i]
            for i, n in overlap_counts.items()
            if 100 * n >= threshold_percent * (len(shingles) + set_sizes[i] - n)
        }
        if matched_components:
            component_ids |= {
                member: min(matched_components)
                for member, root in component_ids.items()
                if root in matched_components | {doc_id}
            }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [(doc_id, set_sizes[doc_id], component_ids[doc_id]) for doc_id in set_sizes]


def make_borderline_pairs(threshold_percent, n_pairs):
    """Generate document pairs of varying sizes that just meet the Jaccard threshold or miss it by one word."""
    rng = random.Random(threshold_percent)
    for pair_id in range(n_pairs):
        n_shared = rng.randint(1, 400)
        n_different = (
            n_shared * (100 - threshold_percent) // threshold_percent + pair_id % 2
        )
        split_offset = rng.choice([0, n_different // 2, rng.randint(0, n_different)])
        words = [f"p{pair_id}w{i}" for i in range(n_shared + n_different)]
        yield 2 * pair_id, " ".join(words[: n_shared + split_offset])
        yield 2 * pair_id + 1, " ".join(
            words[:n_shared] + words[n_shared + split_offset :]
        )


@pytest.fixture
def verified_pairs(monkeypatch):
    original_verify = near_duplicates._verified
    candidate_counts = []

    def verify_spy(candidates_df, sets_df, threshold_percent):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, sets_df, threshold_percent)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return candidate_counts


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_matches_pairs_at_threshold_across_all_bands(spark, percent):
    rows = list(make_borderline_pairs(percent, 600))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JaccardSimilarity(1, percent), bucket_shingles=20_000
    )
    assert_rows(groups_df, reference_groups(rows, 1, percent))


def test_falls_back_to_full_band_scan_when_steps_are_insufficient(spark, monkeypatch):
    original_list_entries = near_duplicates._list_entries

    def force_band_scan(postings_df, searches_df, work):
        return original_list_entries(
            postings_df.limit(0), searches_df.withColumn("spare_steps", lit(-1)), work
        )

    monkeypatch.setattr(near_duplicates, "_list_entries", force_band_scan)
    rows = list(make_borderline_pairs(75, 12))
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows), JaccardSimilarity(1)),
        reference_groups(rows, 1),
    )


def test_near_duplicates_and_boilerplate_avoid_all_pairs_verification(
    spark, verified_pairs
):
    near_duplicate_docs = {
        i: f"{apply_random_edits(random_text('model', 200), i, 1)} own{i}"
        for i in range(1500)
    }
    boilerplate_docs = {
        i: f"{random_text('passage', 80)} {random_text(i, 120)}"
        for i in range(1500, 3000)
    }
    groups_df = find_near_duplicate_groups(
        documents(spark, near_duplicate_docs | boilerplate_docs)
    ).select("doc_id", "component_id")
    assert_rows(
        groups_df, [(i, 0 if i in near_duplicate_docs else i) for i in range(3000)]
    )
    assert sum(verified_pairs) < 4 * len(near_duplicate_docs)


def test_groups_variants_of_mixed_similarity_without_all_pairs_verification(
    spark, verified_pairs, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 100)
    rows = [
        (i, apply_random_edits(random_text("model", 150), i, i % 9)) for i in range(600)
    ]
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows)), reference_groups(rows)
    )
    assert sum(verified_pairs) < 40 * len(rows), verified_pairs


def test_near_duplicate_postings_are_balanced_across_buckets():
    batch = pa.record_batch(
        {
            "doc_id": range(3000),
            "text": [f"{random_text(0, 30)} own{i}" for i in range(3000)],
        }
    )
    bucket_sizes = np.bincount(
        scatter_crowded(200, post_signatures(JaccardSimilarity(), 200, batch))[
            "bucket"
        ].to_numpy()
    )
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_tables):
    expected = reference_groups(
        sample_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert_rows(ngram_jaccard_join(spark, sample_tables), expected)
