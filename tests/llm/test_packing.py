from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from domainsieve.llm.packing import (
    VOCABULARY,
    pack_best_fit,
    best_fit_packing,
    tokenise_and_split,
    sequence_count_lower_bound,
    pack_pieces,
    plan_sequences,
)
from domainsieve.llm.vocabularies import Vocabulary, encoder
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import max_text_by_id, documents, sample_rows


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_buffer(Vocabulary.read(VOCABULARY).content)
    for doc_id, text in max_text_by_id(rows).items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(packed_rows, capacity):
    """Count sequences, asserting that each is packed contiguously and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


def optimal_sequence_count(lengths, capacity, sequence_lengths=()):
    if not lengths:
        return len(sequence_lengths)
    first, *rest = lengths
    feasible_indices = (
        i for i, used in enumerate(sequence_lengths) if used + first <= capacity
    )
    candidates = [
        (*sequence_lengths, first),
        *(
            (
                *sequence_lengths[:i],
                sequence_lengths[i] + first,
                *sequence_lengths[i + 1 :],
            )
            for i in feasible_indices
        ),
    ]
    return min(
        optimal_sequence_count(rest, capacity, candidate) for candidate in candidates
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21]))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths, capacity):
    assert (
        sum(lengths) / capacity
        <= sequence_count_lower_bound(np.array(lengths), capacity)
        <= optimal_sequence_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert sequence_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_minimises_remaining_capacity():
    sequence_ids, offsets = pack_best_fit([12, 9, 9, 2], 20)
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(20, 60)) for doc_id in range(3000)]
    chunks_df = make_df(spark, "doc_id long, piece int, length long", rows)
    without_exchanges, with_exchanges = (
        plan_sequences(chunks_df, 100, 100, n_exchanges).collect()
        for n_exchanges in (0, 4)
    )
    assert_rows([row[:3] for row in with_exchanges], rows)
    assert all(row.partition_bound <= row.partition_sequences for row in with_exchanges)
    assert count_sequences(with_exchanges, 100) < count_sequences(
        without_exchanges, 100
    )


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(name):
    vocabulary = Vocabulary.read(name)
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85 ́'sΣİe1.😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "It's",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    token_ids, offsets = encoder(vocabulary).encode_texts(pa.array(texts))
    expected = Tokenizer.from_buffer(vocabulary.content).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenise_and_split(documents(spark, []), Vocabulary.read(VOCABULARY))
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_tables):
    packed_rows = best_fit_packing(spark, sample_tables).collect()
    expected = reference_chunks(
        sample_rows(sample_tables, "documents", "doc_id", "text"), 4096
    )
    assert_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert (
        count_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 2
    )
