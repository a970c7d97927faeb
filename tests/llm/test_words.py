from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domainsieve.llm import parcels, words
from domainsieve.llm.tables import Workspace, deduplicate_by_id
from domainsieve.llm.words import Words, find_duplicate_windows
from domainsieve.llm.workers import text_slices
from domainsieve.sources.tables import path_exists
from tests.helpers import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    max_text_by_id,
    documents,
    split_words,
)

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é😀", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_by_content(texts):
    tokens = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in tokens.dictionary().to_pylist()] == expected
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_hash_collisions_do_not_produce_false_duplicate_windows(monkeypatch):
    original_mix = words.mix
    monkeypatch.setattr(
        words,
        "mix",
        lambda values, seed=None: original_mix(values % 2 if seed == 0 else values),
    )
    ids = np.array([1, 2, 3, 4, 1, 2, 9])
    assert sorted(np.concatenate(find_duplicate_windows(ids, np.arange(6), 2))) == [
        0,
        4,
    ]


def test_text_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * size for size in (0, 4, 4, 4, 50, 0, 3, 9)] + [None])
    chunks = [texts[row_slice].to_pylist() for row_slice in text_slices(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)


def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark, both_routes):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != -2]
    assert_rows(
        deduplicate_by_id(documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in max_text_by_id(rows).items()],
    )


def test_workspace_cleans_up_tables_on_error(spark):
    with pytest.raises(OSError), Workspace(spark, "test") as workspace:
        (file,) = workspace.save("numbers", spark.range(3).coalesce(1)).inputFiles()
        assert path_exists(spark, file)
        raise OSError
    assert not path_exists(spark, file)


def test_multi_stage_shuffle_routes_records_to_their_bucket(spark, monkeypatch):
    def assign_buckets(batch):
        return pa.record_batch({"bucket": batch["doc_id"].to_numpy() ** 2 % 20})

    def count_records(records):
        return pa.record_batch(
            {"buckets": [records["bucket"].unique().to_pylist()], "n": [len(records)]}
        )

    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    docs = documents(spark, dict.fromkeys(range(200), "")).select("doc_id", "text")
    bucket_counts = parcels.map_buckets(
        docs,
        assign_buckets,
        lambda records: records,
        20,
        count_records,
        "buckets array<long>, n long",
    )
    assert_rows(
        bucket_counts,
        [
            ([bucket], n)
            for bucket, n in Counter(i * i % 20 for i in range(200)).items()
        ],
    )
