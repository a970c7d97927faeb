"""Remove duplicate passages by counting word windows with super-k-mer partitioning (Deorowicz et al. 2015).

A window's minimiser is its lowest-ranked word n-gram. Identical windows have the same minimiser, and adjacent windows
usually do too. Consecutive windows that share a minimiser form a super-k-mer, which is sent to that minimiser's bucket
as one string. This shuffles about three times the text size, rather than one copy per word in a window. Each bucket
sorts its windows and compares them word by word.

Two techniques limit bucket skew. Frequent n-grams rank last, so one becomes a minimiser only if the window has no
alternative. Those windows are also pre-aggregated before the shuffle, so only one representative of each is sent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from domainsieve.llm.parcels import map_buckets
from domainsieve.llm.tables import (
    Workspace,
    read_table,
    snapshot_coalesced,
    deduplicate_texts_by_id,
)
from domainsieve.llm.words import (
    Words,
    covered,
    find_duplicate_windows,
    mix,
    runs,
    window_hashes,
)
from domainsieve.llm.workers import map_texts

_FREQUENT_FLAG = np.uint64(1 << 63)
# The minimiser never changes in text that repeats one phrase, so super-k-mers are also split at multiples of this.
_MAX_RUN_LENGTH = 4096


@dataclass(frozen=True)
class WindowCountConfig:
    """Window counting settings. Only ``window_words`` affects the result; the others control partitioning."""

    window_words: int = 35
    minimiser_words: int = 4
    # Target number of corpus words per bucket.
    bucket_words: int = 250_000
    frequent_count: int = 64
    max_frequent: int = 2_000_000

    @property
    def gram_words(self) -> int:
        return min(self.minimiser_words, self.window_words)


def _count_ngrams(config: WindowCountConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count n-grams that occur at least three times in the batch. A row with null ``gram`` holds the word count."""
    words = Words(batch["text"])
    ngrams = window_hashes(
        words.hashes(), words.windows(config.gram_words), config.gram_words
    ) >> np.uint64(1)
    ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
    ngrams = pa.concat_arrays([pa.array(ngrams[counts >= 3]), pa.nulls(1, pa.int64())])
    return pa.record_batch(
        {"gram": ngrams, "n": np.append(counts[counts >= 3], len(words))}
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _assign_buckets(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix(values) % np.uint64(n_buckets)).astype(np.int32)


def _build_super_kmers(
    config: WindowCountConfig,
    hot_ngrams: np.ndarray,
    n_buckets: int,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    words = Words(batch["text"])
    width = config.window_words
    ngram_starts = np.arange(max(len(words) - config.gram_words + 1, 0))
    ranks = window_hashes(words.hashes(), ngram_starts, config.gram_words) >> np.uint64(
        1
    )
    if len(hot_ngrams):
        order = np.argsort(ranks)
        sorted_ranks = ranks[order]
        ranks[
            order[
                hot_ngrams.take(np.searchsorted(hot_ngrams, sorted_ranks), mode="clip")
                == sorted_ranks
            ]
        ] |= _FREQUENT_FLAG
    windows = words.windows(width)
    minimisers = _sliding_minimum(ranks, width - config.gram_words + 1)[windows]
    doc_indices = np.repeat(
        np.arange(len(batch)), np.maximum(words.counts - width + 1, 0)
    )
    starts, counts = runs(minimisers, doc_indices, windows // _MAX_RUN_LENGTH)
    first_words = windows[starts]
    run_doc_indices = doc_indices[starts]
    lengths = counts + width - 1
    byte_ranges = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + lengths - 1].tolist(),
        strict=True,
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(run_doc_indices),
            "start": (first_words - words.edges[run_doc_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "text": pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.binary()
            ),
            "is_common": minimisers[starts] >= _FREQUENT_FLAG,
            "bucket": _assign_buckets(minimisers[starts], n_buckets),
        }
    )


def _count_windows(
    super_kmers: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the spans of duplicate windows and a mask of ``super_kmers`` that covers every distinct window."""
    words = Words(super_kmers["text"])
    windows = words.windows(width)
    row_indices = np.repeat(np.arange(len(super_kmers)), words.counts - width + 1)
    originals, duplicates = find_duplicate_windows(
        words.dictionary().indices.to_numpy(), windows, width
    )
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[duplicates] = True
    keep_mask = np.bincount(row_indices[~is_duplicate], minlength=len(super_kmers)) > 0
    is_duplicate[originals] = True
    windows = windows[is_duplicate]
    row_indices = row_indices[is_duplicate]
    starts, counts = runs(row_indices, windows - np.arange(len(windows)))
    span_rows = row_indices[starts]
    spans = {
        "doc_id": super_kmers["doc_id"].take(span_rows),
        "start": (
            super_kmers["start"].to_numpy()[span_rows]
            + windows[starts]
            - words.edges[span_rows]
        ).astype(np.int32),
        "length": (counts + width - 1).astype(np.int32),
    }
    return pa.record_batch(spans), keep_mask


def _preaggregate_windows(
    records: pa.RecordBatch, width: int, n_buckets: int
) -> pa.RecordBatch:
    """Deduplicate super-k-mers with frequent minimisers. Emit duplicate spans with null text, bucketed by document."""
    common = records.filter(records["is_common"])
    spans, keep_mask = _count_windows(common, width)
    bucket_ids = _assign_buckets(spans["doc_id"].to_numpy(), n_buckets)
    columns = [
        *spans.columns,
        pa.nulls(len(spans), pa.binary()),
        np.zeros(len(spans), bool),
        bucket_ids,
    ]
    span_records = pa.record_batch(columns, schema=records.schema)
    return pa.concat_batches(
        [
            records.filter(pc.invert(records["is_common"])),
            common.filter(keep_mask),
            span_records,
        ]
    )


def _count_bucket(records: pa.RecordBatch, width: int) -> pa.RecordBatch:
    spans, _ = _count_windows(records.filter(records["text"].is_valid()), width)
    return pa.concat_batches(
        [spans, records.filter(records["text"].is_null()).select(spans.column_names)]
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    span_counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    starts = np.repeat(words.edges[:-1], span_counts) + spans.field("start").to_numpy()
    is_removed = covered(starts, starts + spans.field("length").to_numpy(), len(words))
    removed_indices = np.flatnonzero(is_removed)
    doc_indices = words.owners(removed_indices)
    slice_bounds = [[0] for _ in range(len(batch))]
    for run_start, length in zip(
        *runs(doc_indices, removed_indices - np.arange(len(removed_indices))),
        strict=True,
    ):
        doc_index = doc_indices[run_start]
        first_word = removed_indices[run_start]
        offset = words.text_starts[doc_index]
        slice_bounds[doc_index] += [
            words.starts[first_word] - offset,
            words.ends[first_word + length - 1] - offset,
        ]
    cleaned_texts = [
        text
        and b"".join(
            text[start:end]
            for start, end in zip(bounds[0::2], [*bounds[1::2], None], strict=True)
        )
        for text, bounds in zip(
            batch["text"].cast(pa.binary()).to_pylist(), slice_bounds, strict=True
        )
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.totals(is_removed),
            "text": pa.array(cleaned_texts, pa.string()),
        }
    )


def find_repeated_spans(
    texts: DataFrame, config: WindowCountConfig = WindowCountConfig()
) -> DataFrame:
    """Return word spans (``doc_id``, ``start``, ``length``) that cover exactly the duplicate windows in ``texts``."""
    partial_counts = map_texts(
        texts, lambda batch: _count_ngrams(config, batch), "gram long, n long"
    )
    total_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
    frequent_counts = total_counts.filter(
        col("gram").isNull() | (col("n") >= config.frequent_count)
    )
    top = (
        frequent_counts.orderBy(desc("n"), "gram")
        .limit(config.max_frequent + 1)
        .toArrow()
    )
    n_buckets = 1 + (pc.max(top["n"]).as_py() or 0) // config.bucket_words
    hot_ngrams = texts.sparkSession.sparkContext.broadcast(
        np.sort(top["gram"].drop_null().to_numpy().astype(np.uint64))
    )
    return map_buckets(
        texts,
        lambda batch: _build_super_kmers(config, hot_ngrams.value, n_buckets, batch),
        lambda records: _preaggregate_windows(records, config.window_words, n_buckets),
        n_buckets,
        lambda records: _count_bucket(records, config.window_words),
        "doc_id long, start int, length int",
    )


def remove_repeated_passages(
    docs: DataFrame, config: WindowCountConfig = WindowCountConfig()
) -> DataFrame:
    """Return each document's ``n_words``, ``n_removed`` and ``text`` with all duplicate word windows removed.

    Words are split on ASCII whitespace and compared exactly. Every occurrence is removed, including the first and
    repeats within one document, so no tie-breaking is needed. Whitespace around removed spans is preserved.

    Null texts and texts shorter than a window are unchanged, and long texts are not truncated. Null and duplicate ids
    are handled by ``deduplicate_by_id``, so a duplicate row does not count as a repeated passage. Other columns are
    ignored, and empty input gives an empty result.
    """
    texts = deduplicate_texts_by_id(docs)
    with Workspace(docs.sparkSession, "passages"):
        spans = find_repeated_spans(texts, config).groupBy("doc_id")
        spans_by_doc = snapshot_coalesced(
            spans.agg(collect_list(struct("start", "length")).alias("spans"))
        )
    texts_with_spans = texts.join(spans_by_doc.rows, "doc_id", "left")
    return map_texts(
        texts_with_spans,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, with a digest of the words left after deduplication."""
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalised_text, lit("")), 256).alias("kept_sha256"),
    )
