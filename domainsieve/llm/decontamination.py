"""Detect benchmark passages in a corpus using word-level multi-pattern matching (Wu and Manber 1994).

A cursor reads the block of words at the end of the current window. The shift table gives the minimum distance to the
next possible match. Only when the shift is zero is the block's hash used to look up a bucket of candidate patterns,
which are filtered by the hash of their first word and then verified by direct comparison.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, flatten, lit, pmod, xxhash64

from domainsieve.llm.tables import (
    deduplicate_by_id,
    read_table,
    snapshot_coalesced,
    deduplicate_texts_by_id,
    exclude_ids,
)
from domainsieve.llm.words import Words, mix, concat_ranges, spelling
from domainsieve.llm.workers import map_texts
from domainsieve.sources.frames import union_all

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
_BLOCK_WORDS = 2
# Words per lane. Each lane has its own cursor, so all cursors advance in one vectorized operation.
_LANE_WORDS = 128
_ALPHANUMERIC_NORMALIZATION = spelling(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)
_MATCH_SCHEMA = "doc_id long, n_words long, item_ids array<string>, spans array<struct<start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class PatternSet:
    """Search tables for patterns of ``width`` words, built per width so short patterns don't slow down longer ones."""

    def __init__(self, width: int, items_by_pattern: Mapping[bytes, Sequence[str]]):
        self.width = width
        self._block = min(_BLOCK_WORDS, width)
        self.patterns = list(items_by_pattern)
        self.items = list(items_by_pattern.values())
        words = Words(pa.array(self.patterns, pa.string()))
        hashes, starts = words.hashes(), words.edges[:-1]
        self._shifts = np.full(
            1 << (8 * len(words)).bit_length(),
            width - self._block + 1,
            np.min_scalar_type(width),
        )
        for offset in range(self._block - 1, width):
            self._shifts[self._cells(hashes, starts + offset)] = width - 1 - offset
        keys = self._bucket_keys(hashes, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _cells(self, hashes: np.ndarray, block_ends: np.ndarray) -> np.ndarray:
        """Return the shift table index of the block ending at each of ``block_ends`` (inclusive)."""
        block_hashes = hashes[block_ends]
        for offset in range(1, self._block):
            block_hashes = mix(block_hashes) ^ hashes[block_ends - offset]
        return block_hashes & np.uint64(len(self._shifts) - 1)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._cells(hashes, starts + self.width - 1) << np.uint64(32) | hashes[
            starts
        ] >> np.uint64(32)

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, i.e. those with a shift of zero."""
        cursors = np.arange(self.width - 1, len(hashes), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._cells(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends) - (self.width - 1)

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, word offset within that text, and pattern index of every match."""
        starts = self.stops(hashes)
        keys = self._bucket_keys(hashes, starts)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        candidates = self._by_bucket[concat_ranges(low, high - low)]
        for text_idx, first_idx, pattern_idx in zip(
            words.owners(starts).tolist(),
            starts.tolist(),
            candidates.tolist(),
            strict=True,
        ):
            last_idx = first_idx + self.width - 1
            window = words.data[words.starts[first_idx] : words.ends[last_idx]]
            if (
                last_idx < words.edges[text_idx + 1]
                and b" ".join(window.split()) == self.patterns[pattern_idx]
            ):
                yield text_idx, first_idx - int(words.edges[text_idx]), pattern_idx


def compile_patterns(items: pa.Table, window_words: int) -> list[PatternSet]:
    """Build search tables from the sliding word windows of ``items`` (``item_id``, ``text``)."""
    patterns_by_width = defaultdict(lambda: defaultdict(list))
    for item_id, text in zip(
        items["item_id"].to_pylist(), items["text"].to_pylist(), strict=True
    ):
        words = text.encode().translate(_ALPHANUMERIC_NORMALIZATION).split()
        if width := min(window_words, len(words)):
            for pattern in {
                b" ".join(words[start : start + width])
                for start in range(len(words) - width + 1)
            }:
                patterns_by_width[width][pattern].append(item_id)
    return [
        PatternSet(width, patterns) for width, patterns in patterns_by_width.items()
    ]


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _search_batch(
    pattern_sets: Sequence[PatternSet], batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words(batch["text"], _ALPHANUMERIC_NORMALIZATION)
    hashes = words.hashes()
    spans = [[] for _ in words.counts]
    matches = [set() for _ in words.counts]
    for pattern_set in pattern_sets:
        for text_idx, start, pattern_idx in pattern_set.occurrences(words, hashes):
            spans[text_idx].append((start, start + pattern_set.width))
            matches[text_idx].add((pattern_set, pattern_idx))
    item_ids = [
        {
            item_id
            for pattern_set, pattern_idx in doc_matches
            for item_id in pattern_set.items[pattern_idx]
        }
        - {None}
        for doc_matches in matches
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "item_ids": pa.array(map(list, item_ids), pa.list_(pa.string())),
            "spans": pa.array(map(_merge_spans, spans), _SPANS_ARROW_TYPE),
        }
    )


def _shard_benchmark(benchmark_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards of at most ``shard_bytes`` of text, excluding each shard's longest item."""
    items = snapshot_coalesced(
        benchmark_df.selectExpr("string(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    num_shards = 1 + items.size_bytes // shard_bytes
    while num_shards > 1:
        grouped = items.rows.groupBy(pmod(xxhash64("item_id", "text"), lit(num_shards)))
        shard_sizes_df = grouped.agg(
            expr("sum(octet_length(text)) - max(octet_length(text)) AS size")
        )
        if shard_sizes_df.filter(col("size") > shard_bytes).isEmpty():
            break
        num_shards *= 2
    return [
        items.rows.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard)
        for shard in range(num_shards)
    ]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``n_words`` and matches: sorted ``item_ids``, word ``spans`` and word count ``n_hit``.

    A word is a run of ASCII alphanumeric or non-ASCII characters; A-Z are lowercased. Every window of ``window_words``
    words in an item is a pattern, and a shorter item is a single pattern. The benchmark is broadcast in size-checked
    shards and the corpus is scanned once per shard; texts are never shuffled. Spans from different shards may overlap.

    Null and empty texts have no words in either input. Duplicate items count once. An item with a null ID still matches
    but is omitted from ``item_ids``. Null and duplicate document IDs are resolved by ``deduplicate_by_id``. Long texts
    are not truncated and other columns are ignored. An empty benchmark gives no matches; an empty corpus gives no rows.
    """
    texts_df = deduplicate_texts_by_id(docs_df)

    def match_shard(shard_df: DataFrame) -> DataFrame:
        broadcast_patterns = docs_df.sparkSession.sparkContext.broadcast(
            compile_patterns(shard_df.toArrow(), window_words)
        )
        return map_texts(
            texts_df,
            lambda batch: _search_batch(broadcast_patterns.value, batch),
            _MATCH_SCHEMA,
        )

    shard_results = [
        match_shard(shard_df)
        for shard_df in _shard_benchmark(benchmark_df, shard_bytes)
    ]
    matches_df = union_all(shard_results)
    if len(shard_results) > 1:
        agg_exprs = (
            flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
        )
        matches_df = matches_df.groupBy("doc_id", "n_words").agg(*agg_exprs)
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "array_sort(array_distinct(item_ids)) AS item_ids",
        "array_sort(spans) AS spans",
        """aggregate(
            array_sort(spans),
            named_struct('words', 0L, 'reach', 0L),
            (seen, span) -> named_struct(
                'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0L),
                'reach', greatest(span.end, seen.reach))
        ).words AS n_hit""",
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return the documents in which ``find_contamination`` finds no match, preserving all columns."""
    contaminated_ids = snapshot_coalesced(
        find_contamination(docs_df, benchmark_df).filter("n_hit > 0").select("doc_id")
    )
    return exclude_ids(deduplicate_by_id(docs_df), contaminated_ids)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched word and item counts, and a hash of the item IDs."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
