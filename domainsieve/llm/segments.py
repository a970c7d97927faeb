"""Shingle sets and their pigeonhole signatures (Deng, Li, Wen and Feng, PVLDB 9(4), 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own number of segments.
Two similar sets differ in at most ``h`` shingles. Each set searches for candidates of equal or smaller size using
``h + 1`` probe steps across its segments: the first step on a segment finds exact matches in that segment, and the
second finds sets that differ there by one shingle. Any set that no step finds differs in more than ``h`` shingles.

The empty subset is never probed, because it would match a fixed fraction of all sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from domainsieve.llm.words import (
    LOWER_CASE,
    Words,
    counts_to_offsets,
    mix,
    concat_ranges,
    runs,
    window_hashes,
)

# Flags stored in the low bits of a posting's code. The remaining bits hold the segment id.
INDEXED, DELETION, TWO_STEPS, CROWDED = 1, 2, 4, 8
FLAG_BITS = 4
# Each band's upper bound is double the previous one. With few segments, a small set would often have too few non-empty
# ones, so the first band uses a large segment count.
_FIRST_BAND_TOP, _FIRST_BAND_SEGMENTS = 80, 4096
_BAND_UPPER_BOUNDS = _FIRST_BAND_TOP << np.arange(26)
_HALF_WIDTH_BITS = np.uint64(32)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be between 50 and 100 percent"
            )


class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated into a flat array."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts, LOWER_CASE)
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        shingles = window_hashes(
            words.hashes(),
            concat_ranges(words.edges[:-1], counts),
            np.repeat(widths, counts),
        )
        offsets = counts_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        distinct_indices, _ = runs(shingles, doc_indices)
        self.shingles = shingles[distinct_indices]
        self.owners = doc_indices[distinct_indices]
        self.sizes = np.bincount(self.owners, minlength=len(counts))

    def digests(self, seed: int) -> np.ndarray:
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix(self.shingles, seed))]
        )
        return np.diff(prefix_sums[counts_to_offsets(self.sizes)]).view(np.int64)

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.sizes).astype(np.int32), self.shingles.view(np.int64)
        )


class Partition:
    """Each set's non-empty segment subsets, for either its own band or the band below if that may contain matches."""

    def __init__(self, sets: ShingleSets, percent: int, own_band: bool):
        self.own_band = own_band
        size_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
        self.bands = (
            size_bands
            if own_band
            else np.searchsorted(_BAND_UPPER_BOUNDS, -(-sets.sizes * percent // 100))
        )
        self.taking_part = sets.sizes > 0 if own_band else self.bands < size_bands
        max_sizes = _BAND_UPPER_BOUNDS[self.bands]
        # The largest set that probes a band needs 5/6 of the probe steps available across its segments.
        n_segments = np.where(
            self.bands == 0,
            _FIRST_BAND_SEGMENTS,
            3 * max_sizes * (100 - percent) // (5 * percent) + 1,
        )
        is_selected = self.taking_part[sets.owners]
        self._shingles = sets.shingles[is_selected]
        doc_indices = sets.owners[is_selected]
        segment_ids = (self._shingles >> _HALF_WIDTH_BITS).view(np.int64) * n_segments[
            doc_indices
        ] >> 32
        self._starts, self._lengths = runs(segment_ids, doc_indices)
        self._owners, self._places = (
            doc_indices[self._starts],
            segment_ids[self._starts],
        )
        available_steps = np.bincount(
            self._owners, np.minimum(self._lengths, 2), len(max_sizes)
        ).astype(np.int64)
        max_differences = (
            (sets.sizes + np.minimum(sets.sizes, max_sizes))
            * (100 - percent)
            // (100 + percent)
        )
        self.spare_steps = available_steps - max_differences - 1

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signature, set index and segment code of each subset, followed by its one-shingle deletions."""
        two_steps = self._lengths > 1
        counts = 1 + self._lengths * two_steps
        subset_offsets = counts_to_offsets(counts)[:-1]
        is_deletion = np.ones(counts.sum(), bool)
        is_deletion[subset_offsets] = False
        sums = np.repeat(
            np.add.reduceat(self._shingles, self._starts)
            + mix(self.bands)[self._owners],
            counts,
        )
        sums[is_deletion] -= self._shingles[np.repeat(two_steps, self._lengths)]
        codes = (
            self._places << FLAG_BITS | two_steps * TWO_STEPS | self.own_band * INDEXED
        ).astype(np.int32)
        return (
            mix(sums),
            np.repeat(self._owners, counts),
            np.repeat(codes, counts) | is_deletion * np.int32(DELETION),
        )


def describe_sets(
    similarity: JaccardSimilarity, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one metadata row per document for its own band, plus one if it must also probe the band below."""
    sets = ShingleSets(batch["text"], similarity.shingle_words)
    doc_cols = {
        "doc_id": batch["doc_id"],
        "size": sets.sizes,
        "digest_1": sets.digests(1),
        "digest_2": sets.digests(2),
    }
    batches = []
    for own_band in (True, False):
        part = Partition(sets, similarity.percent, own_band)
        band_cols = {
            "indexed": np.full(len(batch), own_band),
            "band": part.bands,
            "spare_steps": part.spare_steps,
        }
        batches.append(
            pa.record_batch(doc_cols | band_cols).filter(part.taking_part | own_band)
        )
    return pa.concat_batches(batches)


def post_signatures(
    similarity: JaccardSimilarity, buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build the batch's postings and assign them to buckets.

    Each signature is truncated to its ``home`` bucket plus 32 bits. Collisions can add candidates but never drop any.
    """
    sets = ShingleSets(batch["text"], similarity.shingle_words)
    band_postings = (
        Partition(sets, similarity.percent, own_band).postings()
        for own_band in (True, False)
    )
    signatures, doc_indices, codes = map(
        np.concatenate, zip(*band_postings, strict=True)
    )
    bucket_ids = (
        (signatures >> _HALF_WIDTH_BITS) * np.uint64(buckets) >> _HALF_WIDTH_BITS
    ).astype(np.int32)
    doc_ids = batch["doc_id"].take(doc_indices)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "home": bucket_ids,
            "bits": signatures.astype(np.uint32),
            "doc_id": doc_ids,
            "code": codes,
        }
    )


def _signatures(postings: pa.RecordBatch) -> np.ndarray:
    return (
        postings["home"].to_numpy().astype(np.int64) << 32 | postings["bits"].to_numpy()
    )


def scatter_crowded(buckets: int, postings: pa.RecordBatch) -> pa.RecordBatch:
    """Flag hot signatures (3+ postings). Keep one posting in the ``home`` bucket as a marker and salt the rest."""
    signatures = _signatures(postings)
    doc_ids = postings["doc_id"].to_numpy()
    bucket_ids, codes = (
        postings[name].to_numpy().copy() for name in ("bucket", "code")
    )
    unsalted = np.flatnonzero(bucket_ids == postings["home"].to_numpy())
    order = unsalted[np.argsort(signatures[unsalted])]
    starts, lengths = runs(signatures[order])
    starts = starts[lengths >= 3]
    lengths = lengths[lengths >= 3]
    codes[order[concat_ranges(starts, lengths)]] |= CROWDED
    to_salt = order[concat_ranges(starts + 1, lengths - 1)]
    bucket_ids[to_salt] = mix(
        mix(signatures[to_salt]) + mix(doc_ids[to_salt], 1)
    ) % np.uint64(buckets)
    return pa.record_batch(
        [bucket_ids, *postings.columns[1:-1], codes], schema=postings.schema
    )


def shared_postings(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Keep a bucket's postings that can match another. Most signatures are unique, and two deletions never match."""
    signatures = _signatures(postings)
    codes = postings["code"].to_numpy()
    order = np.argsort(signatures)
    starts, lengths = runs(signatures[order])
    flags = np.bitwise_or.reduceat((codes ^ DELETION).astype(np.uint8)[order], starts)
    can_match = (flags & CROWDED > 0) | ((lengths > 1) & (flags & DELETION > 0))
    candidates = order[concat_ranges(starts[can_match], lengths[can_match])]
    codes = codes[candidates]
    return pa.record_batch(
        {
            "signature": (
                mix(signatures[candidates]) + (codes >> FLAG_BITS).astype(np.uint64)
            ).view(np.int64),
            "doc_id": postings["doc_id"].take(candidates),
            "segment": codes >> FLAG_BITS,
            "indexed": codes & INDEXED > 0,
            "deletion": codes & DELETION > 0,
            "two_steps": codes & TWO_STEPS > 0,
        }
    )
