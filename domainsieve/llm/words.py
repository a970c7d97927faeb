"""Vectorised word splitting, word hashing and sliding-window hashing for batches of texts, using NumPy."""

from __future__ import annotations

import itertools
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def spelling(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


PRESERVE_CASE = spelling(string.whitespace.encode(), fold_case=False)
LOWER_CASE = spelling(string.whitespace.encode(), fold_case=True)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _GAMMA % 2**64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that marks the positions inside any ``[start, end)`` span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def raw_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of ``texts``, indexed across the batch. Text ``i`` has word indices ``[edges[i], edges[i + 1])``.

    Word ``k`` is ``data[starts[k]:ends[k]]``, and text ``i`` starts at byte offset ``text_starts[i]`` in ``data``.
    """

    def __init__(self, texts: pa.Array, table: bytes = PRESERVE_CASE):
        padded, text_offsets = raw_bytes(
            pc.binary_replace_slice(texts, 0, 0, " ").fill_null(" ")
        )
        self.data = b"".join([padded, b" " * 8]).translate(table)
        self._inside = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = text_offsets[:-1] + 1
        self.edges = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.edges)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.edges, word_indices, "right") - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[self.edges])

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that does not cross a text boundary."""
        return concat_ranges(self.edges[:-1], np.maximum(self.counts - width + 1, 0))

    def dictionary(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded Arrow array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, deterministic across processes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = mix(
            chunks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix(tails + offset.astype(np.uint64)), counts_to_offsets(tail_counts)[:-1]
        )
        return mix(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive polynomial rolling hash of each ``hashes[start:start + width]`` using prefix sums."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_GAMMA, len(hashes)), out=sums[1:])
    return mix(
        (sums[starts + widths] - sums[starts])
        * _powers(pow(_GAMMA, -1, 2**64), len(hashes))[starts]
    )


def find_duplicate_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of identical windows ``ids[start:start + width]`` as two arrays of indices into ``starts``.

    The pairs link each group of duplicates in a chain, so all but one window per group appear in the second array.
    Windows are sorted by hash and neighbours compared element-wise; a hash collision triggers a retry with a new seed.
    """
    for seed in itertools.count():
        hashes = window_hashes(mix(ids, seed), starts, width)
        order = np.argsort(hashes)
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        left, right = order[ties], order[ties + 1]
        if _all_windows_equal(ids, starts[left], starts[right], width):
            return left, right


def _all_windows_equal(
    ids: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, width: int
) -> bool:
    for i in range(0, len(left_starts), 1 << 14):
        windows = sliding_window_view(ids, width)
        batch = slice(i, i + (1 << 14))
        if not np.array_equal(
            windows[left_starts[batch]], windows[right_starts[batch]]
        ):
            return False
    return True
