"""Best-fit decreasing packing of documents into training sequences, with a bound on the optimality gap.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual feasible functions
(Martello and Toth 1990; Fekete and Schepers 2001) give a lower bound on the number of sequences a partition needs. A
partition that meets the bound is optimal and final. Partially filled sequences from the other partitions are pooled,
repartitioned and packed again.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from domainsieve.llm.tables import (
    read_table,
    snapshot_coalesced,
    deduplicate_texts_by_id,
)
from domainsieve.llm.vocabularies import Vocabulary, encoder
from domainsieve.llm.words import counts_to_offsets, concat_ranges
from domainsieve.llm.workers import map_texts, ship_library
from domainsieve.operators.joins import lookup_join
from domainsieve.sources.frames import union_all
from domainsieve.sources.scratch import new_scratch_path

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
_ROUNDING_STEPS = 24
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, sequence_id long, offset long, sequence_length long, "
    "partition_sequences long, partition_bound long"
)


def _tokenise_and_split_batch(
    vocabulary: Vocabulary, capacity: int, end_id: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder(vocabulary).encode_texts(batch["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(piece_lengths)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_lengths), buffers
            ).cast(pa.binary()),
        }
    )


def tokenise_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces only if it is longer than ``capacity``.

    ``vocabulary`` is a ``.json`` tokenizer, and ``ids`` holds little-endian unsigned 32-bit integers. A null or empty
    text gives one piece containing only ``end_id``. Null and duplicate ids are handled by ``deduplicate_by_id``, and
    other columns are ignored. An empty table gives no pieces.
    """
    if not vocabulary.name.endswith(".json"):
        raise ValueError(f"{vocabulary.name} is not a .json tokenizer")
    return map_texts(
        deduplicate_texts_by_id(docs),
        partial(_tokenise_and_split_batch, vocabulary, capacity, end_id),
        _PIECE_SCHEMA,
    )


def sequence_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function reweights lengths so that any pieces that fit in a sequence still do, so the total weight
    bounds the count. This tries the original lengths and lengths rounded down to steps of 1/2, 1/3 and so on. Each is
    combined with every threshold: pieces below it are ignored, and those leaving less free space count as a sequence.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    weightings = [(sizes, capacity)]
    for steps in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        weightings.append(
            (
                np.where(remainder == 0, steps * sizes, quotient * capacity),
                steps * capacity,
            )
        )
    lower_thresholds = np.arange(capacity // 2 + 1)
    upper_thresholds = capacity - lower_thresholds + 1
    large_piece_counts = len(lengths) - counts_to_offsets(counts)[upper_thresholds]
    bound = 0
    for weights, scaled_capacity in weightings:
        cumulative_weights = counts_to_offsets(weights * counts)
        bound = max(
            bound,
            int(
                (
                    large_piece_counts
                    - (
                        cumulative_weights[lower_thresholds]
                        - cumulative_weights[upper_thresholds]
                    )
                    // scaled_capacity
                ).max()
            ),
        )
    return bound


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the sequence it fits most tightly. Return the sequence ids and offsets."""
    free_capacities = []
    sequences_by_free_capacity = defaultdict(list)
    sequence_ids, offsets, num_sequences = [], [], 0
    for length in lengths:
        index = bisect_left(free_capacities, length)
        if index == len(free_capacities):
            sequence_id = num_sequences
            free_capacity = capacity
            num_sequences = num_sequences + 1
        else:
            free_capacity = free_capacities[index]
            sequence_id = sequences_by_free_capacity[free_capacity].pop()
            if not sequences_by_free_capacity[free_capacity]:
                del free_capacities[index]
        if not sequences_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        sequences_by_free_capacity[free_capacity - length].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - free_capacity)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)


def _pack_partition(pieces: pa.Table, capacity: int, iteration: int) -> pa.Table:
    """Pack a partition by best-fit decreasing, keeping the previous packing unless the new one has fewer sequences."""
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    if not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    sequence_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
    if iteration:
        _, previous_ids = np.unique(
            pieces["sequence_id"].to_numpy(), return_inverse=True
        )
        if previous_ids.max() <= sequence_ids.max():
            sequence_ids = previous_ids
            offsets = pieces["offset"].to_numpy()
    sequence_lengths = np.bincount(sequence_ids, lengths).astype(np.int64)
    return pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "piece", "length")},
            "sequence_id": iteration << 56
            | pieces["partition"][0].as_py() << 28
            | sequence_ids,
            "offset": offsets,
            "sequence_length": sequence_lengths[sequence_ids],
            "partition_sequences": np.full(len(lengths), len(sequence_lengths)),
            "partition_bound": np.full(
                len(lengths), sequence_count_lower_bound(lengths, capacity)
            ),
        }
    )


def _repartition_and_pack(
    pending: DataFrame, num_partitions: int, capacity: int, iteration: int
) -> DataFrame:
    partition_hash = (
        xxhash64("sequence_id") if iteration else xxhash64("doc_id", "piece")
    )
    partitioned = pending.withColumn(
        "partition", pmod(partition_hash, lit(num_partitions))
    ).groupBy("partition")
    return partitioned.applyInArrow(
        lambda pieces: _pack_partition(pieces, capacity, iteration), _PLACEMENT_SCHEMA
    )


def plan_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_partition: int = 50_000,
    max_repacks: int = 4,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to the materialised ``pieces`` (``doc_id``, ``piece``, ``length``).

    ``partition_sequences`` and ``partition_bound`` are the sequence count and lower bound of the piece's partition.
    Repacking never adds a sequence, and stops when no partition has an optimality gap or all pending pieces were packed
    in one partition. Ties in length are broken by id, so the plan does not depend on row order.
    """
    ship_library(pieces.sparkSession)
    pending = pieces.select("doc_id", "piece", "length")
    finalised = []
    pending_count = pending.count()
    needs_repacking = (col("partition_sequences") > col("partition_bound")) & (
        col("sequence_length") < capacity
    )
    for iteration in range(max_repacks + 1):
        num_partitions = 1 + pending_count // pieces_per_partition
        observation = Observation()
        packed = _repartition_and_pack(pending, num_partitions, capacity, iteration)
        placements = snapshot_coalesced(
            packed.observe(observation, count_if(needs_repacking).alias("pieces"))
        ).rows
        finalised.append(placements.filter(~needs_repacking))
        pending = placements.filter(needs_repacking)
        pending_count = observation.get["pieces"]
        if not pending_count or num_partitions == 1:
            break
    return union_all([*finalised, pending])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add the ``plan_sequences`` columns to ``pieces``. Pieces are computed once; planning shuffles only lengths."""
    scratch_path = new_scratch_path(pieces.sparkSession, "pieces")
    pieces.write.parquet(scratch_path)
    pieces = pieces.sparkSession.read.schema(pieces.schema).parquet(scratch_path)
    return lookup_join(
        pieces,
        snapshot_coalesced(plan_sequences(pieces, capacity).drop("length")),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus the ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in the training sequences, with a checksum of its token ids."""
    pieces = tokenise_and_split(
        read_table(spark, data_dir, "documents"), Vocabulary.read(VOCABULARY)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
