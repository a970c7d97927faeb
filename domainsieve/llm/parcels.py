"""Batched shuffle that groups many small records by bucket, using one shuffled row per batch and route.

A shuffled row has tens of bytes of overhead, more than the size of a signature, so records are shuffled as compressed
Arrow blocks (the ``parcel`` column). To keep blocks large regardless of the bucket count, a batch is split at most
``FAN_OUT`` ways and further shuffle stages refine the routing: two stages cover a million buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from domainsieve.llm.words import runs
from domainsieve.llm.workers import map_texts

FAN_OUT = 1024
_SLICE_BYTES = 2 << 20
_COMBINE_BUFFER_BYTES = 8 << 20
_SHUFFLE_BLOCK_SCHEMA = "route long, parcel binary"

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def _serialize_blocks(
    records: pa.RecordBatch, buckets_per_route: int
) -> pa.RecordBatch:
    """Serialize ``records`` into one block per route, preserving their order because it compresses best."""
    routes = records["bucket"].to_numpy().astype(np.int64) // buckets_per_route
    sort_keys = np.sort(routes << 32 | np.arange(len(routes)))
    records = records.take(sort_keys & 0xFFFFFFFF)
    routes = sort_keys >> 32
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    starts, lengths = runs(routes)
    blocks = []
    for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write(records.slice(start, length))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"route": routes[starts], "parcel": pa.array(blocks, pa.binary())}
    )


def _deserialize_blocks(blocks: Iterable[pa.Scalar]) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(block.as_buffer(), options=options) for block in blocks
    )
    return pa.concat_batches([batch for stream in streams for batch in stream])


def _combine_blocks(
    combine: BatchTransform, buckets_per_route: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_blocks, buffered_bytes = [], 0
    for batch in batches:
        for block in batch["parcel"]:
            buffered_blocks.append(block)
            buffered_bytes += block.as_buffer().size
            if buffered_bytes >= _COMBINE_BUFFER_BYTES:
                yield _serialize_blocks(
                    combine(_deserialize_blocks(buffered_blocks)), buckets_per_route
                )
                buffered_blocks, buffered_bytes = [], 0
    if buffered_blocks:
        yield _serialize_blocks(
            combine(_deserialize_blocks(buffered_blocks)), buckets_per_route
        )


def map_buckets(
    docs: DataFrame,
    produce: BatchTransform,
    combine: BatchTransform,
    buckets: int,
    consume: BatchTransform,
    schema: str,
) -> DataFrame:
    """Map texts to records with ``produce``, group them by ``bucket``, and apply ``consume`` to each bucket.

    Each ``bucket`` must be less than ``buckets``. ``combine`` reduces or redistributes the records of hot keys. It runs
    before every shuffle stage, so few records of a hot key reach its bucket, however many batches contain the key.
    """
    buckets_per_route_by_stage = [1]
    while buckets_per_route_by_stage[0] * FAN_OUT < buckets:
        buckets_per_route_by_stage.insert(0, buckets_per_route_by_stage[0] * FAN_OUT)
    blocks = map_texts(
        docs,
        lambda batch: _serialize_blocks(
            combine(produce(batch)), buckets_per_route_by_stage[0]
        ),
        _SHUFFLE_BLOCK_SCHEMA,
        _SLICE_BYTES,
    )
    for buckets_per_route in buckets_per_route_by_stage[1:]:
        # Rebalancing lets adaptive query execution split a route across as many tasks as its size requires.
        shuffled = blocks.hint("rebalance", "route").sortWithinPartitions("route")
        blocks = shuffled.mapInArrow(
            partial(_combine_blocks, combine, buckets_per_route), _SHUFFLE_BLOCK_SCHEMA
        )
    return blocks.groupBy("route").applyInArrow(
        lambda table: pa.table(consume(_deserialize_blocks(table["parcel"]))), schema
    )
