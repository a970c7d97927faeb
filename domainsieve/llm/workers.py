"""Distribute this package to executors and run Python functions on size-limited Arrow batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from domainsieve.sources.scratch import new_scratch_path

# Keep slices small: intermediate arrays use tens of times more memory than the slice itself.
SLICE_BYTES = 1 << 20

_shipped_to: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was already distributed through --py-files.
    if sc in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{new_scratch_path(spark, package_dir.name)}.zip"
    )
    stream = zip_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path.toString())
    _shipped_to.add(sc)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive row slices of at most ``slice_bytes``, not counting each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``docs`` in batches limited by the byte size of their ``text`` column."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    ship_library(docs.sparkSession)
    return docs.mapInArrow(map_partition, schema)
