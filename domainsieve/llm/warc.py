"""Write web pages to compressed WARC archives and read archives of any size in parallel.

Tasks open the files through Arrow, so a folder can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from domainsieve.llm.tables import deduplicate_by_id, read_table, snapshot_coalesced
from domainsieve.llm.warc_records import (
    CorruptArchiveError,
    Record,
    base32_sha1,
    encode_record,
    records_in_range,
)
from domainsieve.llm.workers import ship_library
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.sources.scratch import new_scratch_path

SPLIT_BYTES = 16 << 20
# The WARC 1.1 revisit profile for a payload identical to one already stored.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI, resolved with Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _record_id(crawl: uuid.UUID, page_id: int) -> str:
    return f"<{uuid.uuid5(crawl, str(page_id)).urn}>"


def _encode_page_record(page: dict, crawl: uuid.UUID, date: str, level: int) -> bytes:
    payload = page["payload"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(crawl, page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(crawl, page["original"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, http_head.encode() + (b"" if is_revisit else payload), level
    )


def _write_partition_attempt(
    folder: str,
    crawl: uuid.UUID,
    date: str,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden staging file unique to this task attempt."""
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch.slice(i, 256).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filesystem, path = _resolve_filesystem(folder)
    name = f"part-{uuid.uuid4().hex}.warc.gz"
    record_count = 0
    with filesystem.open_output_stream(
        f"{path}/_{name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for page in itertools.chain([first_page], pages):
            archive.write(_encode_page_record(page, crawl, date, level))
            record_count += 1
    yield pa.record_batch({"name": [name], "records": [record_count]})


def _publish(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not filesystem.get_file_info(f"{path}/{name}").is_file:
                filesystem.move(f"{path}/_{name}", f"{path}/{name}")
        yield batch


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Append archives of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; return file names and record counts.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    record and the rest as revisit records. Only digests are shuffled to find duplicates. A file is published only after
    Spark accepts the task attempt that wrote it, so rerunning a task does not duplicate output.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and pages are never truncated. Null and
    duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored. Empty input leaves an empty folder.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = _qualify_path(spark, folder)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    with_digest = payloads.withColumn("digest", sha2("payload", 256))
    by_digest = with_digest.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = snapshot_coalesced(
        by_digest.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with_original = lookup_join(with_digest, duplicates, ["digest"], "left").drop(
        "digest"
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition_attempt, folder, uuid.uuid4(), date, level
    )
    staged_files = snapshot_coalesced(
        with_original.mapInArrow(write_partition, "name string, records long")
    ).rows
    return snapshot_coalesced(
        staged_files.mapInArrow(partial(_publish, folder), staged_files.schema)
    ).rows


def _as_row(file: str, record: Record) -> dict:
    record_type = record.headers.get("warc-type")
    payload = record.payload
    declared_digest = (
        record.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return {
        "file": file,
        "offset": record.offset,
        "record_type": record_type,
        "record_id": record.headers.get("warc-record-id"),
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "headers": list(record.headers.items()),
        "payload": None if record_type == "revisit" else payload,
        "payload_digest": (
            declared_digest if record_type == "revisit" else base32_sha1(payload)
        ),
    }


def _read_range(file: str, size: int, start: int, end: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(file)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as archive:
        try:
            yield from (
                _as_row(file, record)
                for record in records_in_range(archive, start, end, size)
            )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{file}: {error}") from error


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_range(**split):
            rows.append(row)
            buffered_bytes += 1024 + len(row["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``folder`` as one row per record, including headers and payload.

    Files are divided into splits of ``split_bytes``. A task scans its split for gzip magic bytes, validates candidates
    by decoding them, and reads the records that start in the split. The result is independent of the split size.
    Revisit records have a null payload and their declared digest. A corrupt archive raises instead of dropping records.
    """
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .where("length > 0")
    )
    start_sql = f"explode(sequence(0, length - 1, {split_bytes})) AS start"
    split_starts = files.selectExpr("path AS file", "length AS size", start_sql)
    splits = snapshot_coalesced(
        split_starts.selectExpr("*", f"least(start + {split_bytes}, size) AS end")
    )
    total_bytes = splits.rows.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    num_partitions = min(
        splits.count, spark.sparkContext.defaultParallelism + total_bytes // SPLIT_BYTES
    )
    return splits.rows.repartition(max(num_partitions, 1)).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, resolving each revisit record to its original response."""
    folder = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    record_metadata = read_warc(spark, folder).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        "record_type",
        "coalesce(refers_to, record_id) AS holder",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
    )
    records = snapshot_coalesced(record_metadata).rows
    responses = (
        records.where("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    return split_join(
        records.select("page_id", "record_type", "holder"),
        responses,
        ["holder"],
        "left",
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )
