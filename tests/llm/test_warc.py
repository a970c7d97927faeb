from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from domainsieve.llm.warc import read_warc, warc_round_trip, write_warc
from domainsieve.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    records_in_range,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import random_text, sample_rows, with_conflicting_columns

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://a.test/", "<p>é😀</p>"),
    (3, "http://b.test/\r\nWARC-Type: revisit", "<p>é😀</p>"),
    (6, None, None),
    (7, "http://c.test/", ""),
    (8, "http://d.test/", FORGED_RECORD),
    (8, "http://d.test/", FORGED_RECORD),
    (9, "http://e.test/", random_text(0, 200_000)),
    (None, "http://f.test/", "no id"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def read_in_ranges(content, split_bytes):
    offsets = range(0, len(content), split_bytes)
    return [
        r.block
        for start in offsets
        for r in records_in_range(
            io.BytesIO(content), start, start + split_bytes, len(content)
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 97, 10**6])
def test_reads_each_record_exactly_once_with_nested_archives(split):
    nested_archive = b"".join(
        encode_record({"WARC-Type": "resource"}, b"inner", 6) for _ in range(3)
    )
    blocks = [
        b"first",
        nested_archive,
        b"",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no record"),
        nested_archive,
    ]
    assert (
        read_in_ranges(b"".join(encode_record({}, block, 0) for block in blocks), split)
        == blocks
    )


def test_nested_archive_spanning_stored_blocks_is_read_as_payload():
    rng = random.Random(0)
    blocks = [
        b"".join(encode_record({}, rng.randbytes(3000), 6) for _ in range(70)),
        b"after",
    ]
    assert (
        read_in_ranges(
            b"".join(encode_record({}, block, 0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("split", [150, 10**6])
def test_corrupt_archive_raises_instead_of_dropping_records(split):
    content = b"".join(encode_record({}, b"record %d" % i, 6) for i in range(9))
    # Deliberately corrupted archives: one truncated, one with bytes missing in the middle.
    for corrupted in (content[:-5], content[:600] + content[610:]):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupted, split)


def test_edge_case_pages_round_trip(spark, both_routes, tmp_path):
    output_dir = tmp_path / "my crawl"
    manifest = write_warc(
        pages(spark, PAGES),
        str(output_dir),
        fetched_at=datetime(2025, 1, 2, tzinfo=UTC),
    ).collect()
    assert {row.name for row in manifest} == {
        file.name for file in output_dir.iterdir()
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )

    rows = read_warc(spark, str(output_dir), split_bytes=50_000).collect()
    records = {int(row.headers["warc-page-id"]): row for row in rows}
    payloads = {
        3: PAGES[0][2].encode(),
        5: None,
        6: b"",
        7: None,
        8: FORGED_RECORD.encode(),
        9: PAGES[6][2].encode(),
    }
    assert (
        len(rows) == 6
        and {page_id: row.payload for page_id, row in records.items()} == payloads
    )
    assert (records[5].refers_to, records[7].refers_to) == (
        records[3].record_id,
        records[6].record_id,
    )
    assert records[5].payload_digest == records[3].payload_digest
    assert (records[3].record_type, records[6].url) == ("response", "about:blank")
    assert records[3].headers["warc-date"] == "2025-01-02T00:00:00Z"


def test_small_payloads_are_not_deduplicated_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    write_warc(pages(spark, PAGES[:4]), str(tmp_path), min_revisit_bytes=1)
    (tmp_path / "_part-abandoned.warc.gz").write_bytes(b"\x1f\x8b\x08 cut short")
    revisits = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert [row.url for row in revisits.collect()] == ["http://a.test/"]


def test_empty_input_round_trip(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path / "none")).collect() == []
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_duplicate_sample_pages_become_revisit_records(spark, sample_tables, tmp_path):
    rows = sample_rows(sample_tables, "pages", "page_id", "url", "html")
    rows += [
        (10**6 + i, url, html) for i, (_, url, html) in enumerate(rows[:9] * 2)
    ] + PAGES[2:3]
    rows = list({row[0]: row for row in rows}.values())
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(warc_round_trip(spark, str(tmp_path)), expected)
