from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from domainsieve.definitions import get_sql_definition
from domainsieve.sources.frames import literal_frame
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.schemas import SEGMENT_VISITS_SCHEMA
from domainsieve.sources.store import Store, StoredTable
from domainsieve.streaming.base import read_feed
from domainsieve.streaming.daily_traffic import DailyTrafficStream
from domainsieve.streaming.funnels import FunnelStream
from domainsieve.streaming.segment_visits import VISIT_FEEDS, SegmentVisitStream
from domainsieve.streaming.sessions import SessionStream
from tests.awkward import make_edge_case_tables
from tests.helpers import assert_matches_sql, assert_rows, data_files, write_rows

NEW_YEAR = datetime(2025, 1, 1)


def at(minutes, microseconds=0):
    return NEW_YEAR + timedelta(minutes=minutes, microseconds=microseconds)


def make_request(subscriber_id, domain, timestamp):
    return subscriber_id, domain, "202501", timestamp


def crash_while_committing(job, monkeypatch, published):
    """Fail a batch after its files are written: just after publishing the manifest if ``published``, else just before."""
    original_publish = Store._publish

    def publish_with_failure(store, manifest):
        if published:
            original_publish(store, manifest)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(Store, "_publish", publish_with_failure)
        job.catch_up()


@pytest.fixture(params=[False, True], ids=["unpublished", "published"])
def published(request):
    return request.param


def test_segment_visits_are_deduplicated_across_batches_and_restarts(
    spark, awkward, both_routes, tmp_path
):
    tables = {
        name: random.Random(2).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
    }
    for file_indices in ((0, 1), (2,)):
        for name in VISIT_FEEDS:
            for file_index in file_indices:
                write_rows(
                    tmp_path / name / f"{file_index}.parquet",
                    name,
                    tables[name][file_index::3],
                )
        feeds = {
            name: read_feed(spark, name, str(tmp_path / name), files_per_batch=1)
            for name in VISIT_FEEDS
        }
        job = SegmentVisitStream(
            Inputs.from_folder(spark, awkward).replacing(**feeds), str(tmp_path / "job")
        )
        job.catch_up()
    assert_matches_sql(
        job.result(), awkward, get_sql_definition("discover_segment_visits")
    )


def test_replayed_batch_appends_only_missing_segment_visits(
    spark, awkward, tmp_path, monkeypatch, published
):
    for name in VISIT_FEEDS:
        write_rows(tmp_path / name / "0.parquet", name, make_edge_case_tables()[name])
    feeds = {name: read_feed(spark, name, str(tmp_path / name)) for name in VISIT_FEEDS}
    job = SegmentVisitStream(
        Inputs.from_folder(spark, awkward).replacing(**feeds), str(tmp_path / "job")
    )
    crash_while_committing(job, monkeypatch, published)
    assert job.result().isEmpty() != published
    written_files = data_files(tmp_path / "job/segment_visits")
    job.catch_up()
    assert_matches_sql(
        job.result(), awkward, get_sql_definition("discover_segment_visits")
    )
    assert (
        written_files
        and (data_files(tmp_path / "job/segment_visits") == written_files) == published
    )


def test_funnels_count_replayed_batch_exactly_once(
    spark, tmp_path, monkeypatch, published
):
    months = ("202412", "202501")
    visits = Outputs(spark, str(tmp_path)).visits
    visits.write(
        literal_frame(
            spark,
            [
                (subscriber_id, "s", "a", m)
                for subscriber_id in ("u", None)
                for m in months
            ],
            SEGMENT_VISITS_SCHEMA,
        )
    )
    campaign_facts = [
        ("u", "p", kind, 100, 10, None, month)
        for kind in ("prospect", "retarget", None)
        for month in months
    ]

    def create_job():
        return FunnelStream(
            read_feed(spark, "campaign_facts", str(tmp_path / "feed")),
            visits,
            str(tmp_path / "job"),
        )

    write_rows(tmp_path / "feed/0.parquet", "campaign_facts", campaign_facts)
    create_job().catch_up()
    write_rows(tmp_path / "feed/1.parquet", "campaign_facts", campaign_facts)
    crash_while_committing(create_job(), monkeypatch, published)
    create_job().catch_up()
    assert_rows(
        create_job().result(),
        [(month, "a", "s", 200, 20, None, 0.1, 0.0, 0.0) for month in months],
    )


def test_funnels_include_campaign_facts_arriving_before_segment_visits(spark, tmp_path):
    write_rows(
        tmp_path / "feed/0.parquet",
        "campaign_facts",
        [("u", "p", "prospect", 100, 10, 1, "202501")],
    )
    visits = Outputs(spark, str(tmp_path)).visits
    job = FunnelStream(
        read_feed(spark, "campaign_facts", str(tmp_path / "feed")),
        visits,
        str(tmp_path / "job"),
    )
    job.catch_up()
    assert job.result().isEmpty()
    visits.write(
        literal_frame(spark, [("u", "s", "a", "202501")], SEGMENT_VISITS_SCHEMA)
    )
    for _ in range(2):
        job.catch_up()
        assert_rows(job.result(), [("202501", "a", "s", 100, 10, 1, 0.1, 0.1, 100.0)])


def test_daily_traffic_includes_late_rows_and_ignores_duplicates(
    spark, both_routes, tmp_path, monkeypatch
):
    def create_job():
        return DailyTrafficStream(
            read_feed(spark, "domain_visits", str(tmp_path / "feed")),
            str(tmp_path / "job"),
        )

    initial_rows = [
        make_request("u", "a", at(-1)),
        make_request(None, "a", at(0)),
        make_request("u", "b", at(400 * 1440)),
    ]
    invalid_rows = [make_request("u", None, at(0)), make_request("u", "a", None)]
    write_rows(
        tmp_path / "feed/0.parquet", "domain_visits", initial_rows + invalid_rows
    )
    create_job().catch_up()
    late_rows = [make_request("u", "a", at(-2)), make_request("v", "a", at(5))]
    write_rows(tmp_path / "feed/1.parquet", "domain_visits", initial_rows + late_rows)
    crash_while_committing(create_job(), monkeypatch, published=False)
    create_job().catch_up()
    expected = [
        (date(2024, 12, 31), "a", 2, 1),
        (date(2025, 1, 1), "a", 2, 1),
        (date(2026, 2, 5), "b", 1, 1),
    ]
    assert_rows(create_job().result(), [(*row, row[2] / 43_200) for row in expected])


def test_batch_without_valid_requests_leaves_daily_traffic_empty(spark, tmp_path):
    write_rows(
        tmp_path / "feed/0.parquet", "domain_visits", [make_request("u", None, at(0))]
    )
    job = DailyTrafficStream(
        read_feed(spark, "domain_visits", str(tmp_path / "feed")), str(tmp_path / "job")
    )
    job.catch_up()
    assert job.result().isEmpty()


def create_session_job(spark, base_dir):
    return SessionStream(
        read_feed(spark, "domain_visits", str(base_dir / "feed")), str(base_dir / "job")
    )


def test_late_hit_merges_sessions_across_months(spark, both_routes, tmp_path):
    initial_rows = [
        make_request("u", "a", at(-30)),
        make_request("u", "a", at(30)),
        make_request("u", "b", at(60, microseconds=1)),
    ]
    write_rows(tmp_path / "feed/0.parquet", "domain_visits", initial_rows)
    create_session_job(spark, tmp_path).catch_up()
    assert create_session_job(spark, tmp_path).result().count() == 3

    for file_index, rows in enumerate(
        [
            [*initial_rows[:1], make_request("u", "b", at(0))],
            [make_request(None, "a", at(0))],
        ],
        1,
    ):
        write_rows(tmp_path / f"feed/{file_index}.parquet", "domain_visits", rows)
        create_session_job(spark, tmp_path).catch_up()
    expected = [("u", at(-30), at(30), 3, 2), ("u", at(60, 1), at(60, 1), 1, 1)]
    assert_rows(create_session_job(spark, tmp_path).result(), expected)


def test_sessions_recover_from_crash_during_commit(
    spark, tmp_path, monkeypatch, published
):
    initial_rows = [
        make_request("u", "a", at(-50)),
        make_request("u", "b", at(-25)),
        make_request("v", "a", at(-25)),
    ]
    write_rows(tmp_path / "feed/0.parquet", "domain_visits", initial_rows)
    create_session_job(spark, tmp_path).catch_up()
    write_rows(
        tmp_path / "feed/1.parquet", "domain_visits", [make_request("u", "a", at(0))]
    )
    crash_while_committing(create_session_job(spark, tmp_path), monkeypatch, published)
    create_session_job(spark, tmp_path).catch_up()
    assert_rows(
        create_session_job(spark, tmp_path).result(),
        [("u", at(-50), at(0), 3, 2), ("v", at(-25), at(-25), 1, 1)],
    )


@pytest.mark.parametrize("stream", [SessionStream, DailyTrafficStream])
def test_incremental_batch_prunes_old_partitions_and_rewrites_no_files(
    spark, tmp_path, monkeypatch, stream
):
    history_rows = [
        make_request("gateway", f"d{minute % 1000}", at(minute))
        for minute in range(0, 7 * 1440 + 1, 20)
    ]
    history_rows += [
        make_request("u", "a", at(minute)) for minute in range(0, 7 * 1440 + 1, 1440)
    ]
    write_rows(tmp_path / "feed/0.parquet", "domain_visits", history_rows)
    job = stream(
        read_feed(spark, "domain_visits", str(tmp_path / "feed")), str(tmp_path / "job")
    )
    job.catch_up()
    files_before = data_files(tmp_path / "job")
    original_load = StoredTable._load
    loaded_partitions = set()

    def load_and_record_partitions(table, entries):
        loaded_partitions.update(
            partition_dir.rpartition("=")[2] for partition_dir, _ in entries
        )
        return original_load(table, entries)

    new_rows = [
        make_request(subscriber_id, domain, at(7 * 1440 + 10))
        for subscriber_id in ("gateway", "u")
        for domain in ("d0", "new")
    ]
    write_rows(tmp_path / "feed/1.parquet", "domain_visits", new_rows)
    monkeypatch.setattr(StoredTable, "_load", load_and_record_partitions)
    job.catch_up()
    written_partitions = {
        file.parent.name.removeprefix("part=")
        for file in data_files(tmp_path / "job") - files_before
    }
    assert files_before < data_files(tmp_path / "job") and written_partitions <= {
        "2025-01-08",
        "long",
    }
    assert loaded_partitions <= {"2025-01-07", "2025-01-08", "long"}
    if stream is SessionStream:
        extended_sessions = [
            ("gateway", at(0), at(10090), 507, 51),
            ("u", at(10080), at(10090), 3, 3),
        ]
        assert_rows(job.result().filter("hits > 1"), extended_sessions)
