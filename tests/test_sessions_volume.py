from __future__ import annotations

import pytest

from tests.helpers import assert_rows, write_rows
from tests.test_streaming import at, make_request, create_session_job


def process_batch(spark, base_dir, batch_id, requests):
    write_rows(base_dir / f"feed/{batch_id}.parquet", "domain_visits", requests)
    job = create_session_job(spark, base_dir)
    job.catch_up()
    return job.result()


@pytest.mark.parametrize("busy_hits", [0, 1])
def test_subscriber_skew_handling_does_not_change_sessions(
    spark, tmp_path, monkeypatch, busy_hits
):
    monkeypatch.setattr("domainsieve.streaming.sessions.BUSY_HITS", busy_hits)
    process_batch(
        spark,
        tmp_path,
        0,
        [
            make_request("u", "a", at(-30)),
            make_request("u", "a", at(30)),
            make_request("v", "a", at(0)),
        ],
    )
    sessions_df = process_batch(
        spark,
        tmp_path,
        1,
        [make_request("u", "b", at(0)), make_request("v", "a", at(0))],
    )
    assert_rows(sessions_df, [("u", at(-30), at(30), 3, 2), ("v", at(0), at(0), 1, 1)])
