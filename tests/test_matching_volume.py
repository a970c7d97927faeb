from __future__ import annotations

from domainsieve.jobs.matching import RuleMatcher
from domainsieve.operators.joins import BROADCAST_SETTING
from domainsieve.session import session_settings
from domainsieve.sources.inputs import Inputs
from tests.helpers import write_tables
from tests.volumes import generate_visits, collect_with_shuffle_bytes


def test_keyword_matching_avoids_shuffling_visits_when_catalog_exceeds_broadcast_threshold(
    spark, tmp_path
):
    visits = [tuple(visit) for visit in generate_visits(spark, 6_000, 300, 5).collect()]
    catalog = {domain for _, domain in visits if domain >= "1"}
    input_dir = write_tables(
        tmp_path,
        domain_visits=[(*visit, "202501") for visit in visits],
        domain_catalog=[(domain, "202501") for domain in catalog],
        segment_rules=[("a", "s", "202501", "kw")],
    )
    with session_settings(spark, {BROADCAST_SETTING: "5000"}):
        matches, shuffle_bytes = collect_with_shuffle_bytes(
            spark, RuleMatcher(Inputs.from_folder(spark, input_dir)).by_keyword
        )
    expected = {
        (subscriber_id, domain)
        for subscriber_id, domain in visits
        if domain in catalog and "a" in domain
    }
    assert {(row.id, row.domainname) for row in matches} == expected
    assert shuffle_bytes / len(visits) < 5
