from __future__ import annotations

from datetime import datetime

import pytest

from domainsieve.analytics.targeting import AUDIENCE_SCHEMA, export_audience
from domainsieve.config import HIGH, LOW
from domainsieve.maintenance.erasure import erase_subscribers
from domainsieve.maintenance.grade_history import GradeHistory
from domainsieve.maintenance.hit_counts import CurrentHits
from domainsieve.maintenance.quarantine import ValidatedCampaigns
from domainsieve.sources.frames import literal_frame
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.schemas import GRADED_SCHEMA, RAW_SCHEMAS, TEXT, schema
from domainsieve.sources.tables import MonthTable, WholeTable
from tests.helpers import assert_rows, data_files, make_df, records

EARLY = datetime(2025, 2, 1)
LATE = datetime(2025, 3, 1)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_hit_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    loads = [
        [
            ("a", 9, "202501", EARLY),
            ("b", 5, "202501", EARLY),
            ("c", 1, "202412", EARLY),
            ("c", 2, "202412", EARLY),
        ],
        [
            ("a", 7, "202501", LATE),
            ("b", 5, "202501", LATE),
            ("c", None, "202412", LATE),
            (None, 1, "202412", LATE),
        ],
    ]
    current_hits = CurrentHits(spark, str(tmp_path / "hits"))
    for load_index in order:
        december_files = current_hits.table.read(["202412"]).inputFiles()
        current_hits.merge(
            literal_frame(spark, loads[load_index], RAW_SCHEMAS["domain_hits"])
        )
        assert (
            load_index == 0
            or current_hits.table.read(["202412"]).inputFiles() == december_files
        )
    assert_rows(
        current_hits.table.read(),
        [
            ("202501", "a", 7, LATE, True),
            ("202501", "b", 5, LATE, False),
            ("202412", "c", 2, EARLY, True),
        ],
    )


def test_merge_history_pushes_down_filters_for_each_load(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        CurrentHits, "_merge", lambda self, df, months: df.explain("formatted")
    )
    CurrentHits(spark, str(tmp_path)).merge_history(
        Inputs.from_folder(spark, awkward)["domain_hits"]
    )
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    predicates = (
        "GreaterThanOrEqual(loaded_at",
        "LessThanOrEqual(loaded_at",
        "(month,",
    )
    assert pushed_filters and all(
        predicate in line for line in pushed_filters for predicate in predicates
    )


def test_erasure_purges_opted_out_ids_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    visits = MonthTable(spark, str(tmp_path / "visits"), schema(id=TEXT, month=TEXT))
    scores = WholeTable(spark, str(tmp_path / "scores"), RAW_SCHEMAS["scored_universe"])
    rows = [
        ("v", "202411"),
        ("u", "202412"),
        ("u", "202412"),
        ("U", "202412"),
        (None, "202412"),
        ("u", "202501"),
    ]
    visits.write(literal_frame(spark, rows, visits.schema))
    scores.rewrite(literal_frame(spark, [("u", 0.5), ("v", None)], scores.schema))
    november_files = data_files(tmp_path / "visits/month=202411")
    tables = {"visits": visits, "scores": scores}
    opt_outs_df = make_df(spark, "id string", [("u",), ("u",), (None,)])
    expected = [
        ("visits", "202411", 1, 1, 0, 1),
        ("visits", "202412", 4, 2, 1, 1),
        ("visits", "202501", 1, 0, 1, 0),
    ]
    assert_rows(
        erase_subscribers(tables, opt_outs_df),
        [*expected, ("scores", None, 2, 1, 1, 1)],
    )

    files = data_files(tmp_path)
    assert november_files < files
    assert (
        spark.read.parquet(*map(str, files), recursiveFileLookup=True)
        .filter("id = 'u'")
        .isEmpty()
    )
    erase_subscribers(tables, opt_outs_df)
    assert data_files(tmp_path) == files


def graded(spark, month, **grades):
    rows = [
        {"domainname": domain, "risk_group": grade} for domain, grade in grades.items()
    ]
    return records(spark, GRADED_SCHEMA, rows, month=month, segment="s")


@pytest.fixture
def history(spark, tmp_path):
    grade_history = GradeHistory(spark, str(tmp_path / "history"))
    grade_history.merge(
        graded(spark, "202412", a=HIGH, b=HIGH).union(
            graded(spark, "202501", a=HIGH, b=HIGH)
        )
    )
    return grade_history


def test_merging_latest_month_is_idempotent(spark, history):
    history.merge(graded(spark, "202501", a=HIGH, b=HIGH))
    assert_rows(
        history.table.read(),
        [(domain, "202412", "202501", "s", HIGH, 2, True) for domain in "ab"],
    )


def test_only_latest_month_can_be_corrected(spark, history):
    history.merge(graded(spark, "202501", a=LOW))
    closed_periods = [
        (domain, "202412", "202412", "s", HIGH, 1, False) for domain in "ab"
    ]
    assert_rows(
        history.table.read(),
        [*closed_periods, ("a", "202501", "202501", "s", LOW, 1, True)],
    )
    with pytest.raises(ValueError, match="202412"):
        history.merge(graded(spark, "202412", a=LOW))


def test_ungraded_month_closes_all_open_periods(spark, history):
    history.merge(graded(spark, "202503", a=HIGH))
    closed_periods = [
        (domain, "202412", "202501", "s", HIGH, 2, False) for domain in "ab"
    ]
    assert_rows(
        history.table.read(),
        [*closed_periods, ("a", "202503", "202503", "s", HIGH, 1, True)],
    )


def test_corrected_batch_clears_quarantined_rows(spark, tmp_path):
    def make_batch(clicked):
        row = {
            "id": "u",
            "campaign_type": "prospect",
            "sent": 5,
            "clicked": clicked,
            "filledform": 0,
        }
        return records(
            spark,
            RAW_SCHEMAS["campaign_facts"],
            [row, row],
            month="202501",
            loaded_at=EARLY,
        )

    campaigns = ValidatedCampaigns(spark, str(tmp_path))
    for _ in range(2):
        campaigns.load(make_batch(clicked=6))
    assert_rows(
        campaigns.quarantine.read(),
        [("u", None, "prospect", 5, 6, 0, "202501", EARLY, "clicks_over_sent")] * 2,
    )
    campaigns.load(make_batch(clicked=5))
    assert_rows(campaigns.summary(), [("202501", "ok", 2, 10, 10, 0)])


def test_audience_export_overwrites_entire_month_partitions(spark, tmp_path):
    def make_audience(month, *segments):
        return records(
            spark,
            AUDIENCE_SCHEMA,
            [{"segment": segment} for segment in segments],
            month=month,
            id="u",
        )

    export_audience(
        make_audience("202412", "études").union(
            make_audience("202501", "money", "a/b")
        ),
        str(tmp_path),
    )
    december_files = data_files(tmp_path / "export_month=202412")
    assert_rows(
        export_audience(make_audience("202501", "money"), str(tmp_path)),
        make_audience("202501", "money"),
    )
    assert [
        path.name for path in tmp_path.glob("export_month=202501/export_segment=*")
    ] == ["export_segment=money"]
    assert (
        december_files
        and data_files(tmp_path / "export_month=202412") == december_files
    )


def test_audience_export_prunes_partitions_for_each_month(
    spark, tmp_path, monkeypatch, capsys
):
    original_read = MonthTable.read

    def explain_and_read(table, months):
        original_read(table, months).explain("formatted")
        return original_read(table, months)

    monkeypatch.setattr(MonthTable, "read", explain_and_read)
    export_audience(
        records(
            spark,
            AUDIENCE_SCHEMA,
            [{"month": "202412"}, {"month": "202501"}],
            segment="s",
        ),
        str(tmp_path),
    )
    partition_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert ["= 202412" in line for line in partition_filters] == [True, False]
