from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from domainsieve.config import Settings
from domainsieve.definitions import get_sql_definition
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.context import JobContext, QuerySource
from domainsieve.jobs.sizing import sizing_rows
from domainsieve.plans.backfill import STEPS, backfill
from domainsieve.plans.comparison import saved_run_comparison
from domainsieve.plans.monthly import run_month, resolve_run_months
from domainsieve.plans.refresh import RefreshPlan, refresh
from domainsieve.plans.restatement import (
    BACKTEST_SOURCES,
    late_rows_restatement,
    restate,
    restate_late_months,
)
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.outputs import Outputs
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    data_files,
    sql_rows,
    write_tables,
)


def build_sql_for_months(name, *months):
    return f"SELECT * FROM ({get_sql_definition(name)}) WHERE month IN {list(months)}"


@pytest.mark.parametrize(
    ("run_date", "by_days", "by_calendar"),
    [
        (date(2025, 3, 15), ("202502", "202501"), ("202502", "202501")),
        (date(2025, 3, 1), ("202501", "202412"), ("202502", "202501")),
        (date(2025, 3, 2), ("202501", "202501"), ("202502", "202501")),
        (date(2025, 3, 31), ("202503", "202501"), ("202502", "202501")),
    ],
)
def test_resolves_months_from_run_date(run_date, by_days, by_calendar):
    assert resolve_run_months(run_date) == by_days
    assert resolve_run_months(run_date, calendar_months=True) == by_calendar


@pytest.fixture(scope="module")
def one_domain(tmp_path_factory):
    """Write inputs for one domain: a December lead, a January lead and a late-arriving reversal of the latter."""
    on_time = datetime(2025, 1, 2)
    late = datetime(2025, 3, 1)
    months = ("202412", "202501")
    return write_tables(
        tmp_path_factory.mktemp("one_domain"),
        segment_rules=[("a.test", "s", month, "ws") for month in months],
        domain_visits=[("u", "a.test", month, None, on_time) for month in months],
        domain_hits=[
            ("a.test", 129_600, "202411", on_time),
            ("a.test", 259_200, "202412", on_time),
        ],
        campaign_facts=[
            ("u", "p", "prospect", 5000, 10, 1, month, on_time) for month in months
        ]
        + [("u", "p", "prospect", 0, 0, -1, "202501", late)],
    )


def test_hit_counts_use_60_day_lookback_even_when_it_falls_in_processing_month(
    spark, one_domain, tmp_path
):
    assert resolve_run_months(date(2025, 1, 30)) == ("202412", "202412")
    export_df = run_month(spark, date(2025, 1, 30), one_domain, str(tmp_path))[
        "grading"
    ].export
    assert_rows(export_df.select("month", "tps"), [("202412", 0.2)])


def test_resumed_backfill_skips_completed_steps_and_overwrites_partial_output(
    spark, awkward, tmp_path
):
    inputs = Inputs.from_folder(spark, awkward)
    rules_df = inputs.for_months(["202412", "202501"])["segment_rules"]
    job = JobContext(
        inputs.replacing(segment_rules=rules_df), Outputs(spark, str(tmp_path))
    )

    def interrupt_january_sizing(job):
        if job.month == "202501":
            job.outputs.sized.write(sizing_rows(job).limit(1))
            raise KeyboardInterrupt
        return sizing_rows(job)

    with pytest.raises(KeyboardInterrupt):
        backfill(
            job,
            {
                **STEPS,
                "sizing": STEPS["sizing"]._replace(rows=interrupt_january_sizing),
            },
        )
    completed_step_files = data_files(tmp_path) - data_files(
        f"{job.outputs.sized.path}/month=202501"
    )

    ledger = backfill(job).collect()
    assert completed_step_files < data_files(tmp_path)
    definitions = (
        "discover_segment_visits",
        "domain_backtest",
        "traffic_sizing",
        "domain_grading",
    )
    expected = []
    for (name, step), definition in zip(STEPS.items(), definitions, strict=True):
        sql = build_sql_for_months(definition, "202412", "202501")
        assert_matches_sql(step.table(job.outputs).read(), awkward, sql)
        counts_sql = f"SELECT month, count(*), count(DISTINCT domainname) FROM ({sql}) GROUP BY 1"
        for month, *counts in sql_rows(awkward, counts_sql):
            expected.append(
                (
                    month,
                    name,
                    2 if month == "202501" and name in ("sizing", "grading") else 1,
                    *counts,
                )
            )
    assert_rows(ledger, expected)

    files_before_rerun = data_files(tmp_path)
    assert_rows(backfill(job), ledger)
    assert data_files(tmp_path) == files_before_rerun


def test_empty_step_completes_and_clears_stale_output(spark, one_domain, tmp_path):
    job = JobContext(
        Inputs.from_folder(spark, one_domain), Outputs(spark, str(tmp_path))
    )
    job.outputs.backtest.write(
        load_or_compute_backtest(QuerySource(job.inputs.on_time()))
    )
    ledger_df = backfill(replace(job, month="202501"))
    assert_rows(
        ledger_df.select("step", "row_count"),
        [("discover", 1), ("backtest", 0), ("sizing", 0), ("grading", 0)],
    )


def test_only_months_with_late_rows_are_restated(spark, one_domain, tmp_path):
    job = JobContext(
        Inputs.from_folder(spark, one_domain), Outputs(spark, str(tmp_path))
    )
    job.outputs.backtest.write(
        load_or_compute_backtest(QuerySource(job.inputs.on_time()))
    )
    december_files = data_files(f"{job.outputs.backtest.path}/month=202412")
    assert_rows(
        restate_late_months(job),
        [("202501", "a.test", "removed", "s", None, 5000, None, 10, None, 1, None)],
    )
    assert_rows(job.outputs.backtest.read().select("month"), [("202412",)])
    assert data_files(f"{job.outputs.backtest.path}/month=202412") == december_files
    assert restate_late_months(replace(job, month="202412")).isEmpty()


def test_restatement_propagates_late_reversal_to_export_and_is_idempotent(
    spark, one_domain, tmp_path
):
    job = JobContext(
        Inputs.from_folder(spark, one_domain), Outputs(spark, str(tmp_path))
    )
    initial_df = refresh(
        replace(
            job,
            inputs=job.inputs.replacing(
                campaign_facts=job.inputs.on_time()["campaign_facts"]
            ),
        )
    )
    assert_rows(initial_df, [("202412", 1, 1, 1, 0, 1), ("202501", 1, 1, 1, 0, 1)])
    unaffected_files = {
        file
        for file in data_files(tmp_path)
        if "202412" in file.parent.name or "visits" in str(file)
    }

    assert_rows(
        restate(job).select("month", "domainname", "change"),
        [("202501", "a.test", "removed")],
    )
    for table in (
        job.outputs.sized,
        job.outputs.graded,
        job.outputs.report,
        job.outputs.export,
    ):
        assert_rows(
            table.read(["202412", "202501"]).select("month").distinct(), [("202412",)]
        )
    files_after_restatement = data_files(tmp_path)
    assert unaffected_files < files_after_restatement
    assert restate(job).isEmpty() and data_files(tmp_path) == files_after_restatement

    def get_first_stale_jobs(**overrides):
        return RefreshPlan.plan(replace(job, **overrides)).first_jobs

    hits_df = job.inputs["domain_hits"]
    rules_df = job.inputs["segment_rules"]
    inputs_with_duplicates = job.inputs.replacing(
        domain_hits=hits_df.union(hits_df.filter("month = '202411'"))
    )
    assert get_first_stale_jobs(inputs=inputs_with_duplicates) == {
        "202412": 3,
        "202501": None,
    }
    assert get_first_stale_jobs(
        inputs=job.inputs.replacing(segment_rules=rules_df.limit(0))
    ) == {"202412": 1, "202501": 1}
    assert get_first_stale_jobs(
        settings=Settings.from_dict({"grading": {"tiles": 5}}), month="202501"
    ) == {"202501": 4}


def test_saved_run_comparison_does_not_scan_raw_tables(spark, awkward):
    def add_run_label(name, sql):
        return f"SELECT '{name}' AS run, * FROM ({sql})"

    custom_sql = standard_sql = get_sql_definition("best_grades")
    replacements = {"<> 'retarget'": "NOT IN ('retarget', 'welcome')", "51840": "25920"}
    replacements |= {"<= 10": "<= 20", "ff >= 8": "ff >= 7"}
    for old, new in replacements.items():
        custom_sql = custom_sql.replace(old, new)
    expected_sql = f"""
        WITH listed AS (
            SELECT *, count(*) OVER (PARTITION BY month, domainname, segment, risk_group) AS runs
            FROM ({add_run_label("standard", standard_sql)} UNION ALL {add_run_label("custom", custom_sql)})
        )
        SELECT run, month, segment, risk_group, count(DISTINCT domainname) AS domains,
               count(DISTINCT id) AS subscribers, count(DISTINCT domainname) FILTER (runs = 2) AS shared_domains
        FROM listed JOIN ({get_sql_definition("discover_segment_visits")}) USING (month, domainname, segment)
        GROUP BY ALL"""
    comparison_df = saved_run_comparison(spark, awkward)
    assert assert_matches_sql(comparison_df, awkward, expected_sql)
    assert not any(awkward in file for file in comparison_df.inputFiles())
    assert_matches_sql(
        spark.table("standard_graded_domains"),
        awkward,
        get_sql_definition("domain_grading"),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward"])
def test_restatement_matches_diff_of_on_time_and_full_backtests(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    cutoff_expr = "epoch_us(strptime(month || '05', '%Y%m%d') + INTERVAL 1 MONTH)"
    on_time_ctes = ", ".join(
        f"{t} AS (FROM main.{t} WHERE epoch_us(loaded_at) < {cutoff_expr})"
        for t in BACKTEST_SOURCES
    )
    backtest_sql = get_sql_definition("domain_backtest")
    old, new = (
        {
            (row[-1], row[0]): row[1:5]
            for row in sql_rows(input_dir, f"{prefix} FROM ({backtest_sql})")
        }
        for prefix in (f"WITH {on_time_ctes}", "")
    )
    expected = []
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            value_pairs = zip(
                old.get(key, [None] * 4), new.get(key, [None] * 4), strict=True
            )
            expected.append(
                (*key, change_type, *(value for pair in value_pairs for value in pair))
            )
    assert expected
    assert_rows(late_rows_restatement(spark, input_dir), expected)
