"""The monthly run: all five jobs for one run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from domainsieve.config import DEFAULTS, Settings
from domainsieve.functions.months import month_key, months_apart, shift_month
from domainsieve.jobs.backtest import run_backtest
from domainsieve.jobs.context import JobContext, JobResult, QuerySource
from domainsieve.jobs.discovery import run_discovery
from domainsieve.jobs.grading import run_grading
from domainsieve.jobs.report import run_report
from domainsieve.jobs.sizing import run_sizing
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.scratch import new_scratch_path

JOBS = {
    "discover": run_discovery,
    "backtest": run_backtest,
    "sizing": run_sizing,
    "grading": run_grading,
    "report": run_report,
}


def resolve_run_months(
    run_date: date, calendar_months: bool = False
) -> tuple[str, str]:
    """Return the processing month and the hit-count month, 30 and 60 days before ``run_date`` respectively.

    Day offsets can skip or repeat a month near month boundaries; for example, 1 March resolves to January.
    With ``calendar_months``, the previous two calendar months are used instead.
    """
    if calendar_months:
        return shift_month(month_key(run_date), -1), shift_month(
            month_key(run_date), -2
        )
    return month_key(run_date, 30), month_key(run_date, 60)


def run_month(
    spark: SparkSession,
    run_date: date,
    inputs: Inputs | str,
    outputs: Outputs | str,
    settings: Settings = DEFAULTS,
    calendar_months: bool = False,
) -> dict[str, JobResult]:
    """Run the five jobs in order, each reading the previous job's output, and return their results by name.

    ``inputs`` and ``outputs`` may be folder paths. Only the processing month is overwritten, so reruns are idempotent.
    """
    month, hits_month = resolve_run_months(run_date, calendar_months)
    job = JobContext(
        Inputs.from_folder(spark, inputs) if isinstance(inputs, str) else inputs,
        Outputs(spark, outputs) if isinstance(outputs, str) else outputs,
        month,
        settings,
        hits_lag=months_apart(hits_month, month),
    )
    return {name: run(job) for name, run in JOBS.items()}


def monthly_run(
    spark: SparkSession, data_dir: str | QuerySource, run_date: date = date(2025, 3, 15)
) -> DataFrame:
    """Run the monthly pipeline in a scratch folder and return the graded domains read back from the export."""
    source = QuerySource.of(spark, data_dir)
    folder = new_scratch_path(spark, "monthly-run")
    return run_month(spark, run_date, source.raw, folder, source.settings)[
        "grading"
    ].export
