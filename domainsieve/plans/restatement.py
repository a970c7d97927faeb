"""Restate the backtest for closed months that received late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domainsieve.functions.funnel import MEASURES
from domainsieve.functions.months import is_late
from domainsieve.jobs.backtest import backtest, load_or_compute_backtest
from domainsieve.jobs.context import JobContext, QuerySource
from domainsieve.jobs.discovery import discover
from domainsieve.operators.snapshots import materialize
from domainsieve.plans.refresh import RefreshPlan
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs, collect_months

BACKTEST_SOURCES = (
    "label_visits",
    "domain_catalog",
    "domain_visits",
    "host_visits",
    "campaign_facts",
)
_COMPARED_COLUMNS = {
    "segment": "segment",
    **{measure: f"{measure}_all_prod" for measure in MEASURES},
}


def months_with_late_rows(inputs: Inputs) -> list[str]:
    return collect_months(
        union_all(
            inputs[name].select("month", "loaded_at") for name in BACKTEST_SOURCES
        ).filter(is_late())
    )


def diff_backtests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the domains added, removed or changed between two backtests, with old and new segments and totals."""
    fields_sql = ", ".join(
        f"{column} AS {name}" for name, column in _COMPARED_COLUMNS.items()
    )
    old = old.selectExpr("month", "domainname", f"struct({fields_sql}) AS old")
    new = new.selectExpr("month", "domainname", f"struct({fields_sql}) AS new")
    return (
        old.join(new, ["domainname", "month"], "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "month",
            "domainname",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in _COMPARED_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def restate_late_months(job: JobContext) -> DataFrame:
    """Recompute the saved visits and backtest for months with late-arriving rows, and return the backtest diff."""
    months = months_with_late_rows(job.inputs.for_months(job.months))
    inputs = job.inputs.for_months(months)
    outputs = job.outputs
    outputs.visits.rewrite(discover(inputs), months)
    old = materialize(
        outputs.backtest.read(months).selectExpr(
            "month", "domainname", *_COMPARED_COLUMNS.values()
        )
    )
    new = backtest(
        outputs.visits.read(months), inputs["campaign_facts"], job.settings.campaigns
    )
    outputs.backtest.rewrite(new, months)
    return diff_backtests(old, outputs.backtest.read(months))


def restate(job: JobContext) -> DataFrame:
    """Refresh all output tables and the export, and return the domains whose backtest results changed."""
    plan = RefreshPlan.plan(job)
    months = plan.months_for(2)
    old = materialize(
        job.outputs.backtest.read(months).selectExpr(
            "month", "domainname", *_COMPARED_COLUMNS.values()
        )
    )
    plan.run()
    return diff_backtests(old, job.outputs.backtest.read(months))


def late_rows_restatement(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Save the backtest as of each month's close, restate it, and return the domains that changed."""
    job = JobContext.trial(spark, data_dir)
    job.outputs.backtest.write(
        load_or_compute_backtest(
            QuerySource(job.inputs.on_time(), settings=job.settings)
        )
    )
    return restate_late_months(job)
