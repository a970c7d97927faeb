"""Job 2: backtest each discovered domain against its visitors' campaign results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from domainsieve.config import DEFAULTS, CampaignPolicy
from domainsieve.functions.funnel import funnel_rates, sum_columns
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.campaigns import (
    SCOPED_MEASURES,
    SCOPES,
    compute_scoped_subscriber_funnels,
)
from domainsieve.jobs.context import (
    JobContext,
    JobResult,
    QuerySource,
    compute_domain_totals,
    report_totals,
    totals,
)
from domainsieve.jobs.discovery import discover, load_or_compute_visits
from domainsieve.operators.joins import split_join
from domainsieve.sources.schemas import BACKTEST_SCHEMA

DOMAIN_SEGMENT_KEYS = ("month", "domainname", "segment")


def join_visits_to_funnels(visits: DataFrame, funnels: DataFrame) -> DataFrame:
    """Join visits with a non-null id, domain and segment to ``funnels``, which has one row per month and id."""
    return split_join(
        visits.filter(all_not_null("id", "domainname", "segment")),
        funnels,
        ["month", "id"],
    )


def select_first_segment_with_leads(
    funnels: DataFrame, group_cols: Sequence[str] = ("month",)
) -> DataFrame:
    """Keep one row per domain and ``group_cols``: the first segment, ordered by name, that has leads."""
    row_num = row_number().over(
        Window.partitionBy("domainname", *group_cols).orderBy("segment")
    )
    return (
        funnels.filter("filledform_all_prod > 0")
        .withColumn("place", row_num)
        .filter("place = 1")
        .drop("place")
    )


def backtest(
    visits: DataFrame, facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Compute each domain's monthly funnel for all, paid and free products.

    A subscriber's results are fully attributed to every domain they visited. Domains without leads are dropped,
    and a domain with leads in several segments keeps the first segment by name.
    """
    joined = join_visits_to_funnels(
        visits, compute_scoped_subscriber_funnels(facts, policy)
    )
    funnels = select_first_segment_with_leads(
        joined.groupBy(*DOMAIN_SEGMENT_KEYS).agg(*sum_columns(*SCOPED_MEASURES))
    )
    rates = {
        name: rate for scope in SCOPES for name, rate in funnel_rates(scope).items()
    }
    return funnels.withColumns(rates).selectExpr(*BACKTEST_SCHEMA.names)


def load_or_compute_backtest(
    source: QuerySource, visits: DataFrame | None = None
) -> DataFrame:
    """Load or compute the output of job 2. Pass ``visits`` to reuse existing discovery results."""
    if source.saved:
        return source.saved.backtest.read(source.months)
    visits = load_or_compute_visits(source) if visits is None else visits
    return backtest(visits, source.inputs["campaign_facts"], source.settings.campaigns)


def _read_job_inputs(job: JobContext) -> tuple[DataFrame, DataFrame]:
    return (
        job.outputs.visits.read(job.months),
        job.inputs.for_months(job.months)["campaign_facts"],
    )


def backtest_rows(job: JobContext) -> DataFrame:
    """Compute the backtest from the saved visits."""
    return backtest(*_read_job_inputs(job), job.settings.campaigns)


def run_backtest(job: JobContext) -> JobResult:
    """Save the backtest, report control totals and validate that domains are unique within each month."""
    visits, facts = _read_job_inputs(job)
    saved = job.outputs.backtest.replace(
        backtest(visits, facts, job.settings.campaigns)
    )
    control_totals = report_totals(
        totals(
            "segment visits",
            visits,
            ids="count(DISTINCT id)",
            domains="count(DISTINCT domainname)",
        ),
        totals("campaign facts", facts, ids="count(DISTINCT id)", sent="sum(sent)"),
        compute_domain_totals("back-test", saved),
    )
    for subject, month, metrics in control_totals:
        if subject == "back-test" and metrics["row_count"] != metrics["domains"]:
            raise ValueError(
                f"the saved back-test of {month} holds a domain more than once: {metrics}"
            )
    return JobResult(saved, control_totals)


def domain_backtest(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Save the discovered visits for all months, run the backtest and return its output table."""
    job = JobContext.trial(spark, data_dir)
    job.outputs.visits.write(discover(job.inputs))
    return run_backtest(job).rows
