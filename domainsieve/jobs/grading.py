"""Job 4: rank the sized domains into deciles on five metrics, grade them and export the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit, percentile_approx, when

from domainsieve.config import DEFAULTS, GradeRule, GradingPolicy
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.context import (
    JobContext,
    JobResult,
    QuerySource,
    compute_domain_totals,
    report_totals,
)
from domainsieve.jobs.discovery import load_or_compute_visits
from domainsieve.jobs.sizing import load_or_compute_sized_domains
from domainsieve.operators.ranking import with_ntiles
from domainsieve.operators.statistics import melt
from domainsieve.sources.schemas import GRADED_SCHEMA

METRICS = (
    "filledform_all_prod",
    "ctr_all_prod",
    "cvr_all_prod",
    "lead10k_all_prod",
    "tps",
)
# Unique key for sized rows within a month: a domain whose hit count was restated has one row per count.
ROW_KEY = ("domainname", "session_hit_cnt")


def meets_grade_rule(rule: GradeRule) -> Column:
    return expr(
        f"""filledform_all_prod_ntile >= {rule.filledform:d} AND lead10k_all_prod_ntile >= {rule.lead10k:d}
        AND (ctr_all_prod_ntile >= {rule.ctr:d} OR cvr_all_prod_ntile >= {rule.cvr:d} OR tps_ntile >= {rule.tps:d})"""
    )


def risk_group(policy: GradingPolicy = DEFAULTS.grading) -> Column:
    """Return the grade of the first rule that the row's ntiles satisfy, or the fallback grade."""
    return coalesce(
        *(when(meets_grade_rule(rule), rule.grade) for rule in policy.rules),
        lit(policy.fallback),
    )


def grade(sized: DataFrame, policy: GradingPolicy = DEFAULTS.grading) -> DataFrame:
    """Rank the sized rows into ntiles within each month and assign their grades."""
    ranked = with_ntiles(sized, METRICS, ROW_KEY, by=["month"], tiles=policy.tiles)
    return ranked.withColumn("risk_group", risk_group(policy)).selectExpr(
        *GRADED_SCHEMA.names
    )


def best_grades(graded: DataFrame) -> DataFrame:
    """Return one row per month and domain, with its segment and best (minimum) ``risk_group``."""
    return graded.groupBy("domainname", "month", "segment").agg(
        expr("min(risk_group) AS risk_group")
    )


def estimate_tile_cutoffs(
    sized: DataFrame, tiles: int = 10, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the upper bound of each ntile except the last, per month and metric, in one pass without sorting."""
    quantiles = [tile / tiles for tile in range(1, tiles)]
    return (
        melt(sized, ["month"], METRICS)
        .groupBy("month", "metric")
        .agg(
            count("value").alias("n"),
            percentile_approx("value", quantiles, int(1 / rank_error)).alias("cutoffs"),
        )
        .selectExpr("*", f"explode(sequence(1, {tiles - 1})) AS decile")
        .selectExpr(
            "month", "metric", "decile", "n", "element_at(cutoffs, decile) AS cutoff"
        )
    )


def load_or_compute_grades(
    source: QuerySource, backtest: DataFrame | None = None
) -> DataFrame:
    """Load or compute the output of job 4. Pass ``backtest`` to reuse existing backtest results."""
    if source.saved:
        return source.saved.graded.read(source.months)
    return grade(
        load_or_compute_sized_domains(source, backtest), source.settings.grading
    )


def load_or_compute_visits_and_grades(
    source: QuerySource,
) -> tuple[DataFrame, DataFrame]:
    """Load or compute the outputs of jobs 1 and 4, scanning the raw visits at most once."""
    visits = load_or_compute_visits(source, reused=True)
    return visits, load_or_compute_grades(
        source, load_or_compute_backtest(source, visits)
    )


def grading_rows(job: JobContext) -> DataFrame:
    """Compute grades from the saved sized domains."""
    return grade(job.outputs.sized.read(job.months), job.settings.grading)


def run_grading(job: JobContext) -> JobResult:
    """Save the graded domains and export each month as CSV."""
    saved = job.outputs.graded.replace(grading_rows(job))
    export = job.outputs.export.replace(saved)
    return JobResult(
        saved, report_totals(compute_domain_totals("graded domains", saved)), export
    )


def domain_grading(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Save the sized domains for all months, run grading and its export, and return the graded table."""
    job = JobContext.trial(spark, data_dir)
    job.outputs.sized.write(
        load_or_compute_sized_domains(QuerySource.of(spark, data_dir))
    )
    return run_grading(job).rows


def decile_cutoffs_approx(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Estimate decile cutoffs for the grading metrics, so a domain can be bucketed without a full ranking."""
    return estimate_tile_cutoffs(
        load_or_compute_sized_domains(QuerySource.of(spark, data_dir))
    )
