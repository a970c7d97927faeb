"""Run the pipeline with different settings and compare the runs using only their saved tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from domainsieve.analytics.targeting import join_domain_visitors
from domainsieve.config import (
    DEFAULTS,
    HIGH_RULE,
    MID_RULE,
    CampaignPolicy,
    GradingPolicy,
    Settings,
    TrafficBounds,
)
from domainsieve.jobs.context import JobContext, QuerySource
from domainsieve.jobs.grading import best_grades
from domainsieve.plans.backfill import STEPS
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.views import register_output_views

# Excludes welcome campaigns, allows smaller domains and higher lead rates, and lowers the high-grade threshold.
RELAXED_SETTINGS = Settings(
    CampaignPolicy(excluded_types=("retarget", "welcome")),
    TrafficBounds(min_tps=0.02, max_lead10k=20),
    GradingPolicy(rules=(replace(HIGH_RULE, filledform=7), MID_RULE)),
)
_GROUP_KEYS = ("run", "month", "segment", "risk_group")


def save_run(
    spark: SparkSession,
    inputs: Inputs | str,
    folder: str,
    settings: Settings = DEFAULTS,
    input_format: str = "parquet",
) -> Outputs:
    """Run jobs 1 to 4 for all months, writing to ``folder``. ``inputs`` may be a path to ``input_format`` tables."""
    tables = (
        Inputs.from_folder(spark, inputs, input_format)
        if isinstance(inputs, str)
        else inputs
    )
    job = JobContext(tables, Outputs(spark, folder), settings=settings)
    for step in STEPS.values():
        step.table(job.outputs).write(step.rows(job))
    return job.outputs


def compare_runs(
    runs: Mapping[str, Outputs], months: Sequence[str] | None = None
) -> DataFrame:
    """Count domains, distinct subscribers and domains shared by all runs, per run, month, segment and grade."""
    grades = {
        run: best_grades(outputs.graded.read(months)).withColumn("run", lit(run))
        for run, outputs in runs.items()
    }
    domains = (
        union_all(grades.values())
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY domainname, month, segment, risk_group) AS agreeing",
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("domains"),
            count_if(col("agreeing") == len(runs)).alias("shared_domains"),
        )
    )
    visitors = union_all(
        join_domain_visitors(grades[run], outputs.visits.read(months))
        for run, outputs in runs.items()
    )
    reach = visitors.groupBy(*_GROUP_KEYS).agg(
        count_distinct("id").alias("subscribers")
    )
    return (
        domains.join(reach, list(_GROUP_KEYS), "left")
        .fillna(0)
        .select(*_GROUP_KEYS, "domains", "subscribers", "shared_domains")
    )


def saved_run_comparison(
    spark: SparkSession,
    data_dir: str | QuerySource,
    custom: Settings = RELAXED_SETTINGS,
) -> DataFrame:
    """Save one run with standard settings and one with custom settings, and compare their graded domains.

    The output tables are registered as SQL views with names such as ``custom_graded_domains``.
    """
    source = QuerySource.of(spark, data_dir)
    folder = new_scratch_path(spark, "runs")
    variants = {"standard": source.settings, "custom": custom}
    runs = {
        run: save_run(spark, source.raw, f"{folder}/{run}", settings)
        for run, settings in variants.items()
    }
    for run, outputs in runs.items():
        register_output_views(outputs, prefix=f"{run}_")
    return compare_runs(runs, source.months)
