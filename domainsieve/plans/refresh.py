"""Incrementally refresh the output tables and export, rerunning only the months and jobs whose inputs have changed."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from domainsieve.config import HIGH
from domainsieve.functions.months import shift_month
from domainsieve.jobs.backtest import backtest
from domainsieve.jobs.context import JobContext
from domainsieve.jobs.discovery import VISIT_COLUMNS, method_matches
from domainsieve.jobs.grading import grade
from domainsieve.jobs.matching import RuleMatcher
from domainsieve.jobs.report import ValidationReport
from domainsieve.jobs.sizing import size_traffic
from domainsieve.sources.frames import literal_frame, union_all
from domainsieve.sources.schemas import INT, TEXT, schema
from domainsieve.sources.store import Store

log = logging.getLogger(__name__)

# The first job whose result depends on each table or group of settings.
FIRST_JOB_BY_SOURCE = {
    "segment_rules": 1,
    "label_visits": 1,
    "domain_catalog": 1,
    "domain_visits": 1,
    "host_visits": 1,
    "campaign_facts": 2,
    "domain_hits": 3,
}
FIRST_JOB_BY_SETTING = {"campaigns": 2, "traffic": 3, "grading": 4}

Fingerprints = dict[str, dict[str, str]]


def compute_input_fingerprints(job: JobContext) -> Fingerprints:
    """Fingerprint each month's input tables and settings. For the large tables, only ``loaded_at`` is hashed."""
    hit_months = job.months and [
        shift_month(month, -job.hits_lag) for month in job.months
    ]

    def compute_checksums(name: str) -> DataFrame:
        df = job.inputs.for_months(hit_months if name == "domain_hits" else job.months)[
            name
        ]
        row_hash = xxhash64(
            "loaded_at" if "loaded_at" in df.columns else to_json(struct(*df.columns))
        )
        monthly = df.groupBy("month").agg(
            count("*").alias("n"), F.sum(shiftright(row_hash, 40)).alias("checksum")
        )
        return monthly.select(lit(name).alias("source"), "*")

    fingerprints: Fingerprints = {}
    checksums = union_all(map(compute_checksums, FIRST_JOB_BY_SOURCE))
    settings = {
        name: repr(getattr(job.settings, name)) for name in FIRST_JOB_BY_SETTING
    }
    for source, month, row_count, checksum in checksums.collect():
        processing_month = (
            shift_month(month, job.hits_lag) if source == "domain_hits" else month
        )
        fingerprints.setdefault(processing_month, dict(settings))[
            source
        ] = f"{row_count} rows, checksum {checksum}"
    return {
        month: fingerprint
        for month, fingerprint in fingerprints.items()
        if "segment_rules" in fingerprint
    }


def _first_stale_job(
    previous: Mapping[str, str], current: Mapping[str, str]
) -> int | None:
    jobs = FIRST_JOB_BY_SOURCE | FIRST_JOB_BY_SETTING
    return min(
        (job for name, job in jobs.items() if previous.get(name) != current.get(name)),
        default=None,
    )


@dataclass(frozen=True)
class RefreshPlan:
    """The first job to rerun for each month that has or had rules, or ``None`` if the month is up to date."""

    job: JobContext
    first_jobs: dict[str, int | None]
    stamps: Fingerprints
    record: Store

    @classmethod
    def plan(cls, job: JobContext) -> RefreshPlan:
        """Build a plan by comparing the current input fingerprints with the stored ones."""
        store = Store(job.inputs.spark, f"{job.outputs.folder}/handled_inputs")
        previous = store.notes
        current = compute_input_fingerprints(job)
        months = sorted(
            month for month in {*previous, *current} if job.month in (None, month)
        )
        first_jobs = {
            month: _first_stale_job(previous.get(month, {}), current.get(month, {}))
            for month in months
        }
        return cls(job, first_jobs, current, store)

    def months_for(self, job_number: int) -> list[str]:
        return [
            month
            for month, first_job in self.first_jobs.items()
            if first_job and first_job <= job_number
        ]

    def run(self) -> None:
        """Run each job once for all of its stale months. Months that produce no rows are cleared.

        Fingerprints are committed last, so an interrupted refresh is retried on the next run.
        """
        inputs = self.job.inputs
        outputs = self.job.outputs
        settings = self.job.settings
        if months := self.months_for(1):
            outputs.method_matches.rewrite(
                method_matches(RuleMatcher(inputs.for_months(months))), months
            )
            outputs.visits.rewrite(
                outputs.method_matches.read(months).select(*VISIT_COLUMNS).distinct(),
                months,
            )
        if months := self.months_for(2):
            facts = inputs.for_months(months)["campaign_facts"]
            outputs.backtest.rewrite(
                backtest(outputs.visits.read(months), facts, settings.campaigns), months
            )
        if months := self.months_for(3):
            lag = self.job.hits_lag
            hits = inputs.for_months([shift_month(month, -lag) for month in months])[
                "domain_hits"
            ]
            outputs.sized.rewrite(
                size_traffic(
                    outputs.backtest.read(months), hits, settings.traffic, lag
                ),
                months,
            )
        if months := self.months_for(4):
            outputs.graded.rewrite(
                grade(outputs.sized.read(months), settings.grading), months
            )
            outputs.export.replace(outputs.graded.read(months), months)
            outputs.report.rewrite(
                ValidationReport.of(outputs.graded.read(months)).combined(), months
            )
            with self.record.commit():
                self.record.notes.update(
                    {month: self.stamps.get(month, {}) for month in months}
                )
        log.info("refreshed from job: %s", self.first_jobs)

    def summary(self) -> DataFrame:
        """Return each month's ``first_job`` with totals for the currently stored visits and exported domains."""
        months = list(self.first_jobs)
        outputs = self.job.outputs
        planned = literal_frame(
            self.job.inputs.spark,
            self.first_jobs.items(),
            schema(month=TEXT, first_job=INT),
        )
        visits = outputs.visits.read(months).selectExpr("month", "true AS is_visit")
        return (
            union_all([planned, visits, outputs.export.read(months)])
            .groupBy("month")
            .agg(
                F.max("first_job").alias("first_job"),
                count("is_visit").alias("discovered"),
                count("risk_group").alias("graded"),
                count_if(col("risk_group") == HIGH).alias("high"),
                zeroifnull(F.sum("filledform_all_prod")).alias("leads"),
            )
        )


def refresh(job: JobContext) -> DataFrame:
    """Update all output tables and the export to reflect new rows, changed rules and changed settings."""
    plan = RefreshPlan.plan(job)
    plan.run()
    return plan.summary()
