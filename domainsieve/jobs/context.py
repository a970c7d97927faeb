"""Shared job context and control total reporting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from domainsieve.config import DEFAULTS, Settings
from domainsieve.functions.months import shift_month
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuerySource:
    """The raw tables, target months and settings for a query.

    If ``saved`` is set, the outputs of jobs 1 to 4 are read from that run instead of computed from the raw tables.
    """

    raw: Inputs
    saved: Outputs | None = None
    months: Sequence[str] | None = None
    settings: Settings = DEFAULTS

    @classmethod
    def of(cls, spark: SparkSession, data: str | QuerySource) -> QuerySource:
        """Return a ``QuerySource`` unchanged, or build one from a folder path with all months and default settings."""
        return (
            data
            if isinstance(data, QuerySource)
            else cls(Inputs.from_folder(spark, data))
        )

    @cached_property
    def inputs(self) -> Inputs:
        """The raw tables filtered to the target months."""
        return self.raw.for_months(self.months)

    def earlier_hits(self) -> DataFrame:
        """Return the hit counts for the month before each target month, used for traffic sizing."""
        return self._shifted(-1)["domain_hits"]

    def later_facts(self) -> DataFrame:
        """Return the campaign results for the month after each target month."""
        return self._shifted(1)["campaign_facts"]

    def _shifted(self, offset: int) -> Inputs:
        return self.raw.for_months(
            self.months and [shift_month(month, offset) for month in self.months]
        )


@dataclass(frozen=True)
class JobContext:
    """A job's inputs, outputs and target month. If ``month`` is None, all months are processed in one run.

    Traffic sizing uses the hit counts from ``hits_lag`` months before the target month.
    """

    inputs: Inputs
    outputs: Outputs
    month: str | None = None
    settings: Settings = DEFAULTS
    hits_lag: int = 1

    @classmethod
    def trial(cls, spark: SparkSession, data: str | QuerySource) -> JobContext:
        """Create a context that processes the months in ``data`` and writes to a new scratch folder."""
        source = QuerySource.of(spark, data)
        inputs = Inputs(
            spark,
            lambda name: (
                source.earlier_hits() if name == "domain_hits" else source.inputs[name]
            ),
        )
        return cls(
            inputs,
            Outputs(spark, new_scratch_path(spark, "trial")),
            settings=source.settings,
        )

    @property
    def months(self) -> list[str] | None:
        return None if self.month is None else [self.month]


class ControlTotal(NamedTuple):
    subject: str
    month: str
    figures: dict[str, int | None]


@dataclass(frozen=True)
class JobResult:
    """A job's saved and exported rows, both read back from storage, and its control totals."""

    rows: DataFrame
    totals: list[ControlTotal]
    export: DataFrame | None = None


def to_control_totals(subject: Column, df: DataFrame, *metric_cols: str) -> DataFrame:
    """Reshape rows with ``month`` and ``metric_cols`` into the schema that ``report_totals`` expects."""
    entries = ", ".join(
        f"struct('{name}' AS name, {name} AS value)" for name in metric_cols
    )
    return df.select(
        subject.alias("subject"), "month", expr(f"array({entries}) AS figures")
    )


def totals(subject: str, df: DataFrame, **aggregates: str) -> DataFrame:
    """Compute monthly control totals for ``df`` from named SQL aggregate expressions."""
    aggregated = df.groupBy("month").agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return to_control_totals(lit(subject), aggregated, *aggregates)


def compute_domain_totals(subject: str, df: DataFrame) -> DataFrame:
    return totals(
        subject, df, row_count="count(*)", domains="count(DISTINCT domainname)"
    )


def report_totals(*dfs: DataFrame) -> list[ControlTotal]:
    """Collect all control totals in one action, then log and return one entry per subject and month."""
    rows = union_all(dfs).collect()
    control_totals = [
        ControlTotal(subject, month, dict(metrics))
        for subject, month, metrics in sorted(rows)
    ]
    for subject, month, metrics in control_totals:
        log.info(
            "%s, %s: %s",
            subject,
            month,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
    return control_totals
