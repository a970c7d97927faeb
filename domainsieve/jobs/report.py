"""Job 5: build the validation report, which shows whether ntiles and grades separate domains by performance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from domainsieve.functions.funnel import MEASURES, RATES
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.campaigns import SCOPES
from domainsieve.jobs.context import (
    JobContext,
    JobResult,
    QuerySource,
    report_totals,
    totals,
)
from domainsieve.jobs.grading import METRICS, ROW_KEY, load_or_compute_grades
from domainsieve.jobs.sizing import load_or_compute_sized_domains
from domainsieve.operators.ranking import with_ntiles
from domainsieve.operators.statistics import summarize
from domainsieve.sources.frames import union_all

SHORT_NAMES = dict(zip(METRICS, ("ff", "ctr", "cvr", "lead10k", "tps"), strict=True))
DESCRIBE_COLUMNS = (
    "sent_all_prod",
    "clicked_all_prod",
    *METRICS,
    *(f"{metric}_ntile" for metric in METRICS),
)

_AGGREGATES = {
    "count": "count",
    "avg": "avg",
    "min": "min",
    "max": "max",
    "var": "var_samp",
}


def _build_agg_specs(
    metrics: Sequence[str], statistics: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Map report column names such as ``avg_ctr`` to ``(metric, statistic)`` pairs."""
    return {
        f"{statistic}_{SHORT_NAMES[m]}": (m, statistic)
        for m in metrics
        for statistic in statistics
    }


_SPREAD_AGG_SPECS = _build_agg_specs(
    [metric for metric in METRICS if metric != "tps"], ["avg", "var"]
)
_PROFILE_AGG_SPECS = {
    "count": ("domainname", "count"),
    **_build_agg_specs(METRICS, ["avg", "min", "max"]),
}


def _aggregate(
    df: DataFrame, group_cols: Sequence[str], agg_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    agg_exprs = (
        f"{_AGGREGATES[statistic]}({metric}) AS {name}"
        for name, (metric, statistic) in agg_specs.items()
    )
    return df.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def describe(graded: DataFrame) -> DataFrame:
    """Compute monthly summary statistics for the measure, rate and ntile columns."""
    return summarize(graded, DESCRIBE_COLUMNS, ROW_KEY, ["month"])


def profile_tiles(ranked: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute each metric's row count, min, max, mean and variance, grouped by month and that metric's ntile."""
    stack_args = ", ".join(
        f"'{metric}', {metric}_ntile, double({metric})" for metric in metrics
    )
    unpivoted = ranked.selectExpr(
        "month", f"stack({len(metrics)}, {stack_args}) AS (metric, ntile_num, value)"
    )
    agg_specs = {
        "row_count": ("*", "count"),
        **{name: ("value", name) for name in ("min", "max", "avg", "var")},
    }
    return _aggregate(unpivoted, ["month", "metric", "ntile_num"], agg_specs)


def profile_metric(sized: DataFrame, metric: str, tiles: int = 10) -> DataFrame:
    """Compute and profile ntiles for any numeric column of the sized domains, even one not used for grading."""
    return profile_tiles(
        with_ntiles(sized, [metric], ROW_KEY, ["month"], tiles), [metric]
    ).drop("metric")


def compute_overall_spread(graded: DataFrame) -> DataFrame:
    """Compute the monthly mean and variance of the lead count and the three rates."""
    return _aggregate(graded, ["month"], _SPREAD_AGG_SPECS)


def profile_by_group(graded: DataFrame, group_col: str = "risk_group") -> DataFrame:
    """Compute the row count and each grading metric's mean, min and max per month and ``group_col``."""
    return _aggregate(graded, ["month", group_col], _PROFILE_AGG_SPECS)


def _unpivot_section(
    section: str, df: DataFrame, bucket_expr: str, specs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot a report section to long format. Each spec is ``(metric SQL, statistic name, value column)``."""
    stack_args = ", ".join(
        f"{metric}, '{statistic}', double({column})"
        for metric, statistic, column in specs
    )
    return df.selectExpr(
        "month",
        f"'{section}' AS section",
        f"string({bucket_expr}) AS bucket",
        f"stack({len(specs)}, {stack_args}) AS (metric, statistic, value)",
    )


@dataclass(frozen=True)
class ValidationReport:
    """The report's four sections, each as a separate DataFrame."""

    describe: DataFrame
    deciles: DataFrame
    overall: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, graded: DataFrame) -> ValidationReport:
        """Build the report from ``graded``, which should be a stored table because every section reads it."""
        return cls(
            describe(graded),
            profile_tiles(graded),
            compute_overall_spread(graded),
            profile_by_group(graded),
        )

    def decile_profile(self, metric: str) -> DataFrame:
        """Return the decile profile for ``metric``, sorted by month and ntile."""
        return (
            self.deciles.filter(col("metric") == metric)
            .drop("metric")
            .orderBy("month", "ntile_num")
        )

    def combined(self) -> DataFrame:
        """Union all sections into one DataFrame with a row per month, section, bucket, metric and statistic."""

        def build_long_specs(*statistics):
            return [("metric", statistic, statistic) for statistic in statistics]

        def build_wide_specs(agg_specs):
            return [
                (f"'{metric}'", statistic, column)
                for column, (metric, statistic) in agg_specs.items()
            ]

        describe_specs = [
            ("metric", "count", "n"),
            *build_long_specs("mean", "std", "min", "p25", "p50", "p75", "max"),
        ]
        return union_all(
            [
                _unpivot_section("describe", self.describe, "'all'", describe_specs),
                _unpivot_section(
                    "decile",
                    self.deciles,
                    "ntile_num",
                    build_long_specs("min", "max", "avg", "var"),
                ),
                _unpivot_section(
                    "overall",
                    self.overall,
                    "'all'",
                    build_wide_specs(_SPREAD_AGG_SPECS),
                ),
                _unpivot_section(
                    "group",
                    self.groups,
                    "risk_group",
                    build_wide_specs(_PROFILE_AGG_SPECS),
                ),
            ]
        )


def run_report(job: JobContext) -> JobResult:
    """Build the report from the saved graded domains and write it partitioned by section."""
    saved = job.outputs.report.replace(
        ValidationReport.of(job.outputs.graded.read(job.months)).combined()
    )
    return JobResult(
        saved, report_totals(totals("validation report", saved, row_count="count(*)"))
    )


def validation_report(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Save the graded domains for all months and return the full validation report."""
    job = JobContext.trial(spark, data_dir)
    return ValidationReport.of(
        job.outputs.graded.replace(
            load_or_compute_grades(QuerySource.of(spark, data_dir))
        )
    ).combined()


def report_describe(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return the report's summary statistics for the graded domains."""
    return describe(load_or_compute_grades(QuerySource.of(spark, data_dir)))


def report_decile_profiles(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Return the report's decile profiles for the five grading metrics, sorted by month, metric and ntile."""
    return profile_tiles(
        load_or_compute_grades(QuerySource.of(spark, data_dir))
    ).orderBy("month", "metric", "ntile_num")


def report_overall_spread(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Return the report's overall means and variances."""
    return compute_overall_spread(
        load_or_compute_grades(QuerySource.of(spark, data_dir))
    )


def report_group_profile(
    spark: SparkSession, data_dir: str | QuerySource, group_col: str = "segment"
) -> DataFrame:
    """Profile the graded domains by ``group_col``."""
    return profile_by_group(
        load_or_compute_grades(QuerySource.of(spark, data_dir)), group_col
    )


def paid_lead_decile_profile(
    spark: SparkSession, data_dir: str | QuerySource, metric: str = "lead10k_paid_prod"
) -> DataFrame:
    """Profile the paid-product lead rate by decile to show whether domains convert beyond the free offers."""
    return profile_metric(
        load_or_compute_sized_domains(QuerySource.of(spark, data_dir)), metric
    )


def backtest_describe(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Compute summary statistics for every numeric backtest column, before traffic sizing drops any domains."""
    columns = [name + scope for scope in SCOPES for name in (*MEASURES, *RATES)]
    return summarize(
        load_or_compute_backtest(QuerySource.of(spark, data_dir)),
        columns,
        ["domainname"],
        ["month"],
    )
