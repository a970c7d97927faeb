"""Job 3: join traffic to the backtested domains and keep those within the configured bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from domainsieve.config import DEFAULTS, TrafficBounds
from domainsieve.functions.months import shift_month, shifted_month
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.context import (
    JobContext,
    JobResult,
    QuerySource,
    compute_domain_totals,
    report_totals,
)
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.frames import union_all
from domainsieve.sources.schemas import SIZED_SCHEMA

_DOMAIN_KEYS = ("month", "domainname")


def compute_lagged_traffic(
    hits: DataFrame, bounds: TrafficBounds = DEFAULTS.traffic, lag: int = 1
) -> DataFrame:
    """Add hits per second (``tps``) to the hit counts and shift ``month`` forward. Duplicates are retained.

    Counts arrive after month end, so they are used for sizing ``lag`` months later.
    """
    counts = hits.filter(all_not_null("domainname", "session_hit_cnt")).selectExpr(
        *_DOMAIN_KEYS, "session_hit_cnt"
    )
    return counts.withColumns(
        {
            "month": shifted_month(lag),
            "tps": col("session_hit_cnt") / bounds.seconds_per_month,
        }
    )


def _build_bound_predicates(bounds: TrafficBounds) -> dict[str, str]:
    """Map each rejection reason to the SQL predicate a domain must satisfy. A null result counts as a failure."""
    return {
        "no_hits": "session_hit_cnt > 0",
        "too_small": f"tps >= double('{float(bounds.min_tps)}')",
        "too_large": f"tps <= double('{float(bounds.max_tps)}')",
        "lead_rate": f"lead10k_all_prod <= double('{float(bounds.max_lead10k)}')",
        "conversion_rate": f"cvr_all_prod <= double('{float(bounds.max_cvr)}')",
    }


def is_within_bounds(bounds: TrafficBounds) -> Column:
    """Check that a domain meets all bounds. Each predicate references one table, so Spark pushes it below the join."""
    return expr(" AND ".join(_build_bound_predicates(bounds).values()))


def reject_reason(bounds: TrafficBounds) -> Column:
    """Return the rejection reason for the first bound a domain violates, or null if it meets them all."""
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{reason}'"
        for reason, predicate in _build_bound_predicates(bounds).items()
    )
    return expr(f"CASE {cases} END")


def with_traffic(
    backtest: DataFrame,
    hits: DataFrame,
    bounds: TrafficBounds = DEFAULTS.traffic,
    lag: int = 1,
) -> DataFrame:
    """Join each backtest row to every distinct hit count for its domain. Restated counts are not summed.

    The join filters the network-wide hits to the backtested domains before deduplication.
    """
    return lookup_join(
        compute_lagged_traffic(hits, bounds, lag), snapshot(backtest), _DOMAIN_KEYS
    ).distinct()


def size_traffic(
    backtest: DataFrame,
    hits: DataFrame,
    bounds: TrafficBounds = DEFAULTS.traffic,
    lag: int = 1,
) -> DataFrame:
    """Join traffic to the backtested domains and keep the rows within ``bounds``."""
    projected = backtest.select(
        *(name for name in backtest.columns if name in SIZED_SCHEMA.names)
    )
    return (
        with_traffic(projected, hits, bounds, lag)
        .filter(is_within_bounds(bounds))
        .selectExpr(*SIZED_SCHEMA.names)
    )


def find_rejected_domains(
    backtest: DataFrame,
    hits: DataFrame,
    bounds: TrafficBounds = DEFAULTS.traffic,
    lag: int = 1,
) -> DataFrame:
    """Return the rows that ``size_traffic`` drops, each with its rejection ``reason``."""
    # An outer join cannot split a skewed domain key, so matched and unmatched rows are computed in separate joins.
    backtest = materialize(
        backtest.selectExpr(
            *_DOMAIN_KEYS, "segment", "lead10k_all_prod", "cvr_all_prod"
        )
    )
    matched = materialize(with_traffic(backtest, hits, bounds, lag))
    combined = union_all(
        [
            matched,
            backtest.join(
                matched.selectExpr(*_DOMAIN_KEYS).distinct(),
                list(_DOMAIN_KEYS),
                "left_anti",
            ),
        ]
    )
    reasons = combined.select(
        *_DOMAIN_KEYS,
        "session_hit_cnt",
        "segment",
        reject_reason(bounds).alias("reason"),
    )
    return reasons.filter(all_not_null("reason"))


def load_or_compute_sized_domains(
    source: QuerySource, backtest: DataFrame | None = None
) -> DataFrame:
    """Load or compute the output of job 3. Pass ``backtest`` to reuse existing backtest results."""
    if source.saved:
        return source.saved.sized.read(source.months)
    backtest = load_or_compute_backtest(source) if backtest is None else backtest
    return size_traffic(backtest, source.earlier_hits(), source.settings.traffic)


def _read_job_inputs(job: JobContext) -> tuple[DataFrame, DataFrame]:
    hit_months = None if job.month is None else [shift_month(job.month, -job.hits_lag)]
    return (
        job.outputs.backtest.read(job.months),
        job.inputs.for_months(hit_months)["domain_hits"],
    )


def sizing_rows(job: JobContext) -> DataFrame:
    """Compute the sized domains from the saved backtest."""
    return size_traffic(*_read_job_inputs(job), job.settings.traffic, job.hits_lag)


def run_sizing(job: JobContext) -> JobResult:
    """Save the sized domains and report row and domain counts for the inputs and output."""
    backtest, hits = _read_job_inputs(job)
    saved = job.outputs.sized.replace(
        size_traffic(backtest, hits, job.settings.traffic, job.hits_lag)
    )
    control_totals = report_totals(
        compute_domain_totals("back-test", backtest),
        compute_domain_totals("hit counts", hits),
        compute_domain_totals("sized domains", saved),
    )
    return JobResult(saved, control_totals)


def traffic_sizing(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Save the backtest for all months, run traffic sizing and return its output table."""
    job = JobContext.trial(spark, data_dir)
    job.outputs.backtest.write(
        load_or_compute_backtest(QuerySource.of(spark, data_dir))
    )
    return run_sizing(job).rows


def traffic_reject_reasons(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Return the backtested domains dropped by traffic sizing, with their rejection reasons."""
    source = QuerySource.of(spark, data_dir)
    return find_rejected_domains(
        load_or_compute_backtest(source), source.earlier_hits(), source.settings.traffic
    )
