"""Month-over-month drift in the grading metrics, which deciles hide because they are relative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from domainsieve.functions.months import shifted_month
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.grading import METRICS, ROW_KEY
from domainsieve.jobs.sizing import load_or_compute_sized_domains
from domainsieve.operators.ranking import Ranking
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.operators.statistics import melt

_COMPARISON_KEYS = ("month", "metric")


def _compute_cumulative_counts(
    sized_domains: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Count the previous-month (old) and current-month (new) values at or below each distinct value, per comparison.

    Both counts derive from a value's rank within its own month and across both months, so no task sorts a whole month.
    """
    metric_values = melt(
        sized_domains.withColumn("next_month", shifted_month(1)),
        ["month", "next_month", *ROW_KEY],
        metrics,
    )
    stacked = snapshot(
        metric_values.filter(all_not_null("value")).selectExpr(
            "stack(2, month, false, next_month, true) AS (month, is_old)",
            "metric",
            "value",
            *ROW_KEY,
        )
    )
    ranked = Ranking(
        stacked.rows, [*_COMPARISON_KEYS, "is_old"], ["value", *ROW_KEY], stacked.count
    ).all_rows()
    ranked = materialize(
        ranked.withColumnsRenamed({"rank": "own_rank", "group_rows": "own_rows"})
    )
    return (
        Ranking(
            ranked, _COMPARISON_KEYS, ["value", "is_old", "own_rank"], stacked.count
        )
        .all_rows()
        .filter("own_rows < group_rows")
        .selectExpr(
            "*",
            "if(is_old, own_rows, group_rows - own_rows) AS old_n",
            "group_rows - old_n AS new_n",
            "if(is_old, own_rank, rank - own_rank) AS old",
        )
        .groupBy(*_COMPARISON_KEYS, "old_n", "new_n", "value")
        .agg(
            expr("max(old) AS old"),
            expr("max(rank - old) AS new"),
            expr("count_if(is_old) AS old_here"),
        )
    )


def compute_metric_drift(
    sized_domains: DataFrame, metrics: Sequence[str] = METRICS, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) and Kolmogorov-Smirnov distance between consecutive months.

    PSI uses the previous month's quantiles as bin edges and adds 0.5 to every bin count for smoothing.
    """
    is_bin_edge = f"""exists(sequence(1, {bins - 1}),
        k -> (k * old_n + {bins - 1}) div {bins} > old - old_here AND (k * old_n + {bins - 1}) div {bins} <= old)"""
    bin_share = (
        "((upper.{0} - lower.{0} + 0.5D) / ({0}_n + 0.5D * (size(cuts) + 1)))".format
    )
    psi_terms = f"""zip_with(
        array_prepend(cuts, struct(0L AS old, 0L AS new)),
        array_append(cuts, struct(old_n AS old, new_n AS new)),
        (lower, upper) -> ({bin_share("new")} - {bin_share("old")}) * ln({bin_share("new")} / {bin_share("old")}))"""
    return (
        _compute_cumulative_counts(sized_domains, metrics)
        .groupBy(*_COMPARISON_KEYS, "old_n", "new_n")
        .agg(
            expr(
                f"sort_array(collect_list(if({is_bin_edge}, struct(old, new), NULL))) AS cuts"
            ),
            expr("max(abs(old / old_n - new / new_n)) AS ks"),
        )
        .selectExpr(
            *_COMPARISON_KEYS,
            "old_n",
            "new_n",
            f"aggregate({psi_terms}, 0D, (psi, term) -> psi + term) AS psi",
            "ks",
        )
    )


def grading_metric_drift(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Measure month-over-month distribution drift for each grading metric."""
    return compute_metric_drift(
        load_or_compute_sized_domains(QuerySource.of(spark, data_dir))
    )
