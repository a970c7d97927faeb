"""Summary statistics with exact quartiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from domainsieve.functions.nulls import all_not_null
from domainsieve.operators.ranking import Ranking, fits_single_task
from domainsieve.operators.snapshots import snapshot
from domainsieve.sources.frames import union_all

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def melt(df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` into ``metric`` and ``value`` (double) columns, keeping ``id_columns`` and null values."""
    pairs = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    return df.selectExpr(
        *id_columns, f"stack({len(metrics)}, {pairs}) AS (metric, value)"
    )


def _quantile_rank_bounds(p: float) -> list[str]:
    """Return SQL for the lower and upper ranks that bound quantile ``p``."""
    return [
        f"1 + {rounding}({p}D * (group_rows - 1))" for rounding in ("floor", "ceil")
    ]


def _interpolate_quantile(p: float) -> str:
    """Return a SQL aggregate that interpolates quantile ``p`` from the ``picked`` values at its bounding ranks."""
    lower, upper = (
        f"max(picked) FILTER (WHERE rank = {rank})" for rank in _quantile_rank_bounds(p)
    )
    return f"{lower} + ({upper} - {lower}) * ({p}D * (max(group_rows) - 1) % 1)"


def summarize(
    df: DataFrame, metrics: Sequence[str], key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean``, ``std``, ``min``, ``p25``, ``p50``, ``p75`` and ``max`` per ``by`` group and ``metric``.

    Nulls are ignored and quartiles use linear interpolation. Spark's ``percentile`` holds all of a group's values in
    memory, so it is used only for small tables. Larger tables use distributed ranking, where ``key``, which must be
    unique within a group, spreads tied values across buckets.
    """
    table = snapshot(df.selectExpr(*dict.fromkeys([*by, *key, *metrics])))
    values = melt(table.rows, [*by, *key], metrics)
    if fits_single_task(table):
        percentile_sql = f"percentile(value, array{tuple(QUARTILES.values())})"
        quartiles = [
            f"{percentile_sql}[{index}] AS {name}"
            for index, name in enumerate(QUARTILES)
        ]
    else:
        ranking = Ranking(
            values.filter(all_not_null("value")),
            [*by, "metric"],
            ["value", *key],
            table.count,
        )
        ranks = array(
            *(
                expr(rank)
                for p in QUARTILES.values()
                for rank in _quantile_rank_bounds(p)
            )
        )
        values = union_all(
            [values, ranking.rows_at(ranks).withColumnRenamed("value", "picked")]
        )
        quartiles = [
            f"{_interpolate_quantile(p)} AS {name}" for name, p in QUARTILES.items()
        ]
    moments = ["count(value) AS n", "avg(value) AS mean", "stddev_samp(value) AS std"]
    statistics = [*moments, "min(value) AS min", *quartiles, "max(value) AS max"]
    return values.groupBy(*by, "metric").agg(*map(expr, statistics))
