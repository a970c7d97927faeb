"""Chart data for the validation report's box, swarm and count plots, usable with any plotting tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64

from domainsieve.jobs.context import JobContext, QuerySource
from domainsieve.jobs.grading import ROW_KEY, load_or_compute_grades
from domainsieve.operators.snapshots import materialize
from domainsieve.operators.statistics import melt, summarize

PLOTTED_RATES = ("ctr_all_prod", "cvr_all_prod", "lead10k_all_prod")
_POINT_COLUMNS = ("month", *ROW_KEY, "segment", "risk_group")


def box_stats(
    graded: DataFrame,
    group_col: str = "risk_group",
    metrics: Sequence[str] = (*PLOTTED_RATES, "tps"),
) -> DataFrame:
    """Compute exact quartiles per month, group and metric, with min and max as the whiskers."""
    summary = summarize(graded, metrics, ROW_KEY, ["month", group_col])
    return summary.selectExpr(
        "month",
        group_col,
        "metric",
        "n",
        "min",
        "p25 AS q1",
        "p50 AS median",
        "p75 AS q3",
        "max",
    )


def swarm_points(
    graded: DataFrame, metrics: Sequence[str] = PLOTTED_RATES
) -> DataFrame:
    """Unpivot the metrics into one point per graded row and metric."""
    return melt(graded, _POINT_COLUMNS, metrics)


def sample_swarm_points(
    graded: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` rows per month, segment and grade, and add each stratum's row count.

    Rows are ranked by a seeded hash of their key, so the sample does not depend on row order or task retries.
    Spark applies the limit in each task before the shuffle, which avoids sending a full stratum to one partition.
    """
    stratum_cols = ["month", "segment", "risk_group"]
    points = materialize(graded.selectExpr(*_POINT_COLUMNS, *PLOTTED_RATES))
    window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(lit(seed), "month", *ROW_KEY), *ROW_KEY
    )
    sampled = points.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= per_stratum
    )
    stratum_sizes = points.groupBy(*stratum_cols).agg(expr("count(*) AS stratum_rows"))
    return sampled.join(stratum_sizes, stratum_cols).selectExpr(
        *points.columns, "stratum_rows"
    )


def level_counts(
    graded: DataFrame, dimensions: Sequence[str] = ("risk_group", "segment")
) -> DataFrame:
    """Count rows per month, dimension and level."""
    levels = graded.unpivot("month", list(dimensions), "dimension", "level")
    return levels.groupBy("month", "dimension", "level").agg(
        expr("count(*) AS row_count")
    )


def save_charts(job: JobContext) -> None:
    """Write the box, swarm and count plot data for the saved grades."""
    graded = job.outputs.graded.read(job.months)
    job.outputs.box_stats.write(box_stats(graded))
    job.outputs.swarm_points.write(swarm_points(graded))
    job.outputs.level_counts.write(level_counts(graded))


def report_box_stats(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return box plot statistics per grade for the three rates and traffic."""
    return box_stats(load_or_compute_grades(QuerySource.of(spark, data_dir)))


def report_swarm_points(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return the three rates for every graded domain, with its segment and grade."""
    return swarm_points(load_or_compute_grades(QuerySource.of(spark, data_dir)))


def report_swarm_sample(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return a deterministic stratified sample of the graded domains, small enough to plot."""
    return sample_swarm_points(load_or_compute_grades(QuerySource.of(spark, data_dir)))


def report_level_counts(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Count graded rows per grade and per segment."""
    return level_counts(load_or_compute_grades(QuerySource.of(spark, data_dir)))
