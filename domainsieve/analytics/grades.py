"""Grade diagnostics: domain attrition by pipeline stage, near misses and bootstrap stability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from domainsieve.config import DEFAULTS, HIGH, LOW, MID, GradingPolicy, Settings
from domainsieve.functions.funnel import MEASURES, funnel_rates
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.backtest import (
    DOMAIN_SEGMENT_KEYS,
    load_or_compute_backtest,
    select_first_segment_with_leads,
    join_visits_to_funnels,
)
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.discovery import load_or_compute_visits
from domainsieve.jobs.grading import (
    METRICS,
    ROW_KEY,
    best_grades,
    load_or_compute_grades,
    risk_group,
)
from domainsieve.jobs.report import profile_tiles
from domainsieve.jobs.sizing import with_traffic, is_within_bounds
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.ranking import with_ntiles
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.operators.statistics import melt
from domainsieve.sources.frames import union_all


def compute_attrition(
    visits: DataFrame, backtest: DataFrame, graded: DataFrame
) -> DataFrame:
    """Count the domains remaining after each job, and those in each final grade, per month and segment."""
    stages = [
        visits.filter(all_not_null("domainname", "segment"))
        .selectExpr(*DOMAIN_SEGMENT_KEYS, "true AS is_discovered")
        .distinct(),
        backtest.selectExpr(*DOMAIN_SEGMENT_KEYS, "true AS is_backtested"),
        best_grades(graded),
    ]
    grade_labels = {"high": HIGH, "mid": MID, "low": LOW}
    return (
        union_all(stages)
        .groupBy("month", "segment")
        .agg(
            count("is_discovered").alias("discovered"),
            count("is_backtested").alias("backtested"),
            count("risk_group").alias("sized"),
            *(
                count_if(col("risk_group") == label).alias(name)
                for name, label in grade_labels.items()
            ),
        )
    )


def find_near_misses(
    graded: DataFrame, policy: GradingPolicy = DEFAULTS.grading
) -> DataFrame:
    """Find each row and metric of the materialized ``graded`` table where moving up one ntile would improve the grade.

    ``needed`` is the next ntile's minimum value. ``is_tied`` flags rows that equal it and only lost the name tiebreak.
    """
    id_cols = ["month", *ROW_KEY, "segment", "risk_group"]
    tile_cols = {metric: f"{metric}_ntile" for metric in METRICS}
    metric_col = col("metric")
    upgraded = (
        melt(graded, [*id_cols, *tile_cols.values()], METRICS)
        .withColumns(
            {
                tile: col(tile) + (metric_col == metric).cast("int")
                for metric, tile in tile_cols.items()
            }
        )
        .withColumn(
            "next_tile",
            coalesce(
                *(
                    when(metric_col == metric, col(tile))
                    for metric, tile in tile_cols.items()
                )
            ),
        )
        .withColumn("next_group", risk_group(policy))
        .filter("next_group < risk_group")
    )
    tile_minimums = profile_tiles(graded).selectExpr(
        "month", "metric", "ntile_num AS next_tile", "min AS needed"
    )
    near_misses = lookup_join(
        upgraded, snapshot(tile_minimums), ["month", "metric", "next_tile"]
    )
    is_tied = expr("value <=> needed AS is_tied")
    return near_misses.select(
        *id_cols, "next_group", "metric", "next_tile", "value", "needed", is_tied
    )


def bootstrap_weight(sample: int, seed: int = 0) -> Column:
    """Return the bootstrap weight for the subscriber ``id``: 1 in sample 0, and either 0 or 2 in all other samples."""
    return (
        expr(f"2 * getbit(xxhash64({seed:d}, {sample // 64:d}, id), {sample % 64:d})")
        if sample
        else lit(1)
    )


def compute_bootstrap_grades(
    visits: DataFrame,
    facts: DataFrame,
    hits: DataFrame,
    resamples: int,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run jobs 2 to 4 on the original data (``sample`` 0) and on ``resamples`` bootstrap samples of subscribers.

    Uses the double-or-nothing bootstrap (Owen and Eckles, Annals of Applied Statistics 2012). Weights are derived
    from the id alone, so all samples are aggregated in one pass after a single join of visits and campaigns.
    """
    if resamples < 1:
        raise ValueError(f"resamples must be positive, not {resamples}")

    def build_weighted_funnel(sample: int) -> Column:
        weight = bootstrap_weight(sample, seed)
        totals = (
            F.sum(weight * col(measure)).alias(f"{measure}_all_prod")
            for measure in MEASURES
        )
        return struct(lit(sample).alias("sample"), *totals)

    funnels = (
        join_visits_to_funnels(
            visits, compute_subscriber_funnels(facts, settings.campaigns)
        )
        .groupBy(*DOMAIN_SEGMENT_KEYS)
        .agg(array(*map(build_weighted_funnel, range(resamples + 1))).alias("samples"))
        .select(*DOMAIN_SEGMENT_KEYS, inline("samples"))
    )
    backtested = select_first_segment_with_leads(
        funnels, ["sample", "month"]
    ).withColumns(funnel_rates("_all_prod"))
    sized_domains = with_traffic(backtested, hits, settings.traffic).filter(
        is_within_bounds(settings.traffic)
    )
    domain_metrics = sized_domains.select(
        "sample", "month", "segment", *ROW_KEY, *METRICS
    )
    ranked = with_ntiles(
        domain_metrics, METRICS, ROW_KEY, ["sample", "month"], settings.grading.tiles
    )
    return ranked.select(
        "sample",
        *DOMAIN_SEGMENT_KEYS,
        "session_hit_cnt",
        risk_group(settings.grading).alias("risk_group"),
    )


def compute_grade_stability(bootstrap_grades: DataFrame, resamples: int) -> DataFrame:
    """Compute the share of resamples in which each graded domain's grade is better, the same, worse or missing."""
    domain_keys = ["domainname", "month"]
    best_per_sample = bootstrap_grades.groupBy(*domain_keys, "sample").agg(
        F.min(struct("risk_group", "segment")).alias("sampled")
    )
    actual = F.min(when(col("sample") == 0, col("sampled"))).over(
        Window.partitionBy(*domain_keys)
    )
    sampled_grade = when(col("sample") > 0, col("sampled.risk_group"))
    actual_grade = col("actual.risk_group")
    return (
        best_per_sample.withColumn("actual", actual)
        .filter(all_not_null("actual"))
        .groupBy("month", "domainname", "actual.segment", "actual.risk_group")
        .agg(
            (count_if(sampled_grade < actual_grade) / resamples).alias("better_share"),
            (count_if(sampled_grade == actual_grade) / resamples).alias("same_share"),
            (count_if(sampled_grade > actual_grade) / resamples).alias("worse_share"),
            (1 - count(sampled_grade) / resamples).alias("ungraded_share"),
        )
    )


def domain_attrition(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Count each segment's domains after every job to show where they are filtered out."""
    source = QuerySource.of(spark, data_dir)
    visits = load_or_compute_visits(source, reused=True)
    backtested = materialize(load_or_compute_backtest(source, visits))
    return compute_attrition(
        visits, backtested, load_or_compute_grades(source, backtested)
    )


def grade_near_misses(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """List the domains whose grade would improve if a single metric moved up one decile."""
    source = QuerySource.of(spark, data_dir)
    return find_near_misses(
        materialize(load_or_compute_grades(source)), source.settings.grading
    )


def grade_stability(
    spark: SparkSession, data_dir: str | QuerySource, resamples: int = 10
) -> DataFrame:
    """Regrade on bootstrap samples of subscribers to separate stable grades from those sensitive to a few leads."""
    source = QuerySource.of(spark, data_dir)
    tables = (
        load_or_compute_visits(source),
        source.inputs["campaign_facts"],
        source.earlier_hits(),
    )
    bootstrap_grades = compute_bootstrap_grades(
        *tables, resamples, settings=source.settings
    )
    return compute_grade_stability(bootstrap_grades, resamples)
