"""Out-of-time validation of grades, and parameter sweeps over traffic bounds and grading thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode
from pyspark.sql.types import StructType

from domainsieve.analytics.targeting import join_domain_visitors
from domainsieve.config import (
    DEFAULTS,
    HIGH_RULE,
    CampaignPolicy,
    GradeRule,
    TrafficBounds,
)
from domainsieve.functions.bits import MASK_BITS, bit_mask
from domainsieve.functions.funnel import MEASURES, funnel_rates, sum_columns
from domainsieve.functions.months import shift_month, shifted_month
from domainsieve.jobs.backtest import DOMAIN_SEGMENT_KEYS, load_or_compute_backtest
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.discovery import load_or_compute_visits
from domainsieve.jobs.grading import (
    best_grades,
    load_or_compute_grades,
    meets_grade_rule,
    load_or_compute_visits_and_grades,
)
from domainsieve.jobs.sizing import with_traffic, is_within_bounds
from domainsieve.operators.snapshots import materialize
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import collect_months
from domainsieve.sources.schemas import BIGINT, INT, schema

UNGRADED = "none"
MASK_COLUMNS = ("month", "word", "mask")


def count_grade_transitions(graded: DataFrame) -> DataFrame:
    """Count domains per grade transition for each pair of consecutive graded months."""
    stacked_grades = graded.withColumn("next_month", shifted_month(1)).selectExpr(
        "domainname",
        "stack(2, month, NULL, risk_group, next_month, risk_group, NULL) AS (month, from_group, to_group)",
    )
    both_graded = "count(from_group) OVER (PARTITION BY month) > 0 AND count(to_group) OVER (PARTITION BY month) > 0"
    return (
        stacked_grades.groupBy("domainname", "month")
        .agg(expr("min(from_group) AS from_group"), expr("min(to_group) AS to_group"))
        .groupBy("month", "from_group", "to_group")
        .agg(expr("count(*) AS domains"))
        .selectExpr("*", f"{both_graded} AS comparable")
        .filter("comparable")
        .selectExpr(
            "* EXCEPT (comparable)",
            "domains / sum(domains) OVER (PARTITION BY month, from_group) AS share",
        )
        .fillna(UNGRADED)
    )


def _compute_next_month_funnels(facts: DataFrame, policy: CampaignPolicy) -> DataFrame:
    return compute_subscriber_funnels(facts, policy).withColumn(
        "month", shifted_month(-1)
    )


def _filter_months_with_outcomes(graded: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter graded rows to months whose following month has campaign results."""
    return graded.filter(
        col("month").isin(*(shift_month(month, -1) for month in collect_months(facts)))
    )


def compute_holdout_funnels(
    visits: DataFrame,
    graded: DataFrame,
    facts: DataFrame,
    policy: CampaignPolicy = DEFAULTS.campaigns,
) -> DataFrame:
    """Compute next month's funnel for each grade's visitors. Each visitor is counted once, under their best grade."""
    return (
        join_domain_visitors(
            best_grades(_filter_months_with_outcomes(graded, facts)), visits
        )
        .groupBy("id", "month")
        .agg(expr("min(risk_group) AS risk_group"))
        .join(_compute_next_month_funnels(facts, policy), ["id", "month"], "left")
        .groupBy("month", "risk_group")
        .agg(expr("count(*) AS subscribers"), *sum_columns(*MEASURES))
        .withColumns(funnel_rates())
    )


class ParameterSweep:
    """Evaluate multiple parameter combinations in a single pass over the visits.

    ``settings`` maps each combination to its filter predicate. Each domain gets a bitmask of the predicates it
    satisfies, and each subscriber gets the bitwise OR of their domains' masks. Rows are aggregated by mask before
    being exploded to one row per combination. Each ``word`` of the mask holds up to 63 combinations.
    """

    def __init__(self, param_schema: StructType, settings: Mapping[tuple, Column]):
        self._parameters = param_schema
        self._settings = settings

    def domains(self, df: DataFrame) -> DataFrame:
        conditions = list(self._settings.values())
        masks = (
            bit_mask(conditions[start : start + MASK_BITS])
            for start in range(0, len(conditions), MASK_BITS)
        )
        with_masks = df.select(
            *DOMAIN_SEGMENT_KEYS, posexplode(array(*masks)).alias("word", "mask")
        )
        return materialize(
            with_masks.groupBy(*DOMAIN_SEGMENT_KEYS, "word").agg(
                expr("bit_or(mask) AS mask")
            )
        )

    @staticmethod
    def subscribers(domains: DataFrame, visits: DataFrame) -> DataFrame:
        visitors = join_domain_visitors(domains.filter("mask != 0"), visits)
        return visitors.groupBy("id", "month", "word").agg(expr("bit_or(mask) AS mask"))

    def totals(self, *mask_dfs: DataFrame) -> DataFrame:
        """Sum each metric per month and parameter combination, over the rows with that combination's bit set."""
        df = union_all(mask_dfs)
        metric_columns = [column for column in df.columns if column not in MASK_COLUMNS]
        is_set = f"if(word = bit div {MASK_BITS}, getbit(mask, bit % {MASK_BITS}), 0)"
        grid = ", ".join(
            f"struct({', '.join(map(str, values))})" for values in self._settings
        )
        return (
            df.groupBy(*MASK_COLUMNS)
            .agg(*sum_columns(*metric_columns))
            .selectExpr(
                "*",
                f"posexplode(CAST(array({grid}) AS array<{self._parameters.simpleString()}>)) AS (bit, s)",
            )
            .groupBy(
                "month",
                *(expr(f"s.{name} AS {name}") for name in self._parameters.names),
            )
            .agg(
                *(
                    expr(f"coalesce(sum({name} * {is_set}), 0) AS {name}")
                    for name in metric_columns
                )
            )
        )


def sweep_traffic_bounds(
    visits: DataFrame,
    backtest: DataFrame,
    hits: DataFrame,
    min_hits: Sequence[int] = (12_960, 51_840, 207_360),
    max_lead10k: Sequence[int] = (5, 10, 20),
    max_cvr_pct: Sequence[int] = (10, 20, 40),
    bounds: TrafficBounds = DEFAULTS.traffic,
) -> DataFrame:
    """Count the domains that pass traffic sizing, and their subscribers, for each combination of the three bounds."""

    def build_predicate(hit_threshold, lead10k, cvr_pct):
        min_tps = hit_threshold / bounds.seconds_per_month
        return is_within_bounds(
            replace(bounds, min_tps=min_tps, max_lead10k=lead10k, max_cvr=cvr_pct / 100)
        )

    grid = product(min_hits, max_lead10k, max_cvr_pct)
    sweep = ParameterSweep(
        schema(min_hits=BIGINT, max_lead10k=INT, max_cvr_pct=INT),
        {values: build_predicate(*values) for values in grid},
    )
    backtest = materialize(
        backtest.selectExpr(*DOMAIN_SEGMENT_KEYS, "lead10k_all_prod", "cvr_all_prod")
    )
    domains = sweep.domains(with_traffic(backtest, hits, bounds))
    return sweep.totals(
        domains.selectExpr(*MASK_COLUMNS, "1L AS domains"),
        sweep.subscribers(domains, visits).selectExpr(
            *MASK_COLUMNS, "1L AS subscribers"
        ),
        backtest.selectExpr("month", "0L AS mask"),
    )


def sweep_grade_thresholds(
    visits: DataFrame,
    graded: DataFrame,
    facts: DataFrame,
    min_ff_tiles: Sequence[int] = range(6, 11),
    min_lead_tiles: Sequence[int] = range(4, 9),
    rule: GradeRule = HIGH_RULE,
    policy: CampaignPolicy = DEFAULTS.campaigns,
) -> DataFrame:
    """Compute reach and next month's results for each combination of the two required tile thresholds of ``rule``."""
    grid = product(min_ff_tiles, min_lead_tiles)
    settings = {
        (ff, lead): meets_grade_rule(replace(rule, filledform=ff, lead10k=lead))
        for ff, lead in grid
    }
    sweep = ParameterSweep(schema(min_ff_tile=INT, min_lead_tile=INT), settings)
    domains = sweep.domains(_filter_months_with_outcomes(graded, facts))
    subscriber_funnels = sweep.subscribers(domains, visits).join(
        _compute_next_month_funnels(facts, policy), ["id", "month"], "left"
    )
    return sweep.totals(
        domains.selectExpr(*MASK_COLUMNS, "1L AS domains"),
        subscriber_funnels.selectExpr(
            *MASK_COLUMNS,
            "1L AS subscribers",
            "sent AS next_sent",
            "filledform AS next_filledform",
        ),
    )


def grade_migration(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Count month-over-month domain grade transitions."""
    return count_grade_transitions(
        load_or_compute_grades(QuerySource.of(spark, data_dir))
    )


def grade_holdout_validation(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Run out-of-time validation of the grades against the following month's campaigns."""
    source = QuerySource.of(spark, data_dir)
    return compute_holdout_funnels(
        *load_or_compute_visits_and_grades(source),
        source.later_facts(),
        source.settings.campaigns,
    )


def traffic_bounds_sweep(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Count the domains and subscribers retained by traffic sizing under looser and tighter bounds."""
    source = QuerySource.of(spark, data_dir)
    visits = load_or_compute_visits(source, reused=True)
    backtest = load_or_compute_backtest(source, visits)
    return sweep_traffic_bounds(
        visits, backtest, source.earlier_hits(), bounds=source.settings.traffic
    )


def grading_threshold_sweep(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Evaluate alternative decile thresholds for the high grade."""
    source = QuerySource.of(spark, data_dir)
    top_grade_rule = source.settings.grading.rules[0]
    policy = source.settings.campaigns
    return sweep_grade_thresholds(
        *load_or_compute_visits_and_grades(source),
        source.later_facts(),
        rule=top_grade_rule,
        policy=policy,
    )
