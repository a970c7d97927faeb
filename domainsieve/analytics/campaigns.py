"""Campaign results by product, subscriber, segment and domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, try_divide

from domainsieve.analytics.audiences import get_audience_members, get_max_scores
from domainsieve.config import DEFAULTS, CampaignPolicy
from domainsieve.functions.funnel import (
    LEAD_RATE_BASE,
    MEASURES,
    funnel_rates,
    lead_rate,
    sum_columns,
    wilson_lower_bound,
)
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.campaigns import (
    filter_eligible_campaigns,
    product_group,
    compute_subscriber_funnels,
)
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.discovery import load_or_compute_visits
from domainsieve.operators.joins import split_join
from domainsieve.operators.ranking import Ranking, ntile_from_rank, with_ntiles
from domainsieve.operators.snapshots import materialize, snapshot


def aggregate_by_product_group(
    facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Count rows and subscribers and sum the measures per month and product group, across all campaign types."""
    return facts.groupBy("month", product_group(policy).alias("product_group")).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT id) AS subscribers"),
        *sum_columns(*MEASURES),
    )


def aggregate_by_campaign_type(facts: DataFrame) -> DataFrame:
    """Rows and ads sent per month and campaign type: the control totals of a stored copy of the campaign facts."""
    return facts.groupBy("month", "campaign_type").agg(
        expr("count(*) AS row_count"), *sum_columns("sent")
    )


def summarize_inputs(
    visits: DataFrame, facts: DataFrame, universe: DataFrame
) -> DataFrame:
    """Summarize the volume of each back-test input per month."""
    visit_counts = visits.groupBy("month").agg(
        expr("count(id) AS visit_rows"),
        expr("count(DISTINCT id) AS visit_ids"),
        expr("count(DISTINCT domainname) AS visit_domains"),
    )
    campaign_counts = facts.groupBy("month").agg(
        expr("count(DISTINCT id) AS campaign_ids"), *sum_columns("sent")
    )
    return (
        visit_counts.join(campaign_counts, "month", "full")
        .fillna(0, ["visit_rows", "visit_ids", "visit_domains", "campaign_ids"])
        .withColumn("universe_ids", universe.agg(count_distinct("id")).scalar())
    )


def aggregate_by_subscriber(
    facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Sum the measures of eligible campaigns per subscriber, across all months."""
    return (
        filter_eligible_campaigns(facts, policy)
        .groupBy("id")
        .agg(*sum_columns(*MEASURES))
    )


def compute_lift_by_score(
    universe: DataFrame, totals: DataFrame, num_tiles: int = 10
) -> DataFrame:
    """Compute each score ntile's lead rate and lift over the overall rate, given ``aggregate_by_subscriber`` totals."""
    scores = get_max_scores(universe.filter("score IS NOT NULL AND NOT isnan(score)"))
    subscribers = snapshot(scores.join(totals.drop("clicked"), "id", "left"))
    ranked = Ranking(
        subscribers.rows, [], ["score", "id"], subscribers.count
    ).all_rows()
    tile_stats = materialize(
        ranked.groupBy(ntile_from_rank(num_tiles).alias("tile")).agg(
            expr("count(*) AS subscribers"),
            expr("min(score) AS min_score"),
            expr("max(score) AS max_score"),
            expr("coalesce(sum(sent), 0) AS sent"),
            expr("coalesce(sum(filledform), 0) AS filledform"),
        )
    )
    overall_rate = (
        tile_stats.agg(*sum_columns("sent", "filledform")).select(lead_rate()).scalar()
    )
    return tile_stats.withColumns(
        {"lead10k": lead_rate(), "lift": try_divide(lead_rate(), overall_rate)}
    )


def compute_segment_lift(
    visits: DataFrame, facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Compute each segment's funnel over distinct subscribers, and its lift over the lead rate of all subscribers."""
    monthly_totals = (
        filter_eligible_campaigns(facts, policy)
        .groupBy("month")
        .agg(*sum_columns("sent", "filledform"))
    )
    baseline = monthly_totals.select(
        "month", funnel_rates()["lead10k"].alias("baseline")
    )
    return (
        get_audience_members(visits)
        .join(compute_subscriber_funnels(facts, policy), ["id", "month"], "left")
        .groupBy("month", "segment")
        .agg(expr("count(*) AS subscribers"), *sum_columns(*MEASURES))
        .withColumns(funnel_rates())
        .join(baseline, "month", "left")
        .selectExpr("* EXCEPT (baseline)", "try_divide(lead10k, baseline) AS lift")
    )


def build_segment_cube(visits: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate each segment's campaign results by product and campaign type, with subtotals identified by ``level``.

    Subtotals are pre-aggregated per subscriber before the join, so a plain count can replace a distinct count.
    """
    dimensions = ["product", "campaign_type"]
    grouping_sets = [
        ["month", "id", *subset]
        for subset in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    per_subscriber = (
        facts.filter(all_not_null("id"))
        .groupingSets(grouping_sets, "month", "id", *dimensions)
        .agg(
            expr(
                """CASE WHEN grouping(product) = 0 THEN if(grouping(campaign_type) = 0, 'both', 'product')
                        ELSE if(grouping(campaign_type) = 0, 'campaign_type', 'total') END AS level"""
            ),
            *sum_columns(*MEASURES),
        )
    )
    return (
        split_join(per_subscriber, get_audience_members(visits), ["month", "id"])
        .groupBy("month", "segment", "level", *dimensions)
        .agg(expr("count(*) AS subscribers"), *sum_columns(*MEASURES))
    )


def attribute_leads(visits: DataFrame, funnels: DataFrame) -> DataFrame:
    """Attribute each month's leads to the domains that converters visited, with full, linear and sole-touch credit."""
    join_keys = ["month", "id"]
    converters = funnels.filter("filledform > 0").selectExpr(
        *join_keys, "filledform AS leads"
    )
    valid_visits = visits.filter(all_not_null("id", "domainname")).selectExpr(
        *join_keys, "domainname"
    )
    touchpoints = materialize(
        split_join(valid_visits, converters, join_keys).distinct()
    )
    domain_counts = touchpoints.groupBy(*join_keys).agg(expr("count(*) AS domains"))
    return (
        split_join(touchpoints, domain_counts, join_keys)
        .groupBy("month", "domainname")
        .agg(
            expr("count(*) AS converters"),
            expr("sum(leads) AS full_credit"),
            expr("sum(leads / domains) AS split_credit"),
            expr("sum(if(domains = 1, leads, 0)) AS sole_credit"),
        )
    )


def shortlist_domains_by_confidence(
    backtest: DataFrame, top_n: int = 20, z: float = 1.96
) -> DataFrame:
    """Return the top domains per month and segment, ranked by the Wilson lower bound of the lead rate."""
    lower_bound = (
        wilson_lower_bound("filledform_all_prod", "sent_all_prod", z) * LEAD_RATE_BASE
    )
    rank_expr = "row_number() OVER (PARTITION BY month, segment ORDER BY lead10k_lower DESC, domainname) AS rank"
    metric_cols = [
        "sent_all_prod",
        "filledform_all_prod",
        "lead10k_all_prod",
        "lead10k_lower",
    ]
    return (
        backtest.filter("sent_all_prod >= filledform_all_prod")
        .withColumn("lead10k_lower", lower_bound)
        .selectExpr("month", "segment", rank_expr, "domainname", *metric_cols)
        .filter(col("rank") <= top_n)
    )


def campaign_product_groups(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Aggregate campaign results per month and product group."""
    source = QuerySource.of(spark, data_dir)
    return aggregate_by_product_group(
        source.inputs["campaign_facts"], source.settings.campaigns
    )


def monthly_summary(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return control totals to check before a back-test: discovered visits, campaign volume and scored subscribers."""
    source = QuerySource.of(spark, data_dir)
    return summarize_inputs(
        load_or_compute_visits(source),
        source.inputs["campaign_facts"],
        source.inputs["scored_universe"],
    )


def subscriber_deciles(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Compute exact deciles of ads, clicks and leads over all subscribers."""
    source = QuerySource.of(spark, data_dir)
    totals = aggregate_by_subscriber(
        source.inputs["campaign_facts"], source.settings.campaigns
    )
    return with_ntiles(totals, MEASURES, ["id"])


def score_decile_lift(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Back-test the advertiser's own subscriber scores as a baseline for domain-based targeting."""
    source = QuerySource.of(spark, data_dir)
    totals = aggregate_by_subscriber(
        source.inputs["campaign_facts"], source.settings.campaigns
    )
    return compute_lift_by_score(source.inputs["scored_universe"], totals)


def segment_funnel_lift(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Back-test whole segments and compare their lead rate with that of all subscribers."""
    source = QuerySource.of(spark, data_dir)
    return compute_segment_lift(
        load_or_compute_visits(source),
        source.inputs["campaign_facts"],
        source.settings.campaigns,
    )


def funnel_cube(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Break down each segment's campaign results by product and campaign type to guide offer targeting."""
    source = QuerySource.of(spark, data_dir)
    return build_segment_cube(
        load_or_compute_visits(source), source.inputs["campaign_facts"]
    )


def lead_attribution(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Split each subscriber's leads evenly across the domains they visited to avoid double counting."""
    source = QuerySource.of(spark, data_dir)
    funnels = compute_subscriber_funnels(
        source.inputs["campaign_facts"], source.settings.campaigns
    )
    return attribute_leads(load_or_compute_visits(source), funnels)


def top_domains_by_confidence(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Return each segment's top 20 domains, ranked by a lower confidence bound to penalize small samples."""
    return shortlist_domains_by_confidence(
        load_or_compute_backtest(QuerySource.of(spark, data_dir))
    )
