"""Aggregate campaign results to one row per month and subscriber before joining them to visits.

Joining raw campaign rows to visits would fan out to every combination of a subscriber's campaigns and domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from domainsieve.config import DEFAULTS, CampaignPolicy
from domainsieve.functions.funnel import MEASURES, sum_columns
from domainsieve.functions.nulls import all_not_null

# Maps each product scope's column suffix to the SQL predicate that selects its campaign rows.
SCOPES = {
    "_all_prod": "true",
    "_paid_prod": "is_free IS NOT TRUE",
    "_free_prod": "is_free",
}
SCOPED_MEASURES = tuple(measure + scope for scope in SCOPES for measure in MEASURES)


def filter_eligible_campaigns(
    facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Drop campaign rows with a null subscriber id or a null or excluded campaign type."""
    return facts.filter(all_not_null("id", "campaign_type")).filter(
        ~col("campaign_type").isin(*policy.excluded_types)
    )


def compute_subscriber_funnels(
    facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Sum ``sent``, ``clicked`` and ``filledform`` per month and subscriber."""
    return (
        filter_eligible_campaigns(facts, policy)
        .groupBy("id", "month")
        .agg(*sum_columns(*MEASURES))
    )


def compute_scoped_subscriber_funnels(
    facts: DataFrame, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Compute ``SCOPED_MEASURES`` per month and subscriber. Unknown or null products count as paid."""
    eligible = filter_eligible_campaigns(facts, policy).withColumn(
        "is_free", col("product").isin(*policy.free_products)
    )
    agg_exprs = (
        f"sum({m}) FILTER (WHERE {predicate}) AS {m}{scope}"
        for scope, predicate in SCOPES.items()
        for m in MEASURES
    )
    return eligible.groupBy("id", "month").agg(*map(expr, agg_exprs))


def product_group(policy: CampaignPolicy = DEFAULTS.campaigns) -> Column:
    """Map the code in the ``product`` column to its product group."""
    cases = (
        when(col("product").isin(*codes), group)
        for group, codes in policy.product_groups.items()
    )
    return coalesce(*cases, lit(policy.other_group))
