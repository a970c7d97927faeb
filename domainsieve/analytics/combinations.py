"""Frequent itemset mining on browsing labels, to find audiences that no single rule describes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from domainsieve.functions.funnel import funnel_rates
from domainsieve.functions.months import lookup_by_month
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.jobs.context import QuerySource
from domainsieve.operators.itemsets import find_frequent_itemsets
from domainsieve.operators.joins import split_join
from domainsieve.operators.snapshots import materialize

_MEASURES = ("sent", "filledform")


def compute_label_combination_funnels(
    label_visits: DataFrame,
    funnels: DataFrame,
    min_ids: int = 10,
    support_divisor: int = 1000,
) -> DataFrame:
    """Compute monthly funnels for label sets with support of at least ``min_ids`` and ``1 / support_divisor`` of ids."""
    subscriber_labels = (
        label_visits.filter(all_not_null("id", "label"))
        .select("month", "id", "label")
        .distinct()
    )
    measures = funnels.select("month", "id", *_MEASURES)
    memberships = materialize(
        split_join(subscriber_labels, measures, ["month", "id"], "left").fillna(0)
    )
    subscriber_counts = memberships.groupBy("month").agg(count_distinct("id")).collect()
    min_support = lookup_by_month(
        {
            month: max(min_ids, -(-num_ids // support_divisor))
            for month, num_ids in subscriber_counts
        }
    )
    itemsets = find_frequent_itemsets(
        memberships, ["month"], "id", "label", _MEASURES, min_support
    )
    label_sets = itemsets.withColumnsRenamed(
        {"items": "labels", "baskets": "subscribers"}
    )
    return label_sets.withColumn("lead10k", funnel_rates()["lead10k"])


def label_combination_backtest(
    spark: SparkSession,
    data_dir: str | QuerySource,
    min_ids: int = 10,
    support_divisor: int = 1000,
) -> DataFrame:
    """Back-test every combination of browsing labels that meets the minimum support."""
    source = QuerySource.of(spark, data_dir)
    funnels = compute_subscriber_funnels(
        source.inputs["campaign_facts"], source.settings.campaigns
    )
    return compute_label_combination_funnels(
        source.inputs["label_visits"], funnels, min_ids, support_divisor
    )
