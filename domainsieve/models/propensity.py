"""Propensity model that predicts which subscribers will fill in a form from their browsing and campaign history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit

from domainsieve.config import DEFAULTS, CampaignPolicy
from domainsieve.functions.funnel import MEASURES
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.jobs.context import QuerySource
from domainsieve.models.common import fit_probability, label_topic
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs, collect_months

# Ridge penalty on topic weights: acts like this many extra single-topic subscribers with the average conversion rate.
TOPIC_PENALTY = 10
TOPIC_FOLDS = 10
DEFAULT_PROBABILITY = 0.5

_HISTORY_COLUMNS = ("contacted", "campaigns", *MEASURES)
_FEATURES = (
    "contacted",
    "log1p(campaigns)",
    "log1p(sent)",
    "log1p(clicked)",
    "log1p(filledform)",
    "clicked / (sent + 100)",
    "filledform / (clicked + 10)",
    "log1p(visits)",
    "topic_score",
)


def build_campaign_examples(
    facts_df: DataFrame, history_months: list[str], policy: CampaignPolicy
) -> DataFrame:
    """Build the ``converted`` label and mean campaign metrics for each month and contacted subscriber.

    The means cover ``history_months`` except the row's own month, which prevents target leakage and allows every
    past month to be used for training.
    """
    labels_df = compute_subscriber_funnels(facts_df, policy).selectExpr(
        "month", "id", "(filledform > 0) IS TRUE AS converted"
    )
    monthly_metrics_df = (
        facts_df.filter(all_not_null("id") & col("month").isin(*history_months))
        .groupBy("id", "month")
        .agg(
            expr("count(*) AS campaigns"),
            *(expr(f"greatest(sum({m}), 0) AS {m}") for m in MEASURES),
        )
        .selectExpr("*", "1 AS contacted")
    )
    num_other_months = greatest(
        lit(1), len(history_months) - col("month").isin(*history_months).cast("int")
    )
    mean_exprs = (
        f"(sum({name}) OVER (PARTITION BY id) - {name}) / other_months AS {name}"
        for name in _HISTORY_COLUMNS
    )
    return (
        monthly_metrics_df.join(labels_df, ["id", "month"], "full")
        .fillna(0)
        .withColumn("other_months", num_other_months)
        .selectExpr("month", "id", "converted", *mean_exprs)
        .filter(all_not_null("converted"))
    )


def topic_scores(label_visits_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Score subscribers by summing each topic's weight times its smoothed share of their labelled visits.

    Every topic, however rare, gets its own weight in a lookup table: the ridge coefficient of conversion on its share.
    Weights are fitted out-of-fold, so a subscriber's own outcome does not leak into their score.
    """
    counts_df = materialize(
        label_visits_df.filter(all_not_null("id", "label"))
        .groupBy("id", label_topic().alias("topic"))
        .agg(expr("count(*) AS visits"))
    )
    residual = (
        col("converted").cast("int")
        - train_df.agg(expr("avg(int(converted))")).scalar()
    )
    subscribers_df = (
        union_all(
            [counts_df.drop("topic"), train_df.select("id", residual.alias("surplus"))]
        )
        .groupBy("id")
        .agg(
            expr("sum(visits) AS total"),
            expr("sum(surplus) AS surplus"),
            expr("count(surplus) AS examples"),
        )
    )
    shares_df = materialize(
        split_join(counts_df, subscribers_df, ["id"]).selectExpr(
            "* EXCEPT (visits, total)",
            "visits / (total + 2) AS share",
            f"pmod(xxhash64(id), {TOPIC_FOLDS}) AS fold",
        )
    )
    out_of_fold_sum = "(sum({0}) OVER (PARTITION BY topic) - {0})".format
    weights_df = (
        shares_df.groupBy("topic", "fold")
        .agg(
            expr("coalesce(sum(share * surplus), 0) AS gain"),
            expr("sum(share * share * examples) AS mass"),
        )
        .selectExpr(
            "topic",
            "fold",
            f"{out_of_fold_sum('gain')} / ({out_of_fold_sum('mass')} + {TOPIC_PENALTY}) AS weight",
        )
    )
    weighted_df = lookup_join(shares_df, snapshot(weights_df), ["topic", "fold"])
    return weighted_df.groupBy("id").agg(expr("sum(share * weight) AS topic_score"))


def lead_propensity(
    inputs: Inputs, policy: CampaignPolicy = DEFAULTS.campaigns
) -> DataFrame:
    """Return the outcome and conversion probability for each subscriber contacted in the latest month.

    The probability is predicted from earlier months only.
    """
    *history_months, latest_month = collect_months(inputs["campaign_facts"]) or [None]
    history_inputs = inputs.for_months(history_months)
    is_latest = col("month") == latest_month
    contacted_df = materialize(
        build_campaign_examples(inputs["campaign_facts"], history_months, policy)
    )
    examples_df = materialize(
        contacted_df.join(
            history_inputs["domain_visits"]
            .groupBy("id")
            .agg(expr("count(*) AS visits")),
            "id",
            "left",
        )
        .join(
            topic_scores(
                history_inputs["label_visits"], contacted_df.filter(~is_latest)
            ),
            "id",
            "left",
        )
        .fillna(0)
    )
    probability = fit_probability(
        examples_df.filter(~is_latest), _FEATURES, "converted", penalty=0.01
    )
    if probability is None:
        probability = lit(DEFAULT_PROBABILITY)
    return examples_df.filter(is_latest).select(
        "id", "converted", probability.alias("probability")
    )


def lead_propensity_model(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Predict which subscribers fill in a form in the latest month, using only earlier months."""
    return lead_propensity(QuerySource.of(spark, data_dir).inputs)
