"""Forecast each domain's lead rate for the next month.

Most domains have one or two leads a month, so their latest rate is mostly noise. The forecast pools a domain's
history, shrinks the pooled rate towards the segment rate, and adjusts for zero truncation, as the backtest only lists
domains with at least one lead. A ridge regression on earlier months then corrects the residual bias, with less
shrinkage as the training set grows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, expr, zeroifnull

from domainsieve.functions.funnel import LEAD_RATE_BASE, sum_columns
from domainsieve.functions.months import shifted_month
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.context import QuerySource
from domainsieve.models.common import latest_month, linear_sql
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import materialize, snapshot

# Weight of the segment-level prior, as a pseudo-count of leads.
PRIOR_LEADS = 8
# Shrinks the correction as if there were this many extra training examples with zero residual.
RIDGE_PENALTY = 30

_FEATURES = ("log(rate)", "log(expected)")


def compute_expected_rates(backtest_df: DataFrame) -> DataFrame:
    """Return the expected and actual lead rates in ``next_month`` for each backtest row with a positive rate.

    The expected rate only uses data up to and including the row's month.
    """
    domain_window = "OVER (PARTITION BY domainname ORDER BY month)"
    history_df = materialize(
        backtest_df.withColumn("next_month", shifted_month(1))
        .selectExpr(
            "month",
            "next_month",
            "domainname",
            "segment",
            "sent_all_prod AS sent",
            "filledform_all_prod AS leads",
            "lead10k_all_prod AS last_lead10k",
            f"if(lead(month) {domain_window} = next_month, lead(lead10k_all_prod) {domain_window}, NULL) AS actual_lead10k",
        )
        .filter("last_lead10k > 0")
        .selectExpr(
            "*",
            f"sum(sent) {domain_window} AS sent_so_far",
            f"sum(leads) {domain_window} AS leads_so_far",
        )
    )
    segment_window = "OVER (PARTITION BY segment ORDER BY month)"
    priors_df = (
        history_df.groupBy("segment", "month")
        .agg(*sum_columns("sent", "leads"))
        .selectExpr(
            "segment",
            "month",
            f"sum(leads) {segment_window} / sum(sent) {segment_window} AS prior",
        )
    )
    # Leads are assumed to be Poisson distributed, so -expm1(-rate * sent) is the probability of at least one.
    return (
        lookup_join(history_df, snapshot(priors_df), ["segment", "month"])
        .selectExpr(
            "*",
            f"(leads_so_far + {PRIOR_LEADS}) / (sent_so_far + {PRIOR_LEADS} / prior) AS rate",
        )
        .selectExpr("*", f"{LEAD_RATE_BASE} * rate / -expm1(-rate * sent) AS expected")
    )


def fit_ridge_correction(train_df: DataFrame) -> str:
    """Fit a ridge regression and return SQL predicting ``label``. Fewer examples shrink it smoothly towards 0."""
    terms = [*_FEATURES, "label"]
    moment_exprs = [avg(expr(a)) for a in terms] + [
        covar_pop(expr(a), expr(b)) for a in _FEATURES for b in terms
    ]
    count, *moments = train_df.agg(F.count("*"), *map(zeroifnull, moment_exprs)).first()
    *feature_means, label_mean = moments[: len(terms)]
    scatter = count * np.reshape(moments[len(terms) :], (len(_FEATURES), len(terms)))
    weights = np.linalg.solve(
        scatter[:, :-1] + RIDGE_PENALTY * np.eye(len(_FEATURES)), scatter[:, -1]
    )
    return linear_sql(
        label_mean * count / (count + RIDGE_PENALTY) - weights @ feature_means,
        weights,
        _FEATURES,
    )


def forecast_lead_rates(backtest_df: DataFrame, month: str | None) -> DataFrame:
    """Forecast the lead rate in ``month`` for each domain with leads the month before, using only earlier months."""
    rates_df = compute_expected_rates(backtest_df)
    train_df = rates_df.filter(
        (col("next_month") < month) & (col("actual_lead10k") > 0)
    )
    correction = fit_ridge_correction(
        train_df.selectExpr(
            "rate", "expected", "log(actual_lead10k / expected) AS label"
        )
    )
    return rates_df.filter(col("next_month") == month).selectExpr(
        "domainname",
        "last_lead10k",
        "actual_lead10k",
        f"expected * exp({correction}) AS predicted_lead10k",
    )


def domain_lead_rate_forecast(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Return the forecast, previous and actual lead rates for the latest month that has rules."""
    source = QuerySource.of(spark, data_dir)
    return forecast_lead_rates(
        load_or_compute_backtest(source), latest_month(source.inputs["segment_rules"])
    )
