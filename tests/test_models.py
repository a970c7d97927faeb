"""Evaluate the models on held-out outcomes and check for data leakage from the prediction month."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from domainsieve.definitions import get_sql_definition
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.discovery import discover
from domainsieve.models.clusters import (
    NTILE_COLUMNS,
    cluster_domains,
    domain_performance_clusters,
)
from domainsieve.models.forecast import (
    RIDGE_PENALTY,
    domain_lead_rate_forecast,
    forecast_lead_rates,
    fit_ridge_correction,
)
from domainsieve.models.lookalikes import score_lookalikes, segment_lookalikes
from domainsieve.models.name_classifier import domain_label_classifier
from domainsieve.models.propensity import lead_propensity, lead_propensity_model
from domainsieve.operators.snapshots import materialize
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.schemas import GRADED_SCHEMA
from tests.helpers import assert_rows, records, sql_rows

KNOWN_TOPICS = """
    WITH topics AS (
        SELECT domainname[1] AS domainname, count(*) AS n,
               translate(trim(split_part(label, '/', 1), ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS topic
        FROM label_visits GROUP BY 1, 3
    )
    SELECT domainname, first(topic ORDER BY n DESC, topic)
    FROM topics WHERE domainname <> '' AND topic <> '' GROUP BY 1"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def thinned_in_latest_month(rows):
    return rows.where((col("month") < "202502") | (F.hash(*rows.columns) % 2 == 0))


def assert_same_predictions(actual_df, expected_df, *key_columns):
    expected, actual = (
        {row[: len(key_columns)]: row[-1] for row in df.collect()}
        for df in (expected_df, actual_df)
    )
    assert actual and actual == pytest.approx(
        {key: expected[key] for key in actual}, rel=1e-7
    )


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, sample_tables):
    scored_pdf = lead_propensity_model(spark, sample_tables).toPandas()
    assert roc_auc(scored_pdf.converted, scored_pdf.probability) > 0.66
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.converted.mean(), rel=0.15
    )


def test_propensity_has_no_leakage_from_latest_month(spark, sample_tables):
    inputs = Inputs.from_folder(spark, sample_tables)
    sources = ("campaign_facts", "domain_visits", "label_visits")
    downsampled = {name: thinned_in_latest_month(inputs[name]) for name in sources}
    assert_same_predictions(
        lead_propensity(inputs.replacing(**downsampled)), lead_propensity(inputs), "id"
    )


def test_propensity_detects_signal_in_rarest_of_100_topics(spark, no_rows):
    month_expr = "explode(array('202501', '202502')) AS month"
    subscribers_df = spark.range(10_000).selectExpr(
        "id AS n", "string(id) AS id", month_expr
    )
    labels_df = subscribers_df.selectExpr(
        "id",
        "month",
        "explode(array_repeat(if(n < 50, 'rare', string(n % 99)), 5)) AS label",
    )
    leads_expr = "bigint(pmod(hash(n, month), 100) < if(n < 50, 70, 5)) AS filledform"
    facts_df = subscribers_df.selectExpr(
        "id",
        "month",
        "'prospect' AS campaign_type",
        "10L AS sent",
        "1L AS clicked",
        leads_expr,
    )
    # Even IDs are contacted in January and odd IDs in February, so only browsing features distinguish the odd IDs.
    facts_df = facts_df.where("n % 2 = int(month = '202502')")
    scored_df = lead_propensity(
        Inputs.from_folder(spark, no_rows).replacing(
            label_visits=labels_df, campaign_facts=facts_df
        )
    )
    mean_probabilities = dict(
        scored_df.groupBy(expr("int(id) < 50")).agg(avg("probability")).collect()
    )
    assert mean_probabilities[True] > 5 * mean_probabilities[False]


def test_propensity_is_constant_without_training_history(spark, awkward):
    scored_df = lead_propensity(
        Inputs.from_folder(spark, awkward).for_months(["202501"])
    )
    assert_rows(scored_df.select("probability").distinct(), [(0.5,)])


def test_lookalikes_meet_auc_threshold_in_every_segment(spark, large_tables):
    scored_pdf = segment_lookalikes(spark, large_tables).toArrow().to_pandas()
    assert (
        min(
            roc_auc(group.joined, group.score)
            for _, group in scored_pdf.groupby("segment")
        )
        > 0.58
    )


def test_lookalikes_have_no_leakage_from_latest_month(spark, sample_tables):
    inputs = Inputs.from_folder(spark, sample_tables)
    input_dfs = inputs["domain_visits"], materialize(discover(inputs))
    actual_df = score_lookalikes(*map(thinned_in_latest_month, input_dfs), "202502")
    assert_same_predictions(
        actual_df, score_lookalikes(*input_dfs, "202502"), "segment", "id"
    )


def test_name_classifier_beats_majority_baseline_on_held_out_domains(
    spark, sample_tables
):
    holdout_pdf = (
        domain_label_classifier(spark, sample_tables).where("split = 'test'").toPandas()
    )
    accuracy = (holdout_pdf.predicted_topic == holdout_pdf.known_topic).mean()
    assert accuracy > holdout_pdf.known_topic.value_counts(normalize=True).max() + 0.4


def test_clusters_are_compact_and_ordered_by_lead_rate(spark, sample_tables):
    graded_sql = f"SELECT month, domainname, session_hit_cnt, {', '.join(NTILE_COLUMNS)} FROM ({get_sql_definition('domain_grading')})"
    ntiles = {row[:3]: row[3:] for row in sql_rows(sample_tables, graded_sql)}
    rows = domain_performance_clusters(spark, sample_tables).collect()
    assert_rows([row[:3] for row in rows], ntiles)
    points = np.array([ntiles[row[:3]] for row in rows])
    clusters = np.array([row.cluster - 1 for row in rows])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert (assigned_distances**2).sum() < 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        np.diff(centroids[:, NTILE_COLUMNS.index("lead10k_all_prod_ntile")]) <= 0
    ).all()


def create_graded_points(spark, points):
    rows = [
        {"domainname": str(i), **dict(zip(NTILE_COLUMNS, point, strict=True))}
        for i, point in enumerate(points)
    ]
    return records(spark, GRADED_SCHEMA, rows)


@pytest.mark.parametrize("levels", [[5], [9, 1], [9, 5, 1]])
def test_up_to_k_distinct_points_form_separate_clusters(spark, levels):
    points = [(level,) * 5 for level in levels] + [(levels[0],) * 5] * 500
    clustered_df = cluster_domains(create_graded_points(spark, points)).select(
        "domainname", "cluster", "distance"
    )
    assert_rows(
        clustered_df,
        [(str(i), levels.index(point[0]) + 1, 0.0) for i, point in enumerate(points)],
    )


def test_clusters_do_not_depend_on_row_order(spark):
    rng = random.Random(4)
    graded_df = create_graded_points(
        spark, [[rng.randint(1, 10) for _ in NTILE_COLUMNS] for _ in range(300)]
    )
    assert_rows(cluster_domains(graded_df.repartition(7)), cluster_domains(graded_df))


def test_forecast_beats_last_value_baseline(spark, large_tables):
    forecast_pdf = (
        domain_lead_rate_forecast(spark, large_tables)
        .where("actual_lead10k > 0")
        .toPandas()
    )
    errors = (
        np.log(
            forecast_pdf[["predicted_lead10k", "last_lead10k"]].div(
                forecast_pdf.actual_lead10k, axis=0
            )
        )
        .abs()
        .mean()
    )
    assert errors.predicted_lead10k < 0.85 * errors.last_lead10k


def test_ridge_correction_grows_smoothly_with_training_size(spark):
    training_df = spark.range(5000).selectExpr(
        "id", "1 + id % 7 AS rate", "2 AS expected", "0.5D AS label"
    )
    sizes = [0, 1, 99, 100, 5000]
    correction_exprs = (
        fit_ridge_correction(training_df.where(col("id") < size)) for size in sizes
    )
    assert training_df.selectExpr(*correction_exprs).first() == pytest.approx(
        [0.5 * n / (n + RIDGE_PENALTY) for n in sizes]
    )


def test_forecast_has_no_leakage_from_latest_month(spark, sample_tables):
    backtest_df = materialize(
        load_or_compute_backtest(QuerySource.of(spark, sample_tables))
    )
    actual_df = forecast_lead_rates(thinned_in_latest_month(backtest_df), "202502")
    assert_same_predictions(
        actual_df, forecast_lead_rates(backtest_df, "202502"), "domainname"
    )
