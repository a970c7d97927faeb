"""Tests for bootstrap resampling weights and grade stability estimates."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import avg

from domainsieve.analytics.grades import (
    grade_stability,
    bootstrap_weight,
    compute_grade_stability,
)
from domainsieve.config import HIGH, LOW, MID
from domainsieve.definitions import get_sql_definition
from domainsieve.jobs.backtest import backtest
from domainsieve.jobs.grading import grade
from tests.helpers import assert_rows, make_df, sql_rows


def test_bootstrap_weights_have_unit_mean_and_are_uncorrelated_across_samples_and_seeds(
    spark,
):
    a = bootstrap_weight(1)
    b = bootstrap_weight(65)
    c = bootstrap_weight(1, seed=1)
    means = (
        spark.range(40_000)
        .selectExpr("string(id) AS id")
        .agg(*map(avg, [a, b, c, a * b, a * c]))
        .first()
    )
    assert list(means) == pytest.approx([1] * 5, abs=0.03)


def test_stability_compares_best_grade_per_resample_with_observed_grade(spark):
    grades = [
        (0, "s", MID),
        (0, "s", LOW),
        (1, "s", HIGH),
        (1, "s", LOW),
        (2, "t", MID),
        (3, "s", MID),
        (4, "s", LOW),
    ]
    rows = [
        (sample, "202501", "a", segment, risk_group)
        for sample, segment, risk_group in grades
    ]
    rows += [(0, "202501", "lucky", "s", HIGH), (1, "202501", "never graded", "s", LOW)]
    resampled_df = make_df(
        spark,
        "sample int, month string, domainname string, segment string, risk_group string",
        rows,
    )
    assert_rows(
        compute_grade_stability(resampled_df, 5),
        [
            ("202501", "a", "s", MID, 0.2, 0.4, 0.2, 0.2),
            ("202501", "lucky", "s", HIGH, 0.0, 0.0, 0.0, 1.0),
        ],
    )


def test_shares_sum_to_one_for_every_graded_domain(spark, sample_tables):
    rows = grade_stability(spark, sample_tables).collect()
    assert_rows(
        [row[:4] for row in rows],
        sql_rows(sample_tables, get_sql_definition("best_grades")),
    )
    assert [sum(row[4:]) for row in rows] == pytest.approx([1] * len(rows))


@pytest.mark.parametrize("resamples", [0, -1])
def test_rejects_non_positive_resample_count(spark, no_rows, resamples):
    with pytest.raises(ValueError, match="resamples"):
        grade_stability(spark, no_rows, resamples)
