"""Validate sketch estimates and samples against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from domainsieve.analytics.audiences import ReachSketchStore, segment_reach_sketches
from domainsieve.analytics.traffic import (
    find_heavy_hitter_domains,
    heavy_domains_approx,
)
from domainsieve.definitions import get_sql_definition, build_standalone_sql
from domainsieve.jobs.charts import (
    PLOTTED_RATES,
    report_swarm_sample,
    sample_swarm_points,
)
from domainsieve.jobs.discovery import keyword_reach_approx
from domainsieve.jobs.grading import (
    METRICS,
    decile_cutoffs_approx,
    estimate_tile_cutoffs,
)
from tests.helpers import assert_rows, sql_rows


@pytest.fixture(params=["large_tables", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_keyword_reach_is_within_tolerance(spark, tables):
    exact_sql = """
        SELECT r.month, r.text, count(DISTINCT c.domainname), count(DISTINCT v.id)
        FROM segment_rules r
        LEFT JOIN domain_catalog c ON c.month = r.month AND contains(c.domainname, r.text)
        LEFT JOIN domain_visits v ON v.month = c.month AND v.domainname = c.domainname
        WHERE method = 'kw' AND text IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:2]: row[2:] for row in sql_rows(tables, exact_sql)}
    estimates = {
        row[:2]: row[2:] for row in keyword_reach_approx(spark, tables).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    pairs = [
        pair
        for key in exact_counts
        for pair in zip(estimates[key], exact_counts[key], strict=True)
    ]
    assert all(
        abs(estimate - n) <= (max(0.25 * n, 3) if n else 0) for estimate, n in pairs
    )
    assert sum(
        abs(estimate - n) <= max(0.15 * n, 2) for estimate, n in pairs
    ) >= 0.95 * len(pairs)


def test_reach_over_month_ranges_is_within_tolerance(spark, tables):
    exact_sql = """-- uses: audiences
        WITH months AS (SELECT DISTINCT segment, month FROM audiences)
        SELECT segment, a.month, b.month, count(DISTINCT id)
        FROM months a JOIN months b USING (segment) JOIN audiences v USING (segment)
        WHERE v.month BETWEEN a.month AND b.month GROUP BY ALL"""
    exact_counts = {
        row[:3]: row[3] for row in sql_rows(tables, build_standalone_sql(exact_sql))
    }
    estimates = {
        row[:3]: row[3] for row in segment_reach_sketches(spark, tables).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_reach_sketches_have_bounded_size_and_ignore_order_and_duplicates(
    spark, tmp_path
):
    visits = spark.range(600_000).selectExpr(
        "string(id % 400000) AS id",
        "'s' AS segment",
        "if(id < 300000, '202412', '202501') AS month",
    )
    sketches = ReachSketchStore(spark, str(tmp_path))
    sketches.update(visits)
    estimates = sorted(sketches.reach_over_ranges().collect())
    assert [row.approx_reach for row in estimates] == pytest.approx(
        [300_000, 400_000, 300_000], rel=0.03
    )
    assert sketches.table.read().agg(F.max(length("sketch"))).first()[0] < 300_000
    sketches.update(visits.union(visits).repartition(3))
    assert_rows(sketches.reach_over_ranges(), estimates)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    totals = Counter()
    for month, _, visits in exact_counts:
        totals[month] += visits
    estimates = {(row.month, row.domainname): row for row in heavy_hitters.collect()}
    assert estimates and estimates.keys() <= {row[:2] for row in exact_counts}
    for month, domain, visits in exact_counts:
        if row := estimates.get((month, domain)):
            assert row.total == totals[month]
            assert visits >= 0.0025 * row.total >= abs(row.approx_visits - visits)
        else:
            assert visits < 0.005 * totals[month]


def test_heavy_hitters_are_within_error_bounds(spark, tables):
    exact_sql = "SELECT month, domainname, count(*) FROM domain_visits WHERE domainname IS NOT NULL GROUP BY ALL"
    assert_heavy_hitters(
        heavy_domains_approx(spark, tables), sql_rows(tables, exact_sql)
    )


def test_detects_heavy_hitters_at_threshold_in_long_tailed_data(spark):
    domain_expr = "CASE WHEN id % 200 < 50 THEN id % 200 WHEN id % 200 < 60 THEN 1000 + id % 600 ELSE -id END"
    visits = spark.range(200_000, numPartitions=9).selectExpr(
        "'202501' AS month", f"string({domain_expr}) AS domainname"
    )
    assert_heavy_hitters(
        find_heavy_hitter_domains(visits),
        visits.groupBy("month", "domainname").count().collect(),
    )


def assert_cutoffs(cutoffs, metric_rows):
    values = defaultdict(list)
    for month, *metrics in metric_rows:
        for metric, value in zip(METRICS, metrics, strict=True):
            values[month, metric] += [] if value is None else [value]
    rows = cutoffs.collect()
    assert_rows(
        [row[:4] for row in rows],
        [(*key, k, len(values[key])) for key in values for k in range(1, 10)],
    )
    for month, metric, k, n, cutoff in rows:
        assert cutoff in (values[month, metric] or [None])
        assert (
            sum(value < cutoff for value in values[month, metric])
            <= (k / 10 + 0.01) * n + 1
        )
        assert (
            sum(value <= cutoff for value in values[month, metric])
            >= (k / 10 - 0.01) * n - 1
        )


def test_decile_cutoffs(spark, tables):
    metric_rows = sql_rows(
        tables,
        f"SELECT month, {', '.join(METRICS)} FROM ({get_sql_definition('traffic_sizing')})",
    )
    assert_cutoffs(decile_cutoffs_approx(spark, tables), metric_rows)


def test_decile_cutoffs_with_many_ties_and_nulls(spark):
    metric_exprs = (
        "id % 3",
        "double(NULL)",
        "hash(id) / 7",
        "if(id % 9 = 0, id, NULL)",
        "sqrt(id)",
    )
    metrics = (
        spark.range(30_000)
        .selectExpr("'202501'", *metric_exprs)
        .toDF("month", *METRICS)
    )
    assert_cutoffs(estimate_tile_cutoffs(metrics), metrics.collect())


def test_sample_takes_up_to_ten_unmodified_rows_per_stratum(spark, tables):
    sample = report_swarm_sample(spark, tables)
    graded = sql_rows(
        tables,
        f"SELECT {', '.join(sample.columns[:-1])} FROM ({get_sql_definition('domain_grading')})",
    )
    rows = sample.collect()
    assert len({row[:-1] for row in rows} & set(graded)) == len(rows)
    stratum_sizes = Counter((row[0], row[3], row[4]) for row in graded)
    sample_sizes = Counter(
        (row.month, row.segment, row.risk_group, row.stratum_rows) for row in rows
    )
    assert sample_sizes == {
        (*stratum, n): min(n, 10) for stratum, n in stratum_sizes.items()
    }


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    graded = spark.range(20_000).selectExpr(
        "'202501' AS month",
        "string(id) AS domainname",
        "1L AS session_hit_cnt",
        "string(id % 100) AS segment",
        "'3.low' AS risk_group",
        *(f"id / 20000 AS {rate}" for rate in PLOTTED_RATES),
    )
    sample = sample_swarm_points(graded).collect()
    assert abs(sum(row.ctr_all_prod for row in sample) / 1000 - 0.5) < 1.2 / math.sqrt(
        1000
    )
    assert_rows(sample_swarm_points(graded.repartition(7)), sample)
    assert len(set(sample_swarm_points(graded, seed=1).collect()) & set(sample)) < 100
