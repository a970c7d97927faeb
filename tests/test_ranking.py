from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from domainsieve.operators.ranking import (
    Ranking,
    bucket_count,
    ntile_from_rank,
    with_ntiles,
)
from domainsieve.operators.statistics import summarize
from domainsieve.session import session_settings
from tests.helpers import assert_rows, make_df


@pytest.fixture(scope="module")
def rows():
    """Return groups of 1 to 203 rows with many ties and nulls; ``rate`` is entirely null in one group."""
    rng = random.Random(3)

    def generate_rate(size):
        return None if size == 3 else rng.choice([None, rng.random()])

    return [
        (group, key or None, rng.choice([None, 0, 0, 0, 0, 1, 7]), generate_rate(size))
        for group, size in (("a", 1), ("b", 3), ("c", 10), (None, 17), ("e", 203))
        for key in range(size)
    ]


@pytest.fixture
def table(spark, rows):
    return make_df(spark, "part string, key int, leads long, rate double", rows)


@pytest.mark.parametrize("tiles", [1, 3, 10])
def test_ntile_from_rank_matches_builtin_for_every_group_size(spark, tiles):
    ranks_df = spark.range(1, 45).selectExpr(
        "id AS group_rows", "explode(sequence(1, id)) AS rank"
    )
    comparison_df = ranks_df.selectExpr(
        "*", f"ntile({tiles}) OVER (PARTITION BY group_rows ORDER BY rank) AS expected"
    )
    assert comparison_df.filter(ntile_from_rank(tiles) != col("expected")).isEmpty()


@pytest.mark.parametrize("by", [[], ["part"]])
def test_with_ntiles_matches_window_function(table, both_routes, by):
    tiebreakers = ["key"] if by else ["key", "part"]
    window = (
        f"{'PARTITION BY part' if by else ''} ORDER BY {{}}, {', '.join(tiebreakers)}"
    )
    expected_df = table.selectExpr(
        "*",
        *(f"ntile(10) OVER ({window.format(metric)})" for metric in ("leads", "rate")),
    )
    assert_rows(with_ntiles(table, ["leads", "rate"], tiebreakers, by), expected_df)


def test_ranking_distributes_single_tied_group_across_partitions(spark):
    tied_df = spark.range(40_000).selectExpr("'202501' AS month", "0 AS value", "id")
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        ranked_df = Ranking(tied_df, ["month"], ["value", "id"], 40_000).all_rows()
        partition_sizes = [
            row["count"]
            for row in ranked_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 10_000
    assert ranked_df.filter("rank != id + 1 OR group_rows != 40000").isEmpty()


@pytest.fixture
def long_table(spark):
    """Return a DataFrame with far more rows than buckets, skewed group sizes, ties, nulls and string keys."""
    return spark.range(30_011, numPartitions=3).selectExpr(
        "CASE WHEN id < 7 THEN 'tiny' WHEN id % 5 > 0 THEN 'large' END AS part",
        "concat(if(id % 2 = 0, 'é', 'z'), hash(id), '-', id) AS key",
        "if(id % 11 = 0, NULL, greatest(0, id % 40 - 30)) AS leads",
        "if(id % 13 = 0, NULL, hash(id) / 7) AS rate",
    )


@pytest.mark.parametrize("most_rows", [1, 30_011, 10**12])
def test_ranks_are_exact_regardless_of_bucket_count(long_table, most_rows):
    window_exprs = (
        "row_number() OVER (PARTITION BY part ORDER BY leads, key)",
        "count(*) OVER (PARTITION BY part)",
    )
    ranked_df = Ranking(long_table, ["part"], ["leads", "key"], most_rows).all_rows()
    assert ranked_df.count() == 30_011
    assert ranked_df.exceptAll(long_table.selectExpr("*", *window_exprs)).isEmpty()


def test_bucket_count_scales_with_row_count():
    assert [bucket_count(row_count) for row_count in (0, 10**6, 10**12)] == [
        100,
        225,
        125_100,
    ]


def test_summary_statistics_match_numpy(table, rows, both_routes):
    expected = []
    for group in {row[0] for row in rows}:
        for metric, index in (("leads", 2), ("rate", 3)):
            values = np.array(
                [
                    row[index]
                    for row in rows
                    if row[0] == group and row[index] is not None
                ],
                float,
            )
            stats = [None] * 7
            if len(values):
                stddev = float(values.std(ddof=1)) if len(values) > 1 else None
                stats = [
                    float(values.mean()),
                    stddev,
                    *np.percentile(values, [0, 25, 50, 75, 100]).tolist(),
                ]
            expected.append((group, metric, len(values), *stats))
    assert_rows(summarize(table, ["leads", "rate"], ["key"], ["part"]), expected)


def test_empty_input_returns_empty_ntiles_and_summary(table, both_routes):
    assert with_ntiles(table.limit(0), ["leads"], ["key"], ["part"]).isEmpty()
    assert summarize(table.limit(0), ["leads"], ["key"], ["part"]).isEmpty()
