from __future__ import annotations

import pytest

from domainsieve.operators.joins import (
    BROADCAST_SETTING,
    likely_matches,
    lookup_join,
    flag_new_rows,
    split_join,
)
from domainsieve.operators.snapshots import snapshot
from domainsieve.session import session_settings
from tests.helpers import (
    SMALL_PARTITION_SETTINGS,
    assert_rows,
    get_executed_plan,
    make_df,
)


@pytest.fixture
def skewed(spark):
    return spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "hash(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_and_lookup_joins_match_native_join(spark, both_routes, how):
    left = make_df(
        spark,
        "a string, b int, x int",
        [("k", 1, 1), ("k", 1, 1), ("k", None, 2), (None, 1, 3), ("m", 1, 4)],
    )
    right = make_df(
        spark,
        "a string, b int, y int",
        [("k", 1, 5), ("k", 1, 6), ("k", None, 7), (None, 1, 8)],
    )
    expected = left.join(right, ["a", "b"], how)
    assert_rows(split_join(left, right, ["a", "b"], how), expected)
    assert_rows(lookup_join(left, snapshot(right), ["a", "b"], how), expected)


@pytest.mark.parametrize("join", [split_join, likely_matches])
def test_rejects_mismatched_join_key_types(spark, join):
    with pytest.raises(TypeError, match="bigint"):
        join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key long", [(1,)]),
            ["key"],
        )


def test_split_join_triggers_skew_optimization_when_native_join_does_not(
    spark, skewed, capsys
):
    key_counts = skewed.groupBy("key").count()
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        assert "skew=true" not in get_executed_plan(
            skewed.join(key_counts, "key").groupBy("key").sum(), capsys
        )
        assert "skew=true" in get_executed_plan(
            split_join(skewed, key_counts, ["key"]).groupBy("key").sum(), capsys
        )


def test_likely_matches_has_no_false_negatives(spark):
    matching_rows = [("k", 1, 1), ("k", 1, 1), (None, 2, 2)]
    df = make_df(
        spark, "a string, b int, x int", [*matching_rows, ("k", 2, 3), ("m", None, 4)]
    )
    lookup_keys = make_df(
        spark, "a string, b int", [("k", 1), ("k", 1), (None, 2), ("absent", 9)]
    )
    assert_rows(likely_matches(df, lookup_keys, ["a", "b"]), matching_rows)


def test_likely_matches_still_filters_when_keys_exceed_broadcast_threshold(spark):
    df = spark.range(200_000)
    lookup_keys = spark.range(5000)
    with session_settings(spark, {BROADCAST_SETTING: "39000"}):
        candidates = likely_matches(df, lookup_keys, ["id"])
        assert (
            candidates.filter("id < 5000").count() == 5000
            and candidates.count() < 15_000
        )
    with session_settings(spark, {BROADCAST_SETTING: "-1"}):
        assert likely_matches(df, lookup_keys, ["id"]).count() == 200_000


def test_flag_new_rows_deduplicates_and_treats_nulls_as_equal(spark):
    incoming = make_df(spark, "a string", [("old",), ("new",), ("new",), (None,)])
    existing = make_df(spark, "a string", [("old",), ("older",), (None,)])
    assert_rows(
        flag_new_rows(incoming, existing),
        [("old", False), ("older", False), (None, False), ("new", True)],
    )
