"""Validate the graph algorithms against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from domainsieve.analytics.targeting import greedy_reach_plan
from domainsieve.operators.coverage import SHORTLIST_SIZE, greedy_cover
from domainsieve.operators.similarity import find_similar_sets
from tests.helpers import assert_rows, make_df

EDGES = "SELECT DISTINCT id, domainname FROM domain_visits WHERE id IS NOT NULL AND domainname IS NOT NULL"


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def reference_families(name_lists):
    components = {}
    for names in name_lists:
        merged = set().union(
            *(components.get(name, {name}) for name in names or () if name)
        )
        components.update(dict.fromkeys(merged, merged))
    return [(name, min(members), len(members)) for name, members in components.items()]


def reference_greedy_coverage(memberships, max_sets):
    plan = []
    for partition, pairs in group_by_key(
        (partition, (name, member)) for partition, name, member in memberships
    ).items():
        sets, covered = group_by_key(pairs), set()
        for rank in range(1, max_sets + 1):
            negative_gain, name = min(
                (-len(members - covered), name) for name, members in sets.items()
            )
            if negative_gain:
                covered |= sets[name]
                plan.append(
                    (
                        partition,
                        rank,
                        name,
                        len(sets[name]),
                        -negative_gain,
                        len(covered),
                    )
                )
    return plan


@pytest.mark.parametrize(
    ("threshold", "min_shared"), [(0.5, 5), (0.2, 1), (0.7, 3), (1.0, 2)]
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, threshold, min_shared
):
    monkeypatch.setattr("domainsieve.operators.similarity.FREQUENT", 16)
    monkeypatch.setattr("domainsieve.operators.similarity._BLOCK_PAIRS", 100)
    rng = random.Random(7)
    sets = {}
    for cluster in range(40):
        base_members = rng.sample(
            range(400), rng.choice([2, 5, 6, 8, 12, 16, 33, 64, 200])
        )
        sets[f"half{cluster}"] = set(base_members[: len(base_members) // 2])
        sets[f"whole{cluster}"] = set(base_members)
        for variant in range(3):
            sets[f"near{cluster}-{variant}"] = {
                -1,
                rng.randrange(400),
                *(m for m in base_members if rng.random() < 0.8),
            }
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    expected = [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            intersection_size,
            intersection_size / union_size,
        )
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= min_shared
        and intersection_size / union_size >= threshold
    ]
    df = make_df(
        spark,
        "s string, m int",
        [(name, member) for name in sets for member in sets[name]] * 2,
    )
    assert_rows(find_similar_sets(df, "s", "m", threshold, min_shared), expected)


def test_member_shared_by_all_sets_does_not_cause_pair_explosion(spark):
    """A self-join on the common member would produce five billion candidate pairs."""
    df = spark.range(100_000).selectExpr(
        "id AS s", "explode(array_append(sequence(id * 4, id * 4 + 3), -1)) AS m"
    )
    assert find_similar_sets(df, "s", "m", 0.5, 5).isEmpty()


def test_five_members_shared_by_all_sets_do_not_cause_pair_explosion(spark):
    df = spark.range(100_000).selectExpr(
        "id AS s", "explode(sequence(id * 3, id * 3 + 2) || sequence(-5, -1)) AS m"
    )
    assert find_similar_sets(df, "s", "m", 0.5, 5).isEmpty()


def test_greedy_cover_considers_candidates_outside_shortlist(spark, both_routes):
    rng = random.Random(9)
    duplicate_sets = [
        ("clones", f"c{n}", member)
        for n in range(2 * SHORTLIST_SIZE)
        for member in range(50)
    ]
    small_sets = [
        ("clones", f"s{n}", 100 + n * 10 + member)
        for n in range(4)
        for member in range(3)
    ]
    random_sets = {
        ("mixed", f"m{rng.randrange(60)}", rng.randrange(80)) for _ in range(900)
    }
    memberships = [*duplicate_sets, *small_sets, *random_sets, ("single", "only", 1)]
    df = make_df(spark, "p string, s string, m int", memberships)
    assert_rows(
        greedy_cover(df, "p", "s", "m", 10), reference_greedy_coverage(memberships, 10)
    )
