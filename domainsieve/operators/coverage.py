"""Greedy maximum coverage: repeatedly pick the set with the most uncovered members.

Recomputing every set's marginal gain would shuffle all memberships once per pick. Instead, each pass shortlists the
top sets and counts their uncovered members by membership bitmask. That table has at most 2^SHORTLIST_SIZE rows.
Marginal gains never increase, so picks can be made from it as long as they outrank the best set outside the shortlist.
A new pass starts when that bound no longer holds, so the result is identical to the naive greedy algorithm's.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from domainsieve.operators.joins import split_join
from domainsieve.operators.snapshots import materialize
from domainsieve.sources.frames import literal_frame
from domainsieve.sources.schemas import BIGINT, INT, TEXT, schema

SHORTLIST_SIZE = 14

_SET_BITS_SCHEMA = schema(part=TEXT, name=TEXT, bit=BIGINT)
_PICKS_SCHEMA = schema(
    part=TEXT, pick=INT, name=TEXT, size=BIGINT, added=BIGINT, reach=BIGINT
)


@dataclass
class _CoverState:
    """The sets picked so far for one group, as ``(name, size, added, reach)`` tuples."""

    picks: list[tuple[str, int, int, int]] = field(default_factory=list)

    def extend(
        self,
        candidates: list[Row],
        masks: np.ndarray,
        counts: np.ndarray,
        max_picks: int,
    ) -> bool:
        """Greedily pick sets from the shortlist and return whether another pass is needed."""
        shortlist = candidates[:SHORTLIST_SIZE]
        excluded_keys = [(-row.gain, row.name) for row in candidates[SHORTLIST_SIZE:]]
        while len(self.picks) < max_picks:
            sort_keys = [
                (-int(counts[masks >> bit & 1 == 1].sum()), row.name)
                for bit, row in enumerate(shortlist)
            ]
            best_key = min(sort_keys + excluded_keys)
            if best_key in excluded_keys or best_key[0] == 0:
                return best_key in excluded_keys
            bit, gain = sort_keys.index(best_key), -best_key[0]
            reach = gain + (self.picks[-1][-1] if self.picks else 0)
            self.picks.append((shortlist[bit].name, shortlist[bit].size, gain, reach))
            counts = np.where(masks >> bit & 1 == 1, 0, counts)
        return False


def _shortlist_sets(coverage_df: DataFrame) -> dict[str, list[Row]]:
    """Return each group's top ``SHORTLIST_SIZE`` sets by marginal gain, followed by the best excluded set."""
    ranked_df = (
        coverage_df.groupBy("part", "name")
        .agg(expr("count(*) AS size"), expr("count_if(covered IS NOT TRUE) AS gain"))
        .filter("gain > 0")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY part ORDER BY gain DESC, name) AS place",
        )
        .filter(f"place <= {SHORTLIST_SIZE + 1}")
    )
    candidates: dict[str, list[Row]] = {}
    for row in sorted(ranked_df.collect(), key=lambda row: row.place):
        candidates.setdefault(row.part, []).append(row)
    return candidates


def _select_set_members(
    df: DataFrame, names_by_group: dict[str, list[str]]
) -> DataFrame:
    """Filter to the named sets in each group, adding each set's list index as ``bit``."""
    set_bits = [
        (group, name, bit)
        for group in names_by_group
        for bit, name in enumerate(names_by_group[group])
    ]
    return df.join(
        literal_frame(df.sparkSession, set_bits, _SET_BITS_SCHEMA), ["part", "name"]
    )


def greedy_cover(
    memberships_df: DataFrame,
    group_column: str,
    set_column: str,
    member_column: str,
    max_picks: int,
) -> DataFrame:
    """Greedily pick up to ``max_picks`` sets per group, breaking ties by ascending set name.

    Each result row has the group, ``pick`` number, set name, set ``size``, members ``added`` and cumulative ``reach``.
    ``memberships_df`` must hold distinct, non-null rows, and ``group_column`` must have low cardinality, e.g. month.
    """
    materialized_df = materialize(
        memberships_df.selectExpr(
            f"{group_column} AS part",
            f"{set_column} AS name",
            f"{member_column} AS member",
        )
    )
    coverage_df = materialized_df.selectExpr("*", "false AS covered")
    states: dict[str, _CoverState] = {}
    while candidates := _shortlist_sets(coverage_df):
        shortlists = {
            key: [row.name for row in sets[:SHORTLIST_SIZE]]
            for key, sets in candidates.items()
        }
        overlaps_df = (
            _select_set_members(coverage_df.filter("covered IS NOT TRUE"), shortlists)
            .groupBy("part", "member")
            .agg(expr("bit_or(shiftleft(1L, int(bit))) AS mask"))
            .groupBy("part", "mask")
            .agg(expr("count(*) AS members"))
            .groupBy("part")
            .agg(expr("collect_list(array(mask, members)) AS counts"))
        )
        pending = [
            key
            for key, counts in overlaps_df.collect()
            if states.setdefault(key, _CoverState()).extend(
                candidates[key], *np.array(counts).T, max_picks
            )
        ]
        if not pending:
            break
        picked_df = _select_set_members(
            materialized_df,
            {key: [pick[0] for pick in states[key].picks] for key in pending},
        )
        covered_df = picked_df.selectExpr(
            "part", "member", "true AS covered"
        ).distinct()
        coverage_df = split_join(
            materialized_df.filter(col("part").isin(*pending)),
            covered_df,
            ["part", "member"],
            "left",
        )

    result = [
        (key, rank, *pick)
        for key, state in states.items()
        for rank, pick in enumerate(state.picks, 1)
    ]
    return literal_frame(
        materialized_df.sparkSession, result, _PICKS_SCHEMA
    ).withColumnsRenamed({"part": group_column, "name": set_column})
