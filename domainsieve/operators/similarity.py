"""Exact Jaccard set-similarity self-join using prefix filtering.

Members are sorted by ascending frequency. Two sets that require an overlap of ``a`` must share ``a - s`` members before
their suffixes of length ``s``, for any ``s < a``. The join therefore uses only prefixes of sets with compatible sizes,
and only pairs with enough prefix matches are fully verified. A frequent member is joined only if it falls within the
shortest exact prefix, ``s = a - 1``, and its pairs are then spread over several tasks to limit skew.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008), and Wang et al., "Can We Beat
the Prefix Filtering?" (SIGMOD 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from domainsieve.operators.joins import (
    likely_matches,
    lookup_join,
    get_shuffle_partitions,
)
from domainsieve.operators.ranking import Ranking
from domainsieve.operators.snapshots import materialize, snapshot

# Fraction of the required overlap assigned to the suffix. Lower values join more rows but verify fewer pairs.
_TAIL_SHARE = 0.8
# Prefixes are not extended to members that occur in more sets than this, as they would add too many rows to the join.
FREQUENT = 200
_BLOCK_PAIRS = 1_000_000


def _ceil_with_tolerance(value_sql: str) -> str:
    """Return SQL for the ceiling of ``value_sql``, allowing for floating-point error."""
    return f"ceil({value_sql} - 1e-6)"


def _find_candidate_pairs(
    ranked: DataFrame, threshold: float, min_shared: int
) -> DataFrame:
    """Return the pairs of sets ``(x, y)``, with ``size_x <= size_y``, that may reach the threshold."""

    def required_overlap(size_sql: str, ratio: float) -> str:
        return f"greatest({min_shared}, {_ceil_with_tolerance(f'{ratio}D * ({size_sql})')})"

    def suffix_length(overlap_sql: str) -> str:
        return f"greatest({min_shared - 1}, floor({_TAIL_SHARE}D * {overlap_sql}))"

    def select_prefixes(
        side: str, min_ratio: float, band_sql: str, block_sql: str
    ) -> DataFrame:
        min_overlap = required_overlap("size", min_ratio)
        suffix_sql = f"greatest({suffix_length(min_overlap)}, least(coalesce(frequent_members, 0), {min_overlap} - 1)) AS tail_{side}"
        side_columns = (
            f"name AS {side}",
            f"size AS size_{side}",
            f"size - rank AS rest_{side}",
            suffix_sql,
        )
        prefix = ranked.selectExpr("member", "frequency", *side_columns).filter(
            f"rest_{side} >= tail_{side}"
        )
        return prefix.selectExpr("*", f"{band_sql} AS band").selectExpr(
            "* EXCEPT (frequency)", f"{block_sql} AS block"
        )

    overlap_ratio = threshold / (1 + threshold)
    min_size_x = f"greatest(1, {_ceil_with_tolerance(f'{threshold}D * size_y')})"
    bands = f"explode(sequence(floor(log2({min_size_x})), floor(log2(size_y))))"
    num_blocks = f"least(ceil(pow(frequency, 2) / {_BLOCK_PAIRS}), {get_shuffle_partitions(ranked.sparkSession)})"
    smaller = select_prefixes(
        "x",
        2 * overlap_ratio,
        "floor(log2(size_x))",
        f"explode(sequence(0L, {num_blocks} - 1))",
    )
    larger = select_prefixes("y", threshold, bands, f"pmod(xxhash64(y), {num_blocks})")
    overlap = required_overlap("size_x + size_y", overlap_ratio)
    return (
        larger.join(smaller, ["member", "band", "block"])
        .filter(
            f"(size_x < size_y OR size_x = size_y AND x < y) AND size_x >= {overlap}"
        )
        .selectExpr("*", f"greatest({suffix_length(overlap)}, tail_x, tail_y) AS tail")
        .filter("least(rest_x, rest_y) >= tail")
        .groupBy("x", "y", "size_x", "size_y", "tail")
        .agg(expr("count(*) AS met"))
        .filter(f"met >= {overlap} - tail")
        .drop("met", "tail")
    )


def find_similar_sets(
    memberships: DataFrame,
    set_col: str,
    member_col: str,
    threshold: float,
    min_shared: int = 1,
) -> DataFrame:
    """Return all pairs of sets ``a < b`` with at least ``min_shared`` common members and Jaccard >= ``threshold``.

    Output columns are ``a``, ``b``, ``size_a``, ``size_b``, ``shared`` and ``jaccard``. Set names and members must be
    non-null.
    """
    if not (0 < threshold <= 1 and min_shared >= 1):
        raise ValueError("threshold must lie in (0, 1] and min_shared must be positive")
    deduplicated = snapshot(
        memberships.selectExpr(
            f"{set_col} AS name", f"{member_col} AS member"
        ).distinct()
    )
    frequencies = snapshot(
        deduplicated.rows.groupBy("member").agg(expr("count(*) AS frequency"))
    )
    members = materialize(lookup_join(deduplicated.rows, frequencies, ["member"]))
    ranked = materialize(
        Ranking(
            members, ["name"], ["frequency", "member"], deduplicated.count
        ).all_rows()
    )
    frequent = (
        members.filter(col("frequency") > FREQUENT)
        .groupBy("name")
        .agg(expr("count(*) AS frequent_members"))
    )
    with_sizes = lookup_join(
        ranked.withColumnRenamed("group_rows", "size"),
        snapshot(frequent),
        ["name"],
        "left",
    )
    candidates = snapshot(
        _find_candidate_pairs(with_sizes, float(threshold), min_shared)
    )

    members_of_x = lookup_join(
        members.withColumnRenamed("name", "x"), candidates, ["x"]
    )
    members_of_y = likely_matches(
        members.withColumnRenamed("name", "y"), candidates.rows, ["y"]
    )
    return (
        members_of_x.join(members_of_y, ["y", "member"], "left_semi")
        .groupBy("x", "y", "size_x", "size_y")
        .agg(expr("count(*) AS shared"))
        .selectExpr(
            "least(x, y) AS a",
            "greatest(x, y) AS b",
            "if(x < y, size_x, size_y) AS size_a",
            "if(x < y, size_y, size_x) AS size_b",
            "shared",
            "shared / (size_x + size_y - shared) AS jaccard",
        )
        .filter((col("shared") >= min_shared) & (col("jaccard") >= threshold))
    )
