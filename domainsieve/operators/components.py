"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and the
number of iterations is roughly logarithmic in the longest path. Adjacency lists are never collected: each step is a
partial aggregate and a join, so even a high-degree node is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import Snapshot, materialize, snapshot


def _find_unconverged_nodes(edges_df: DataFrame) -> Snapshot:
    """Return the ``lowest`` neighbour of each node that has degree above one and a neighbour with a lower ID.

    The result is empty once every component has converged to a star around its minimum node.
    """
    return snapshot(
        edges_df.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        .groupBy("node")
        .agg(expr("min(other) AS lowest"), expr("count(*) AS degree"))
        .filter("lowest < node AND degree > 1")
        .selectExpr("node AS low", "lowest")
    )


def _large_star(edges_df: DataFrame, unconverged: Snapshot) -> DataFrame:
    """Reconnect each node's higher-ID neighbours to its minimum neighbour."""
    return lookup_join(edges_df, unconverged, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(expr("min(low) AS lowest"))
    return split_join(edges_df, min_neighbour_df, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def find_component_roots(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is the minimum node of its component."""
    ordered_df = edges_df.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    edges_df = materialize(ordered_df.filter("high != low").distinct())
    while (unconverged := _find_unconverged_nodes(edges_df)).count:
        edges_df = materialize(
            _small_star(_large_star(edges_df, unconverged)).distinct()
        )
    return edges_df.selectExpr("high AS node", "low AS root")
