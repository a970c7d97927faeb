"""Frequent itemset mining, with measures summed over the baskets that contain each itemset.

Itemsets grow by one item per pass, as in Apriori (Agrawal and Srikant, VLDB 1994). Only frequent itemsets are
extended, so even a basket containing every item generates just the candidates rather than all of its subsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit, posexplode, sort_array

from domainsieve.functions.funnel import sum_columns
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import Snapshot, materialize, snapshot
from domainsieve.sources.frames import union_all


def find_frequent_itemsets(
    df: DataFrame,
    group_by: Sequence[str],
    basket_column: str,
    item_column: str,
    measures: Sequence[str],
    min_support: Column,
) -> DataFrame:
    """Return each group's frequent itemsets as sorted ``items``, with the ``baskets`` count and summed ``measures``.

    ``df`` must be materialized, with one row per basket and item and the basket's ``measures`` repeated on each row.
    ``min_support`` is the minimum number of baskets and may reference the ``group_by`` columns.
    """
    key = [*group_by, "items"]
    agg_columns = ["baskets", *measures]

    def aggregate_frequent(candidates_df: DataFrame) -> Snapshot:
        return snapshot(
            candidates_df.groupBy(*key)
            .agg(*sum_columns(*agg_columns))
            .filter(col("baskets") >= min_support)
        )

    def prune_candidates(candidates_df: DataFrame, level: Snapshot) -> DataFrame:
        return lookup_join(
            candidates_df, level.part(level.rows.select(*key)), key, "left_semi"
        )

    def extend_itemsets(prefixes_df: DataFrame) -> DataFrame:
        return prefixes_df.select(
            "*", posexplode("rest").alias("place", "added")
        ).selectExpr(
            *group_by,
            "array_append(items, added) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            *agg_columns,
        )

    singletons_df = df.withColumns({"items": array(item_column), "baskets": lit(1)})
    levels = [aggregate_frequent(singletons_df)]
    sorted_items = sort_array(collect_list(item_column)).alias("rest")
    baskets_df = (
        prune_candidates(singletons_df, levels[0])
        .groupBy(*group_by, basket_column, *agg_columns)
        .agg(sorted_items)
    )
    distinct_baskets_df = baskets_df.groupBy(*group_by, "rest").agg(
        *sum_columns(*agg_columns)
    )
    prefixes_df = materialize(
        extend_itemsets(distinct_baskets_df.withColumn("items", F.slice("rest", 1, 0)))
    )
    while (level := aggregate_frequent(extend_itemsets(prefixes_df))).count:
        levels.append(level)
        prefixes_df = materialize(
            prune_candidates(extend_itemsets(prefixes_df), level).filter(
                "size(rest) > 0"
            )
        )
    return union_all(level.rows for level in levels)
