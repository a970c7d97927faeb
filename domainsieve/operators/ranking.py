"""Exact ranks and ntiles for groups of any size.

A window function sorts each group in a single task. This module first range-partitions each group into buckets, using
sampled rows as boundaries. A row's rank is its row number within its bucket plus the sizes of the preceding buckets,
so the result does not depend on the sample. Boundaries include the tie-breaker columns, so even a heavily skewed value
is spread over many buckets. When only a few ranks are needed, as for ntiles and quartiles, only the buckets that
contain them are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    inline,
    lit,
    ntile,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import Snapshot, snapshot

TASK_ROWS_SETTING = "spark.domainsieve.taskRows"
DEFAULT_TASK_ROWS = 100_000
_BUCKET_KEYS = ("_group", "_bucket")


def fits_single_task(table: Snapshot) -> bool:
    """Return whether the table's row count is small enough to process each group in a single task."""
    return table.count <= int(
        table.rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )


def bucket_count(rows: int) -> int:
    """Return the number of buckets for a row count. Bucket count and size both grow with its square root."""
    return 100 + isqrt(rows) // 8


def _binary_search(
    rows: DataFrame, searches: Mapping[str, tuple[str, Column]], max_length: int
) -> DataFrame:
    """Add one column per search with the number of elements in a sorted array that are <= the target value.

    Elements beyond ``max_length`` may not be counted.
    """
    input_columns = rows.columns
    targets = {f"{name}_item": target for name, (_, target) in searches.items()}
    rows = rows.withColumns(dict.fromkeys(searches, lit(0)) | targets)
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        step_sql = "{0} + if(get({1}, {0} + {2} - 1) <= {0}_item, {2}, 0)".format
        rows = rows.withColumns(
            {
                name: expr(step_sql(name, array, step))
                for name, (array, _) in searches.items()
            }
        )
    # Spark traces filters and join keys back through projections, doubling the expression size at every search step.
    # The generator acts as an optimization barrier.
    return rows.select(*input_columns, inline(F.array(struct(*searches))))


def _bucket_sizes(rows: DataFrame) -> DataFrame:
    """Return each bucket's row count (``_size``), offset in its group (``_before``) and group size (``group_rows``)."""
    return (
        rows.groupBy(*_BUCKET_KEYS)
        .agg(expr("count(*) AS _size"))
        .selectExpr(
            "*",
            "sum(_size) OVER (PARTITION BY _group ORDER BY _bucket) - _size AS _before",
            "sum(_size) OVER (PARTITION BY _group) AS group_rows",
        )
    )


class Ranking:
    """Rank ``rows`` within each ``by`` group, adding ``rank`` and the group size, ``group_rows``.

    Ranks start at 1 and ascend by ``order``, nulls first. The ``order`` key must be unique within a group. ``rows`` is
    scanned three times, so it should be materialized. ``max_group_size`` is an upper bound on the rows per group.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        max_group_size: int,
    ):
        self._columns = rows.columns
        # The hash provides a cheap leading sort key that distinguishes buckets.
        self._bucket = Window.partitionBy(xxhash64("_bucket", *by), "_bucket", *by)
        self._rank = (
            zeroifnull("_before") + row_number().over(self._bucket.orderBy(*order))
        ).alias("rank")

        grouped = rows.withColumn("_group", struct(*by))
        sort_key = struct(*order)
        num_buckets = bucket_count(max_group_size)
        sampled = grouped.sample(
            fraction=num_buckets / max(max_group_size, num_buckets), seed=0
        )
        boundaries = snapshot(
            sampled.groupBy("_group").agg(
                sort_array(collect_list(sort_key)).alias("_cuts")
            )
        )
        with_boundaries = lookup_join(grouped, boundaries, ["_group"], "left")
        self._rows = _binary_search(
            with_boundaries, {"_bucket": ("_cuts", sort_key)}, 3 * num_buckets // 2
        )

    def all_rows(self) -> DataFrame:
        """Rank all rows. Groups without boundaries are not pre-counted, so any number of small groups is supported."""
        buckets = snapshot(_bucket_sizes(self._rows.filter("_cuts IS NOT NULL")))
        group_rows = coalesce("group_rows", count("*").over(self._bucket)).alias(
            "group_rows"
        )
        return lookup_join(self._rows, buckets, _BUCKET_KEYS, "left").select(
            *self._columns, self._rank, group_rows
        )

    def rows_at(self, ranks: Column) -> DataFrame:
        """Return the rows whose rank is in ``ranks``, an array expression over ``group_rows``."""
        contains_rank = exists(
            ranks, lambda rank: (rank - col("_before")).between(1, col("_size"))
        )
        buckets = snapshot(_bucket_sizes(self._rows).filter(contains_rank))
        ranked = lookup_join(self._rows, buckets, _BUCKET_KEYS).select(
            *self._columns, self._rank, "group_rows"
        )
        return ranked.filter(array_contains(ranks, col("rank")))


def ntile_from_rank(tiles: int) -> Column:
    """Compute ``ntile(tiles)`` from ``rank`` and ``group_rows``. Remainder rows go to the first tiles, one per tile."""
    size = f"(group_rows div {tiles:d})"
    extra = f"(group_rows % {tiles:d})"
    return expr(
        f"int(1 + if(rank <= {extra} * ({size} + 1), (rank - 1) div ({size} + 1), (rank - 1 - {extra}) div {size}))"
    )


def _ntile_start_ranks(tiles: int) -> Column:
    """Return an array of the first rank in each tile."""
    start_rank = (
        f"1 + t * (group_rows div {tiles:d}) + least(t, group_rows % {tiles:d})"
    )
    return expr(f"transform(sequence(0, {tiles - 1:d}), t -> {start_rank})")


def with_ntiles(
    rows: DataFrame,
    metrics: Sequence[str],
    key: Sequence[str],
    by: Sequence[str] = (),
    tiles: int = 10,
) -> DataFrame:
    """Add ``<metric>_ntile`` for each metric, computed within each ``by`` group in ascending order, nulls first.

    ``key`` must be unique within a group and breaks ties. To avoid a full shuffle of a large table, the tile
    boundaries are computed for all metrics at once and each row is compared against them.
    """
    table = snapshot(rows)
    if by and fits_single_task(table):
        window = Window.partitionBy(*by)
        return table.rows.withColumns(
            {f"{m}_ntile": ntile(tiles).over(window.orderBy(m, *key)) for m in metrics}
        )

    values = table.rows.unpivot([*by, *key], list(metrics), "metric", "value")
    boundaries = Ranking(values, [*by, "metric"], ["value", *key], table.count).rows_at(
        _ntile_start_ranks(tiles)
    )
    group = struct(*by).alias("_group")
    start = struct("value", *key)
    starts = (
        sort_array(collect_list(when(col("metric") == m, start))).alias(f"{m}_starts")
        for m in metrics
    )

    joined = lookup_join(
        table.rows.select("*", group),
        snapshot(boundaries.groupBy(group).agg(*starts)),
        ["_group"],
    )
    dtype = values.schema["value"].dataType
    searches = {
        f"{m}_ntile": (f"{m}_starts", struct(col(m).cast(dtype).alias("value"), *key))
        for m in metrics
    }
    return _binary_search(joined, searches, tiles).select(*rows.columns, *searches)
