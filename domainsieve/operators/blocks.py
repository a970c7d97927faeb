"""Block-partitioned edges that can be joined to target values without reshuffling edges or collecting to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

BLOCK_COLUMN = "_block"
BLOCK_EDGES_SETTING = "spark.domainsieve.blockEdges"
DEFAULT_BLOCK_EDGES = 4_000_000


def get_edges_per_block(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_EDGES_SETTING, str(DEFAULT_BLOCK_EDGES)))


class EdgeBlocks:
    """Context manager that caches approximately ``count`` edges in blocks, hash-partitioned by ``owner_column``.

    Each target's value is shuffled once per block that references it, rather than once per edge. Grouping by ``key``
    (the block and owner columns) needs no shuffle. The block count is the smallest that uses all cores and respects
    the block size. Workloads that need less memory per edge than joins and aggregations can increase the block size
    with ``size_factor``.
    """

    def __init__(
        self,
        edges_df: DataFrame,
        owner_column: str,
        target_columns: Sequence[str],
        count: int,
        size_factor: int = 1,
    ):
        spark = edges_df.sparkSession
        self.key = [BLOCK_COLUMN, owner_column]
        self._owner = owner_column
        self._target = list(target_columns)
        self.count = max(
            spark.sparkContext.defaultParallelism,
            -(-count // (size_factor * get_edges_per_block(spark))),
        )
        self._hashable_rows = self.count * get_edges_per_block(spark)
        self.edges = self.placed(edges_df).sortWithinPartitions(owner_column).persist()
        self._routes = self.by_target(
            self.edges.select(BLOCK_COLUMN, *target_columns).distinct()
        ).persist()
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        self._route_count = self._routes.count()

    def __enter__(self) -> EdgeBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._routes.unpersist()
        self.edges.unpersist()

    def placed(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the edges by assigning each row to its owner's block."""
        block_id = pmod(xxhash64(self._owner), lit(self.count)).cast("int")
        return df.withColumn(BLOCK_COLUMN, block_id).repartitionById(
            self.count, BLOCK_COLUMN
        )

    def by_target(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by target to match the routing table used by ``with_targets``."""
        return df.repartition(self.count, *self._target)

    def joinable(self, df: DataFrame, count: int) -> DataFrame:
        """Hint a shuffle hash join if ``count`` block-partitioned rows fit in memory, otherwise a sort-merge join."""
        return df.hint("shuffle_hash" if count <= self._hashable_rows else "merge")

    def with_targets(self, values_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the edges to ``values_df`` by target. It must have at most one row per target."""
        replicated_df = self._routes.join(
            values_df.hint("shuffle_hash"), self._target
        ).repartitionById(self.count, BLOCK_COLUMN)
        return self.edges.join(
            self.joinable(replicated_df, self._route_count),
            [BLOCK_COLUMN, *self._target],
            how,
        )

    def with_owners(self, values_df: DataFrame) -> DataFrame:
        """Join the edges to ``values_df`` by owner. It must come from ``placed`` or be grouped by ``key``."""
        return self.edges.join(values_df.hint("shuffle_hash"), self.key)
