"""Helpers for reading corpus tables, deduplicating rows by key and managing intermediate tables."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json, xxhash64

from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import Snapshot, snapshot
from domainsieve.session import session_settings
from domainsieve.sources.scratch import new_scratch_path

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # This rule abandons running stages, whose tasks would then wait minutes for shuffles that have been cleaned up.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
    # Use a shuffled hash join, which avoids a sort, when every build-side partition is below this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}
_TASK_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def snapshot_coalesced(rows: DataFrame) -> Snapshot:
    """Snapshot ``rows`` and coalesce the result to a partition count based on its size."""
    table = snapshot(rows)
    return replace(table, rows=table.rows.coalesce(2 + table.size_bytes // _TASK_BYTES))


def pack_row_struct(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key and pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(key, struct("*").alias("row"))


def exclude_ids(rows: DataFrame, ids: Snapshot, key: str = "doc_id") -> DataFrame:
    """Anti-join ``rows`` against ``ids`` on ``key``, preserving all columns."""
    packed_df = pack_row_struct(rows, key).withColumn(
        key, col(key).cast(ids.rows.schema[key].dataType)
    )
    return lookup_join(packed_df, ids, [key], "left_anti").select("row.*")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per id, keeping the row with the greatest ``order_col`` value and dropping null ids.

    Only the ids are shuffled to detect duplicates.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_ids = snapshot_coalesced(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_ids.count:
        return rows
    duplicates = lookup_join(
        pack_row_struct(rows, key), duplicate_ids, [key], "left_semi"
    )
    deduped = duplicates.groupBy(key).agg(
        max_by("row", struct(col("row")[order_col], xxhash64(to_json("row"))))
    )
    return exclude_ids(rows, duplicate_ids, key).union(
        deduped.toDF(key, "row").select("row.*")
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per id. See ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


class Workspace:
    """Context manager for intermediate Parquet tables in the shared scratch directory, which are deleted on exit.

    Within the block, Spark also deletes each job's shuffle files as soon as its result is stored, so peak disk usage is
    that of the largest step rather than the sum of all steps. Any result used after the block must be a snapshot.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._exits = ExitStack()

    def __enter__(self) -> Workspace:
        self._exits.enter_context(session_settings(self._spark, _WORKSPACE_SETTINGS))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._exits.close()
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back. Dictionary encoding is disabled because these tables are mostly hashes."""
        rows.write.option("parquet.enable.dictionary", "false").parquet(
            f"{self._folder}/{name}"
        )
        return self._spark.read.schema(rows.schema).parquet(f"{self._folder}/{name}")
