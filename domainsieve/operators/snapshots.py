"""Materialize DataFrames as reliable checkpoints that survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from domainsieve.session import session_settings
from domainsieve.sources.scratch import ensure_checkpoint_dir

_FIELD_BYTES = 8
# Checkpointing an adaptive plan loses its output partitioning, and joins ignore partitioning on a subset of their keys.
PRESERVE_PARTITIONING_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage. Later actions read from the checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that later joins and aggregations on its partition keys avoid a shuffle."""
    with session_settings(df.sparkSession, PRESERVE_PARTITIONING_SETTINGS):
        return materialize(df)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with size statistics that operators use to choose an execution strategy."""

    rows: DataFrame
    count: int
    size_bytes: int

    def part(self, df: DataFrame) -> Snapshot:
        """Wrap ``df``, a subset of this snapshot, reusing the original statistics as upper bounds."""
        return replace(self, rows=df)


def _value_bytes(name: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"{_FIELD_BYTES}L + coalesce(octet_length(`{name}`), 0)"
    if "<" in dtype:
        return f"{_FIELD_BYTES}L * (1 + coalesce(octet_length(string(`{name}`)), 0))"
    return f"{_FIELD_BYTES}L"


def snapshot(df: DataFrame) -> Snapshot:
    """Materialize ``df`` and collect its row count and estimated size in the same pass."""
    row_bytes = " + ".join(_value_bytes(name, dtype) for name, dtype in df.dtypes)
    observation = Observation()
    checkpointed = materialize(
        df.observe(
            observation, expr("count(*) AS n"), expr(f"sum({row_bytes}) AS size")
        )
    )
    metrics = observation.get
    return Snapshot(checkpointed, metrics["n"], metrics["size"] or 0)


def snapshot_with_months(df: DataFrame) -> tuple[Snapshot, list[str]]:
    """Return a snapshot of ``df`` and its distinct months in ascending order, collected in the same pass."""
    observation = Observation()
    table = snapshot(df.observe(observation, expr("collect_set(month) AS months")))
    return table, sorted(observation.get["months"])
