"""Maintain the current hit count per domain and month by upserting batches that may restate earlier counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from domainsieve.functions.months import utc_month
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.context import QuerySource
from domainsieve.sources.inputs import collect_months
from domainsieve.sources.schemas import BIGINT, BOOLEAN, TEXT, TIMESTAMP, schema
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.store import Store, StoredTable

CURRENT_HITS_SCHEMA = schema(
    month=TEXT,
    domainname=TEXT,
    session_hit_cnt=BIGINT,
    loaded_at=TIMESTAMP,
    restated=BOOLEAN,
)


def _filter_valid_hits(hits: DataFrame) -> DataFrame:
    valid_hits = hits.filter(all_not_null("domainname", "session_hit_cnt"))
    return valid_hits.selectExpr(
        "month", "domainname", "session_hit_cnt", "loaded_at", "false AS restated"
    )


class CurrentHits:
    """Table of the latest hit counts, with ties broken by larger count. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(Store(spark, path), "counts", CURRENT_HITS_SCHEMA)

    def merge(self, batch: DataFrame) -> None:
        """Upsert one batch of hit counts, rewriting only the affected month partitions."""
        updates = _filter_valid_hits(batch)
        self._merge(updates, collect_months(updates))

    def merge_history(self, hits: DataFrame) -> None:
        """Backfill hit counts in one batch per calendar month of ``loaded_at``. Each batch's scan is pruned."""
        updates = _filter_valid_hits(hits)
        agg_exprs = (
            unix_micros(F.min("loaded_at")),
            unix_micros(F.max("loaded_at")),
            collect_set("month"),
        )
        for _, start, end, months in sorted(
            updates.groupBy(utc_month("loaded_at")).agg(*agg_exprs).collect()
        ):
            in_batch = col("loaded_at").between(
                timestamp_micros(lit(start)), timestamp_micros(lit(end))
            )
            self._merge(updates.filter(in_batch & col("month").isin(*months)), months)

    def _merge(self, updates: DataFrame, months: Sequence[str]) -> None:
        merged = (
            self.table.read(months)
            .unionByName(updates)
            .groupBy("domainname", "month")
            .agg(
                expr("max(struct(loaded_at, session_hit_cnt)) AS latest"),
                expr(
                    "bool_or(restated) OR min(session_hit_cnt) != max(session_hit_cnt) AS restated"
                ),
            )
        )
        self.table.rewrite(merged.selectExpr("*", "latest.*"), months)


def domain_hits_upsert(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Upsert all hit counts into a new table, batch by batch, and return it."""
    current_hits = CurrentHits(spark, new_scratch_path(spark, "current-hits"))
    current_hits.merge_history(QuerySource.of(spark, data_dir).inputs["domain_hits"])
    return current_hits.table.read()
