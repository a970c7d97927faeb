"""Sessionization of the request stream by subscriber.

Spark's ``session_window`` requires a watermark, which drops late data, and sends all of a subscriber's hits to one
task. This module instead groups hits into time buckets as wide as the session gap. A subscriber's hits in one bucket
always belong to the same session, so sessionization needs at most one row per bucket regardless of skew, and hits
are assigned to sessions with an equi-join on the bucket.

Unless a subscriber has too many hits for one task, the batch and the stored rows it needs are repartitioned by
subscriber once, and these steps run without further shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, when

from domainsieve.functions.months import time_bucket
from domainsieve.functions.nulls import all_not_null
from domainsieve.operators.joins import likely_matches, lookup_join
from domainsieve.operators.snapshots import (
    PRESERVE_PARTITIONING_SETTINGS,
    materialize,
    snapshot,
)
from domainsieve.session import session_settings
from domainsieve.sources.frames import union_all
from domainsieve.sources.schemas import BIGINT, TEXT, TIMESTAMP, schema
from domainsieve.sources.store import StoredTable
from domainsieve.streaming.base import StreamJob
from domainsieve.streaming.state import utc_day_string, hit_table, flag_new_hits

SESSION_GAP_SECONDS = 30 * 60
# Skew threshold: a subscriber with more hits than this in one batch is processed across multiple tasks.
BUSY_HITS = 1_000_000

_HITS_PER_PARTITION = 600_000
_DAY_SECONDS = 86400
# Partition for sessions longer than a day, such as gateway sessions.
_LONG_PARTITION = "long"
_HIT_COLUMNS = ("id", "domainname", "visit_ts")
_SESSION_COLUMNS = ("id", "session_start", "session_end", "hits", "domains")
_CHANGELOG_SCHEMA = schema(
    id=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    hits=BIGINT,
    domains=BIGINT,
    day=TEXT,
    sign=BIGINT,
)


def _resolve_current_sessions(signed: DataFrame) -> DataFrame:
    """Collapse the session changelog. A row with a negative ``sign`` retracts a superseded session."""
    return (
        signed.groupBy(*_SESSION_COLUMNS, "day")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _find_changed_intervals(
    new_hits: DataFrame, sessions: DataFrame, gap: int
) -> DataFrame:
    """Return the time buckets of ``new_hits`` and the ``sessions`` they merge with, tagged by new session ``number``."""
    buckets = new_hits.groupBy("id", time_bucket("visit_ts", gap).alias("slot")).agg(
        expr("min(visit_ts) AS session_start"),
        expr("max(visit_ts) AS session_end"),
        expr("count(*) AS hits"),
    )
    window_spec = "PARTITION BY id ORDER BY session_start, session_end"
    prev_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        union_all([buckets, sessions])
        .selectExpr(
            "*",
            f"unix_micros(session_start) - unix_micros({prev_end}) > {gap * 1_000_000:d}L AS after_gap",
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS number")
        .selectExpr("*", "count(slot) OVER (PARTITION BY id, number) AS new_slots")
        .filter("new_slots > 0")
        .select(*_CHANGELOG_SCHEMA.names, "number")
    )


def _session_domains(
    intervals: DataFrame, hits: DataFrame, gap: int, in_place: bool
) -> DataFrame:
    """Return the first hit per new session and domain, flagging pairs that already have a hit in the long partition."""
    is_long = expr(
        f"unix_micros(session_end) - unix_micros(session_start) > {_DAY_SECONDS * 1_000_000}L"
    )
    buckets = explode(
        sequence(time_bucket("session_start", gap), time_bucket("session_end", gap))
    )
    sessions = (
        intervals.groupBy("id", "number")
        .agg(
            *map(
                expr,
                (
                    "min(session_start) AS session_start",
                    "max(session_end) AS session_end",
                    "sum(hits) hits",
                ),
            )
        )
        .select(
            *_SESSION_COLUMNS[:4],
            when(is_long, _LONG_PARTITION)
            .otherwise(utc_day_string("session_end"))
            .alias("day"),
        )
    )
    bucketed_hits = hits.select(
        *_HIT_COLUMNS,
        (col("day") == _LONG_PARTITION).alias("is_noted"),
        time_bucket("visit_ts", gap).alias("slot"),
    )
    session_buckets = sessions.withColumn("slot", buckets)
    join_keys = ["id", "slot"]
    joined_df = (
        session_buckets.join(bucketed_hits.hint("merge"), join_keys)
        if in_place
        else lookup_join(bucketed_hits, snapshot(session_buckets), join_keys)
    )
    return joined_df.groupBy(*sessions.columns, "domainname").agg(
        expr("min(visit_ts) AS visit_ts"), expr("bool_or(is_noted) AS is_noted")
    )


class SessionStream(StreamJob):
    """Sessionizes the ``visits`` stream into a table partitioned by session end date.

    Hits are also stored, because a late hit can merge two sessions and their distinct domains must then be recounted.
    Sessions longer than a day use a separate partition with one hit per domain, so extending them scans no old days.
    """

    def __init__(
        self, visits: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(
            visits.filter(all_not_null(*_HIT_COLUMNS)).select(*_HIT_COLUMNS), folder
        )
        self._gap = gap_seconds
        self._hits = hit_table(self.store)
        self._sessions = StoredTable(
            self.store, "sessions", _CHANGELOG_SCHEMA, "day", _resolve_current_sessions
        )

    def add_batch(self, batch_df: DataFrame) -> None:
        """Store the batch's new hits and upsert the affected sessions."""
        spark = batch_df.sparkSession
        total_hits, max_hits = (
            batch_df.groupBy("id")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        if max_hits > BUSY_HITS:
            self._merge(batch_df, lambda df: df, in_place=False)
            return
        # Each partition writes one file per day, so scale the partition count with the batch size.
        num_partitions = 2 + total_hits // _HITS_PER_PARTITION
        with session_settings(spark, PRESERVE_PARTITIONING_SETTINGS):
            self._merge(
                batch_df, lambda df: df.repartition(num_partitions, "id"), in_place=True
            )

    def result(self) -> DataFrame:
        return self._sessions.read().select(*_SESSION_COLUMNS)

    def _merge(
        self,
        batch_df: DataFrame,
        repartition: Callable[[DataFrame], DataFrame],
        in_place: bool,
    ) -> None:
        flagged_hits, days = flag_new_hits(
            self._hits, batch_df, _HIT_COLUMNS, repartition
        )
        new_hits = flagged_hits.filter("is_new").drop("is_new")
        changelog = self._sessions.appended(
            [*self._days_within_reach(days), _LONG_PARTITION]
        )
        candidate_sessions = _resolve_current_sessions(
            repartition(likely_matches(changelog, new_hits, ["id"]))
        )
        intervals = materialize(
            _find_changed_intervals(new_hits, candidate_sessions, self._gap)
        )
        retractions = intervals.filter("sign = 1").withColumn("sign", lit(-1))

        start_day = when(col("day") != _LONG_PARTITION, utc_day_string("session_start"))
        affected_days = (
            retractions.select(explode(array("day", start_day))).distinct().collect()
        )
        existing_hits = likely_matches(
            self._hits.read(day for (day,) in affected_days), retractions, ["id"]
        )
        hits = new_hits.unionByName(repartition(existing_hits))
        domains = materialize(_session_domains(intervals, hits, self._gap, in_place))
        new_sessions = domains.groupBy(*_SESSION_COLUMNS[:4], "day").agg(
            expr("count(*) AS domains"), expr("1 AS sign")
        )
        self._hits.append(
            union_all(
                [
                    new_hits,
                    domains.filter((col("day") == _LONG_PARTITION) & ~col("is_noted")),
                ]
            )
        )
        self._sessions.append(union_all([retractions, new_sessions]))

    def _days_within_reach(self, days: list[str]) -> set[str]:
        """Return the possible end dates of sessions (up to a day long) that a hit on one of ``days`` could join."""
        gap_days = -(-self._gap // _DAY_SECONDS)
        return {
            str(date.fromisoformat(day) + timedelta(offset))
            for day in days
            for offset in range(-gap_days, gap_days + 2)
        }
