"""Replay visits against the graded domains to simulate ad triggers under a frequency cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, unix_micros

from domainsieve.analytics.targeting import select_target_domains
from domainsieve.functions.months import shifted_month, utc_month
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.grading import load_or_compute_grades
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import Snapshot, materialize, snapshot
from domainsieve.sources.frames import union_all

# Skew threshold: above this many hits, a subscriber's timestamps are never collected into a single row.
BUSY_HITS = 100_000


def get_target_domain_hits(domain_visits: DataFrame, domains: DataFrame) -> DataFrame:
    """Return distinct visits to the target domains of the calendar month (UTC) preceding each visit."""
    active_domains = snapshot(domains.withColumn("month", shifted_month(1)))
    visits = domain_visits.filter(all_not_null("id", "domainname", "visit_ts"))
    visits_with_month = visits.select(
        "id", "domainname", "visit_ts", utc_month("visit_ts").alias("month")
    )
    return (
        lookup_join(visits_with_month, active_domains, ["month", "domainname"])
        .drop("month")
        .distinct()
    )


def _cap_triggers_by_scan(hits: DataFrame, cooldown_us: int) -> DataFrame:
    merge_sql = f"(fired, at) -> if(at < try_element_at(fired, -1) + {cooldown_us}L, fired, fired || array(at))"
    trigger_times = expr(
        f"aggregate(sort_array(collect_set(at)), CAST(array() AS array<bigint>), {merge_sql}) AS fired"
    )
    return (
        hits.groupBy("id")
        .agg(trigger_times)
        .select("id", explode("fired").alias("fired"))
    )


def _cap_triggers_iteratively(hits: DataFrame, cooldown_us: int) -> list[DataFrame]:
    """Compute the same triggers as ``_cap_triggers_by_scan`` using one distributed min aggregation per trigger."""
    batches: list[Snapshot] = []
    remaining_hits = hits = materialize(hits.select("id", "at"))
    while (
        next_triggers := snapshot(
            remaining_hits.groupBy("id").agg(F.min("at").alias("fired"))
        )
    ).count:
        batches.append(next_triggers)
        remaining_hits = lookup_join(hits, next_triggers, ["id"]).filter(
            col("at") >= col("fired") + cooldown_us
        )
    return [batch.rows for batch in batches]


def apply_frequency_cap(
    hits: DataFrame, cooldown_hours: float = 168, busy_hits: int = BUSY_HITS
) -> DataFrame:
    """Return the target domain hits that trigger an ad, each with the count of hits ``suppressed`` in its cooldown.

    Ties on timestamp are broken by best grade, then by ascending domain name.
    """
    if (cooldown_us := round(cooldown_hours * 3600e6)) <= 0:
        raise ValueError("the pause must be positive")
    hits = materialize(hits.withColumn("at", unix_micros("visit_ts")))
    skewed_ids = snapshot(
        hits.groupBy("id").count().filter(col("count") > busy_hits).select("id")
    )
    trigger_dfs = [
        _cap_triggers_by_scan(
            lookup_join(hits, skewed_ids, ["id"], "left_anti"), cooldown_us
        )
    ]
    if skewed_ids.count:
        trigger_dfs += _cap_triggers_iteratively(
            lookup_join(hits, skewed_ids, ["id"]), cooldown_us
        )
    periods = expr(
        f"explode(sequence(fired div {cooldown_us}L, (fired + {cooldown_us - 1}L) div {cooldown_us}L))"
    )
    cooldowns = union_all(trigger_dfs).withColumn("period", periods)
    return (
        split_join(
            hits.withColumn("period", expr(f"at div {cooldown_us}L")),
            cooldowns,
            ["id", "period"],
        )
        .filter((col("at") - col("fired")).between(0, cooldown_us - 1))
        .groupBy("id", "fired")
        .agg(
            expr("min(struct(visit_ts, risk_group, domainname, segment)) AS hit"),
            expr("count(*) AS hits"),
        )
        .selectExpr(
            "id",
            "hit.visit_ts",
            "hit.domainname",
            "hit.segment",
            "hit.risk_group",
            "hits - 1 AS suppressed",
        )
    )


def visit_trigger_replay(
    spark: SparkSession, data_dir: str | QuerySource, cooldown_hours: float = 168
) -> DataFrame:
    """List the ads that the next month's visits to target domains would trigger, at most one per cooldown."""
    source = QuerySource.of(spark, data_dir)
    return apply_frequency_cap(
        get_target_domain_hits(
            source.raw["domain_visits"],
            select_target_domains(load_or_compute_grades(source)),
        ),
        cooldown_hours,
    )
