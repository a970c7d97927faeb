"""Lookalike model that scores subscribers outside a segment by how likely they are to join it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    map_values,
    try_element_at,
    when,
)

from domainsieve.analytics.graphs import segment_groups
from domainsieve.functions.bits import bit_mask
from domainsieve.functions.months import month_index, shift_month
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.matching import RuleMatcher
from domainsieve.models.common import fit_probability, latest_month
from domainsieve.operators.blocks import BLOCK_COLUMN, EdgeBlocks
from domainsieve.operators.joins import replicated_join
from domainsieve.operators.snapshots import (
    Snapshot,
    materialize,
    materialize_preserving_partitioning,
    snapshot,
)
from domainsieve.sources.frames import empty_frame, union_all
from domainsieve.sources.schemas import BOOLEAN, DOUBLE, TEXT, schema

LOOKALIKES_SCHEMA = schema(segment=TEXT, id=TEXT, joined=BOOLEAN, score=DOUBLE)
# Pseudo-count of visitors used to smooth a domain's membership rate towards the overall rate.
PRIOR_VISITORS = 10

_FEATURES = (
    "log(base)",
    "affinity",
    "log1p(domains)",
    "log1p(recent_domains)",
    "log1p(memberships)",
)


def _browsing_before(domain_visits_df: DataFrame, cutoffs: Sequence[str]) -> Snapshot:
    """Return the distinct ``(id, domainname)`` pairs seen before each ``cutoff`` month.

    ``recent`` flags the pairs seen in the month immediately before the cutoff.
    """
    last_seen_exprs = (
        F.max(when(col("month") < cutoff, month_index())).alias(cutoff)
        for cutoff in cutoffs
    )
    history_df = domain_visits_df.filter(
        all_not_null("id") & (col("month") < max(cutoffs))
    )
    return snapshot(
        history_df.groupBy("id", "domainname")
        .agg(*last_seen_exprs)
        .unpivot(["id", "domainname"], list(cutoffs), "cutoff", "last_seen")
        .filter(all_not_null("last_seen"))
        .withColumn("recent", month_index("cutoff") - col("last_seen") == 1)
        .drop("last_seen")
    )


def _first_segment_months(segment_visits_df: DataFrame) -> DataFrame:
    """Return an ``entered`` map per subscriber, from each of their segments to the index of their first month in it."""
    return (
        segment_visits_df.filter(all_not_null("id", "segment"))
        .groupBy("id", "segment")
        .agg(F.min(month_index()).alias("first"))
        .groupBy("id")
        .agg(expr("map_from_entries(collect_list(struct(segment, first))) AS entered"))
    )


def _subscriber_activity(
    browsing: EdgeBlocks, first_months_df: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Aggregate subscriber activity before each cutoff, with ``member_of`` and ``joining`` as segment bitmasks."""
    cutoff = col("cutoff_index")
    first_months = [try_element_at("entered", lit(segment)) for segment in segments]
    prior_memberships = F.filter(
        map_values("entered"), lambda first_month: first_month < cutoff
    )
    membership_columns = {
        "memberships": coalesce(array_size(prior_memberships), lit(0)),
        "member_of": bit_mask(first_month < cutoff for first_month in first_months),
        "joining": bit_mask(first_month == cutoff for first_month in first_months),
    }
    return (
        browsing.edges.groupBy(*browsing.key, "cutoff")
        .agg(expr("count(*) AS domains"), expr("count_if(recent) AS recent_domains"))
        .join(browsing.placed(first_months_df).hint("merge"), browsing.key, "left")
        .withColumn("cutoff_index", month_index("cutoff"))
        .withColumns(membership_columns)
        .drop("entered", "cutoff_index")
    )


def _compute_affinities(
    browsing: EdgeBlocks, subscribers_df: DataFrame, base_rates: Snapshot, bits: range
) -> DataFrame:
    """Compute each subscriber's affinity per segment: the mean log lift in membership across their visited domains."""
    member_count_exprs = (
        expr(f"sum(getbit(member_of, {i})) AS members_{i}") for i in bits
    )
    domain_counts_df = (
        browsing.edges.filter(all_not_null("domainname"))
        .join(subscribers_df.hint("shuffle_hash"), [*browsing.key, "cutoff"])
        .groupBy("cutoff", "domainname")
        .agg(expr(f"count(*) - 1 + {PRIOR_VISITORS} AS others"), *member_count_exprs)
    )
    lift_exprs = (
        f"log((members_{i} / base_{i} + {PRIOR_VISITORS}) / others) AS lift_{i}"
        for i in bits
    )
    lifts_df = replicated_join(domain_counts_df, base_rates, ["cutoff"]).selectExpr(
        "cutoff", "domainname", *lift_exprs
    )
    return (
        browsing.with_targets(lifts_df, "left")
        .groupBy(*browsing.key, "cutoff")
        .agg(*(expr(f"coalesce(avg(lift_{i}), 0) AS affinity_{i}") for i in bits))
    )


def build_candidate_features(
    browsing: EdgeBlocks, first_months_df: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Build features and a ``joined`` label per cutoff month, segment and prior visitor not yet in that segment.

    ``base`` is the segment's membership rate across all subscribers.
    """
    bits = range(len(segments))
    subscribers_df = materialize_preserving_partitioning(
        _subscriber_activity(browsing, first_months_df, segments)
    )
    base_rate_exprs = (
        expr(f"(sum(getbit(member_of, {i})) + 1) / (count(*) + 2) AS base_{i}")
        for i in bits
    )
    base_rates = snapshot(subscribers_df.groupBy("cutoff").agg(*base_rate_exprs))
    affinities_df = _compute_affinities(browsing, subscribers_df, base_rates, bits)
    profiles_df = affinities_df.join(
        subscribers_df.hint("shuffle_hash"), [*browsing.key, "cutoff"]
    ).drop(BLOCK_COLUMN)
    segment_structs = (
        expr(f"struct({i} AS bit, base_{i} AS base, affinity_{i} AS affinity)")
        for i in bits
    )
    return (
        replicated_join(materialize(profiles_df), base_rates, ["cutoff"])
        .select(
            *subscribers_df.drop(BLOCK_COLUMN).columns, inline(array(*segment_structs))
        )
        .filter("getbit(member_of, bit) = 0")
        .withColumns(
            {
                "segment": get(lit(list(segments)), "bit"),
                "joined": expr("getbit(joining, bit) = 1"),
            }
        )
    )


def score_lookalikes(
    domain_visits_df: DataFrame, segment_visits_df: DataFrame, month: str | None
) -> DataFrame:
    """Score prior visitors outside each segment by their probability of joining in ``month``, and flag those who did.

    The model is trained on the previous month's outcomes. Without such examples, the score falls back to raw affinity.
    """
    first_months_df = materialize(
        _first_segment_months(segment_visits_df.filter(col("month") <= month))
    )
    memberships_df = first_months_df.select(
        explode("entered").alias("segment", "first"), lit(month).alias("month")
    )
    groups = segment_groups(memberships_df.filter(col("first") < month_index()))
    if not groups:
        return empty_frame(segment_visits_df.sparkSession, LOOKALIKES_SCHEMA)
    browsing = _browsing_before(domain_visits_df, [shift_month(month, -1), month])
    with EdgeBlocks(
        browsing.rows, "id", ["cutoff", "domainname"], browsing.count
    ) as blocks:
        candidates_df = union_all(
            build_candidate_features(blocks, first_months_df, segments)
            for segments in groups
        )
    is_target_month = col("cutoff") == month
    probability = fit_probability(
        candidates_df.filter(~is_target_month), _FEATURES, "joined", penalty=1e-4
    )
    score = col("affinity") if probability is None else probability
    return candidates_df.filter(is_target_month).select(
        "segment", "id", "joined", score.alias("score")
    )


def segment_lookalikes(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Score each segment's lookalikes for the latest month that has rules, using only earlier months."""
    source = QuerySource.of(spark, data_dir)
    matcher = RuleMatcher(source.inputs)
    return score_lookalikes(
        source.inputs["domain_visits"],
        matcher.all_matches(),
        latest_month(matcher.rules),
    )
