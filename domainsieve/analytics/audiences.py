"""Audience size, overlap and retention by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, theta_sketch_agg, xxhash64
from pyspark.sql.types import BinaryType

from domainsieve.functions.months import month_index
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.discovery import load_or_compute_visits
from domainsieve.operators.snapshots import materialize
from domainsieve.sources.schemas import TEXT, schema
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.tables import MonthTable

SKETCH_SCHEMA = schema(segment=TEXT, sketch=BinaryType(), month=TEXT)
# A sketch keeps 2^14 hashes (128 kB), which gives a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def get_audience_members(visits: DataFrame) -> DataFrame:
    """Return distinct ``(month, segment, id)`` rows. The segment count bounds the rows per id, so no id is a hot key."""
    return (
        visits.filter(all_not_null("id", "segment"))
        .selectExpr("month", "segment", "id")
        .distinct()
    )


def get_max_scores(universe: DataFrame) -> DataFrame:
    """Return the maximum score for each scored subscriber."""
    return (
        universe.filter(all_not_null("id"))
        .groupBy("id")
        .agg(expr("max(score) AS score"))
    )


def compute_audience_coverage(
    visits: DataFrame, facts: DataFrame, universe: DataFrame
) -> DataFrame:
    """Count the scored, contacted and untapped (scored but sent no ads) audience members per month and segment."""
    scored = universe.select("id").distinct().selectExpr("*", "true AS is_scored")
    contacted = (
        facts.filter("sent > 0")
        .select("id", "month")
        .distinct()
        .selectExpr("*", "true AS is_contacted")
    )
    return (
        get_audience_members(visits)
        .join(scored, "id", "left")
        .join(contacted, ["id", "month"], "left")
        .groupBy("month", "segment")
        .agg(
            expr("count(*) AS audience"),
            expr("count(is_scored) AS scored"),
            expr("count(is_contacted) AS contacted"),
            expr("count_if(is_scored AND is_contacted IS NULL) AS untapped"),
        )
        .selectExpr("*", "scored / audience AS scored_share")
    )


def _explode_segment_pairs(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the sorted ``segments`` array into all pairs ``(a, b)`` where ``a`` precedes ``b``."""
    exploded = df.selectExpr(
        *keep_cols, "segments", "posexplode(segments) AS (place, a)"
    )
    return exploded.selectExpr(
        *keep_cols, "a", "explode(slice(segments, place + 2, size(segments))) AS b"
    )


def compute_audience_overlap(visits: DataFrame) -> DataFrame:
    """Count shared subscribers for every pair of segments in a month, including pairs with no overlap.

    Subscribers are pre-aggregated by segment combination, so only the combinations are exploded into pairs.
    Array sizes are bounded by the number of segments defined in the rules.
    """
    combinations = materialize(
        visits.filter(all_not_null("id", "segment"))
        .groupBy("id", "month")
        .agg(expr("sort_array(collect_set(segment)) AS segments"))
        .groupBy("month", "segments")
        .agg(expr("count(*) AS ids"))
    )
    overlap_counts = (
        _explode_segment_pairs(combinations, "month", "ids")
        .groupBy("month", expr("a AS segment_a"), expr("b AS segment_b"))
        .agg(expr("sum(ids) AS shared"))
    )
    segment_sizes = (
        combinations.selectExpr("month", "explode(segments) AS segment", "ids")
        .groupBy("month", "segment")
        .agg(expr("sum(ids) AS size"))
        .groupBy("month")
        .agg(expr("sort_array(collect_list(struct(segment, size))) AS segments"))
    )
    return (
        _explode_segment_pairs(segment_sizes, "month")
        .selectExpr(
            "month",
            "a.segment AS segment_a",
            "b.segment AS segment_b",
            "a.size AS size_a",
            "b.size AS size_b",
        )
        .join(overlap_counts, ["month", "segment_a", "segment_b"], "left")
        .fillna(0, ["shared"])
        .selectExpr("*", "shared / (size_a + size_b - shared) AS jaccard")
    )


def compute_audience_retention(visits: DataFrame) -> DataFrame:
    """Count each audience's retained, first-time and returning members, and those lost since the previous month."""
    members = get_audience_members(visits).withColumn("t", month_index())
    prev_audience = "sum(audience) OVER (PARTITION BY segment ORDER BY t RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        members.selectExpr(
            "month",
            "segment",
            "t",
            "t - lag(t) OVER (PARTITION BY id, segment ORDER BY t) AS since",
        )
        .groupBy("month", "segment", "t")
        .agg(
            expr("count(*) AS audience"),
            expr("count_if(since = 1) AS retained"),
            expr("count_if(since IS NULL) AS first_time"),
            expr("count_if(since > 1) AS returned"),
        )
        .selectExpr("* EXCEPT (t)", f"coalesce({prev_audience}, 0) - retained AS lost")
    )


class ReachSketchStore:
    """Stores one theta sketch per month and segment for estimating reach over any range of months."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MonthTable(spark, path, SKETCH_SCHEMA)

    def update(self, visits: DataFrame) -> None:
        """Overwrite the sketches for the months in ``visits``."""
        sketch = theta_sketch_agg(xxhash64("id"), SKETCH_SIZE_LOG2).alias("sketch")
        self.table.write(
            visits.filter(all_not_null("id", "segment"))
            .groupBy("month", "segment")
            .agg(sketch)
        )

    def reach_over_ranges(self) -> DataFrame:
        """Estimate each segment's distinct subscriber count for every range of its months."""
        start_months = (
            "collect_list(month) OVER (PARTITION BY segment ORDER BY month) AS starts"
        )
        merged_sketch = f"theta_union_agg(sketch, {SKETCH_SIZE_LOG2}) OVER (PARTITION BY segment, from_month ORDER BY month)"
        return (
            self.table.read()
            .selectExpr("*", start_months)
            .selectExpr("*", "explode(starts) AS from_month")
            .selectExpr(
                "segment",
                "from_month",
                "month AS to_month",
                f"{merged_sketch} AS sketch",
            )
            .selectExpr(
                "* EXCEPT (sketch)", "theta_sketch_estimate(sketch) AS approx_reach"
            )
        )


def scored_universe_coverage(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Report how much of each segment's audience the advertiser has scored and contacted."""
    source = QuerySource.of(spark, data_dir)
    return compute_audience_coverage(
        load_or_compute_visits(source),
        source.inputs["campaign_facts"],
        source.inputs["scored_universe"],
    )


def segment_audience_overlap(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Measure subscriber overlap between each pair of segments."""
    return compute_audience_overlap(
        load_or_compute_visits(QuerySource.of(spark, data_dir))
    )


def segment_audience_retention(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Track month-over-month audience retention, acquisition and churn for each segment."""
    return compute_audience_retention(
        load_or_compute_visits(QuerySource.of(spark, data_dir))
    )


def segment_reach_sketches(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Store a sketch per month and segment, then estimate reach for every month range using only the sketches."""
    store = ReachSketchStore(spark, new_scratch_path(spark, "reach-sketches"))
    store.update(load_or_compute_visits(QuerySource.of(spark, data_dir)))
    return store.reach_over_ranges()
