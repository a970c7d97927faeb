"""Job 1: find which subscribers visited which domains in each audience segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, expr

from domainsieve.jobs.context import (
    JobContext,
    JobResult,
    QuerySource,
    to_control_totals,
    report_totals,
    totals,
)
from domainsieve.jobs.matching import KEYWORD, RuleMatcher, effective_method
from domainsieve.operators.snapshots import materialize
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.schemas import SEGMENT_VISITS_SCHEMA

VISIT_COLUMNS = tuple(SEGMENT_VISITS_SCHEMA.names)
REACH_RELATIVE_ERROR = 0.04


def discover(inputs: Inputs) -> DataFrame:
    """Return the distinct ``(id, segment, domainname, month)`` rows matched by any rule."""
    return RuleMatcher(inputs).all_matches().selectExpr(*VISIT_COLUMNS).distinct()


def load_or_compute_visits(source: QuerySource, reused: bool = False) -> DataFrame:
    """Load or compute the output of job 1. Set ``reused`` to materialize computed visits and avoid recomputation."""
    if source.saved:
        return source.saved.visits.read(source.months)
    return materialize(discover(source.inputs)) if reused else discover(source.inputs)


def method_matches(matcher: RuleMatcher) -> DataFrame:
    """Return the distinct matches for all rules, with ``method`` set to the effective matching method."""
    return matcher.all_matches().withColumn("method", effective_method()).distinct()


def estimate_keyword_reach(
    matcher: RuleMatcher, keyword_matches: DataFrame
) -> DataFrame:
    """Estimate distinct catalog domains and visiting subscribers per month and keyword, including zero counts."""
    combined = union_all(
        [
            matcher.rules_of(KEYWORD).selectExpr("month", "text"),
            matcher.keyword_domains().selectExpr("month", "text", "domainname"),
            keyword_matches.selectExpr("month", "text", "id"),
        ]
    )
    return combined.groupBy("month", expr("text AS keyword")).agg(
        approx_count_distinct("domainname", REACH_RELATIVE_ERROR).alias(
            "approx_domains"
        ),
        approx_count_distinct("id", REACH_RELATIVE_ERROR).alias("approx_subscribers"),
    )


def discovery_rows(job: JobContext) -> DataFrame:
    """Compute the segment visits for the job's target months."""
    return discover(job.inputs.for_months(job.months))


def run_discovery(job: JobContext) -> JobResult:
    """Save the matches partitioned by method, then deduplicate them into the visits table.

    If a method's rules have been removed, its partition is cleared for each month written.
    """
    matcher = RuleMatcher(job.inputs.for_months(job.months))
    matches = job.outputs.method_matches.replace(method_matches(matcher))
    visits = job.outputs.visits.replace(matches.selectExpr(*VISIT_COLUMNS).distinct())
    reach = estimate_keyword_reach(matcher, matches.filter(col("method") == KEYWORD))
    control_totals = report_totals(
        to_control_totals(
            expr("'keyword ' || keyword"), reach, "approx_domains", "approx_subscribers"
        ),
        totals(
            "segment visits",
            visits,
            row_count="count(*)",
            rows_with_id="count(id)",
            ids="count(DISTINCT id)",
        ),
    )
    return JobResult(visits, control_totals)


def discover_segment_visits(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Run discovery for all months and return the saved visits."""
    return run_discovery(JobContext.trial(spark, data_dir)).rows


def visits_by_label(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return one match per label rule, subscriber and distinct domain list, keeping only the list's first domain."""
    matches = RuleMatcher(QuerySource.of(spark, data_dir).inputs).by_label()
    return matches.distinct().selectExpr("text AS rule_text", *VISIT_COLUMNS)


def visits_by_keyword(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return, for each keyword rule, the distinct visits to catalog domains that contain the keyword."""
    matches = RuleMatcher(QuerySource.of(spark, data_dir).inputs).by_keyword()
    return matches.selectExpr("text AS rule_text", *VISIT_COLUMNS).distinct()


def visits_by_website(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return the distinct visits whose domain exactly matches a website rule."""
    return (
        RuleMatcher(QuerySource.of(spark, data_dir).inputs)
        .by_website()
        .selectExpr(*VISIT_COLUMNS)
        .distinct()
    )


def visits_by_hostname(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Return the distinct visits whose server hostname exactly matches a hostname rule."""
    return (
        RuleMatcher(QuerySource.of(spark, data_dir).inputs)
        .by_hostname()
        .selectExpr(*VISIT_COLUMNS)
        .distinct()
    )


def keyword_reach_approx(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Estimate how many domains and subscribers each keyword matches, without deduplicating the visits."""
    matcher = RuleMatcher(QuerySource.of(spark, data_dir).inputs)
    return estimate_keyword_reach(matcher, matcher.by_keyword())
