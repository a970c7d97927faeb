"""Data quality reports on the raw tables, for review before a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_distinct, count_if, expr, lit

from domainsieve.functions.months import is_late, shifted_month
from domainsieve.functions.names import needs_normalization
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.jobs.context import QuerySource
from domainsieve.operators.joins import likely_matches, replicated_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.frames import conform_to_schema, union_all
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.schemas import BIGINT, TEXT, schema

# Maps each monthly source to the SQL expression for its domain or host name.
AUDITED_NAMES = {
    "domain_visits": "domainname",
    "host_visits": "server_hostname",
    "label_visits": "get(domainname, 0)",
    "domain_catalog": "domainname",
    "domain_hits": "domainname",
    "campaign_facts": None,
}
AUDIT_SCHEMA = schema(
    source=TEXT,
    month=TEXT,
    row_count=BIGINT,
    null_ids=BIGINT,
    missing_names=BIGINT,
    untidy_names=BIGINT,
    repeated_rows=BIGINT,
    late_rows=BIGINT,
)


def audit_table(df: DataFrame, name_sql: str | None) -> DataFrame:
    """Count data quality issues per month in a single scan. Rows that differ only in ``loaded_at`` are duplicates."""
    dedup_columns = [column for column in df.columns if column != "loaded_at"]
    row_counts = df.groupBy(*dedup_columns).agg(
        expr("count(*) AS copies"), count_if(is_late()).alias("late")
    )
    metrics = {
        "row_count": "copies",
        "repeated_rows": "copies - 1",
        "late_rows": "late",
    }
    if "id" in dedup_columns:
        metrics["null_ids"] = "if(id IS NULL, copies, 0)"
    if name_sql:
        row_counts = row_counts.withColumn(
            "untidy", needs_normalization(expr(name_sql))
        )
        metrics["missing_names"] = f"if({name_sql} != '', 0, copies)"
        metrics["untidy_names"] = "if(untidy, copies, 0)"
    return row_counts.groupBy("month").agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in metrics.items())
    )


def audit_sources(inputs: Inputs) -> DataFrame:
    """Audit every monthly source. Metrics that do not apply to a source are null."""
    audits = (
        audit_table(inputs[name], sql).withColumn("source", lit(name))
        for name, sql in AUDITED_NAMES.items()
    )
    return conform_to_schema(union_all(audits), AUDIT_SCHEMA)


def find_coverage_gaps(
    visits: DataFrame, catalog: DataFrame, hits: DataFrame
) -> DataFrame:
    """Find visited domains that lack a catalog entry (needed by keyword rules) or hits (needed for traffic sizing).

    Gaps are computed on distinct domain names first, so only visits to those domains are shuffled for counting.
    """
    join_keys = ["domainname", "month"]
    catalog_domains = (
        catalog.select(*join_keys).distinct().selectExpr("*", "true AS in_catalog")
    )
    hit_domains = (
        hits.filter("session_hit_cnt > 0")
        .select("domainname", shifted_month(1).alias("month"))
        .distinct()
    )
    gaps = materialize(
        visits.filter(all_not_null("domainname"))
        .select(*join_keys)
        .distinct()
        .join(catalog_domains, join_keys, "left")
        .join(hit_domains.selectExpr("*", "true AS has_hits"), join_keys, "left")
        .fillna(False)
        .filter("NOT (in_catalog AND has_hits)")
    )
    grouped_visits = likely_matches(visits, gaps, join_keys).groupBy(*join_keys)
    counts = grouped_visits.agg(
        expr("count(*) AS visits"), expr("count(DISTINCT id) AS subscribers")
    )
    return gaps.join(counts, join_keys).select(
        "month", "domainname", "in_catalog", "has_hits", "visits", "subscribers"
    )


def find_gateway_ids(
    visits: DataFrame, facts: DataFrame, times_mean: float = 10
) -> DataFrame:
    """Find ids whose distinct domain count is at least ``times_mean`` times the monthly mean, with funnel metrics."""
    keys = ["month", "id"]
    valid_visits = visits.filter(all_not_null("id", "domainname"))
    counts = materialize(
        valid_visits.groupBy(*keys).agg(count_distinct("domainname").alias("domains"))
    )
    means = snapshot(counts.groupBy("month").agg(avg("domains").alias("mean")))
    ratios = replicated_join(counts, means, ["month"]).selectExpr(
        *keys, "domains", "domains / mean AS times_mean"
    )
    outliers = materialize(ratios.filter(col("times_mean") >= times_mean))
    return outliers.join(
        compute_subscriber_funnels(likely_matches(facts, outliers, keys)), keys, "left"
    )


def source_quality_audit(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Count missing keys, non-normalised names, duplicate rows and late-arriving rows in every monthly source."""
    return audit_sources(QuerySource.of(spark, data_dir).inputs)


def catalog_coverage_gaps(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """List the visited domains that keyword discovery or traffic sizing would silently miss."""
    source = QuerySource.of(spark, data_dir)
    return find_coverage_gaps(
        source.inputs["domain_visits"],
        source.inputs["domain_catalog"],
        source.earlier_hits(),
    )


def shared_gateway_ids(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Find ids shared by many users, whose campaign results the backtest attributes to every domain they visit."""
    source = QuerySource.of(spark, data_dir)
    return find_gateway_ids(
        source.inputs["domain_visits"], source.inputs["campaign_facts"]
    )
