"""Traffic metrics from raw visit records: domain rollups, peak hours and heavy hitters."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, spark_partition_id

from domainsieve.config import DEFAULTS, TrafficBounds
from domainsieve.functions.months import time_bucket
from domainsieve.functions.names import domain_suffixes, normalize_name
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.context import QuerySource
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import snapshot

_SECONDS_PER_HOUR = 3600
# Pre-aggregate per-task sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def map_hosts_to_domains(host_visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each month's hostnames to a normalized ``host`` and a catalog domain (null if unmatched).

    Hostnames are exploded into one suffix per dot, so the longest-suffix match can use an equi-join.
    """
    catalog_suffixes = (
        catalog.select("month", normalize_name("domainname").alias("suffix"))
        .filter("suffix != ''")
        .distinct()
    )
    host_suffixes = (
        host_visits.filter(all_not_null("server_hostname"))
        .select("month", "server_hostname")
        .distinct()
        .withColumn("host", normalize_name("server_hostname"))
        .withColumn("suffix", explode(domain_suffixes("host")))
    )
    return (
        split_join(
            host_suffixes,
            catalog_suffixes.selectExpr("*", "length(suffix) AS known_length"),
            ["month", "suffix"],
            "left",
        )
        .groupBy("server_hostname", "month", "host")
        .agg(expr("max_by(suffix, known_length) AS domainname"))
    )


def aggregate_traffic_by_domain(
    host_visits: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count visits, hosts and subscribers per month and catalog domain. Unmatched hosts are grouped under null."""
    join_keys = ["month", "server_hostname"]
    visit_counts = host_visits.groupBy(*join_keys, "id").agg(expr("count(*) AS visits"))
    return (
        lookup_join(
            visit_counts,
            snapshot(map_hosts_to_domains(host_visits, catalog)),
            join_keys,
            "left",
        )
        .groupBy("month", "domainname")
        .agg(
            expr("sum(visits) AS visits"),
            expr("count(DISTINCT host) AS hosts"),
            expr("count(DISTINCT id) AS subscribers"),
        )
    )


def find_peak_hours(
    domain_visits: DataFrame, bounds: TrafficBounds = DEFAULTS.traffic
) -> DataFrame:
    """Return each domain's peak UTC hour per month and the ratio of peak load to the uniform load sizing assumes."""
    return (
        domain_visits.filter(all_not_null("domainname", "visit_ts"))
        .selectExpr("month", "id", "domainname", "visit_ts")
        .distinct()
        .groupBy(
            "month",
            "domainname",
            time_bucket("visit_ts", _SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(expr("count(*) AS visits"))
        .groupBy("domainname", "month")
        .agg(
            expr("sum(visits) AS visits"),
            expr("count(*) AS active_hours"),
            expr("max(struct(visits, -hour AS earliness)) AS peak"),
        )
        .selectExpr(
            "month",
            "* EXCEPT (month, peak)",
            f"timestamp_seconds(-peak.earliness * {_SECONDS_PER_HOUR}) AS peak_hour",
            "peak.visits AS peak_visits",
            f"peak.visits * {bounds.hours_per_month:d} / visits AS peak_factor",
        )
    )


def find_heavy_hitter_domains(
    domain_visits: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every domain with at least ``min_share`` of a month's visits, and none with less than half of that.

    Each task builds a fixed-size frequent-items sketch, so the long tail of domains is never shuffled. The sketch
    overcounts by at most 3.5 / ``max_items_tracked`` of the total, which is a quarter of ``min_share``.
    """
    max_items_tracked = ceil(14 / min_share)
    top_k = ceil(2 / min_share)
    return (
        domain_visits.filter(all_not_null("domainname"))
        .groupBy("month", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(domainname, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
        .groupBy("month")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            "month",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (domainname, approx_visits)",
            "total",
        )
        .filter(col("approx_visits") >= 0.75 * min_share * col("total"))
    )


def host_to_domain_rollup(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Map server hostnames to catalog domains by longest-suffix match and aggregate traffic per domain."""
    source = QuerySource.of(spark, data_dir)
    return aggregate_traffic_by_domain(
        source.inputs["host_visits"], source.inputs["domain_catalog"]
    )


def domain_peak_traffic(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Find each domain's busiest hour."""
    source = QuerySource.of(spark, data_dir)
    return find_peak_hours(source.inputs["domain_visits"], source.settings.traffic)


def heavy_domains_approx(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Find the heavy-hitter domains that dominate each month's visits and are too generic for targeting."""
    return find_heavy_hitter_domains(
        QuerySource.of(spark, data_dir).inputs["domain_visits"]
    )
