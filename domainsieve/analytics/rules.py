"""Diagnostics for segment rule authors: rule yield, conflicts and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr

from domainsieve.functions.funnel import MEASURES, lead_rate, sum_columns
from domainsieve.functions.names import canonical_site_name, extract_words
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.backtest import load_or_compute_backtest
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.discovery import VISIT_COLUMNS, load_or_compute_visits
from domainsieve.jobs.matching import (
    HOSTNAME,
    KEYWORD,
    METHODS,
    RULE_COLUMNS,
    WEBSITE,
    RuleMatcher,
    effective_method,
)
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.frames import union_all


def compute_rule_yield(rules: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the (subscriber, domain) pairs each rule matches, and those matched by no other rule in its segment."""
    pairs = (
        matches.filter(all_not_null("id", "domainname"))
        .distinct()
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY id, domainname, month, segment) AS finders",
        )
    )
    return (
        union_all([pairs, rules])
        .groupBy(*RULE_COLUMNS)
        .agg(
            expr("count(finders) AS pairs"),
            expr("count(DISTINCT id) AS subscribers"),
            expr("count(DISTINCT domainname) AS domains"),
            expr("count_if(finders = 1) AS sole_pairs"),
        )
    )


def compute_method_overlap(matches: DataFrame) -> DataFrame:
    """Count discovered rows and domains per month, segment and combination of matching methods."""
    method_exprs = ", ".join(
        f"if(bool_or(method = '{method}'), '{method}', NULL)"
        for method in sorted(METHODS)
    )
    return (
        matches.withColumn("method", effective_method())
        .groupBy(*VISIT_COLUMNS)
        .agg(expr(f"concat_ws('+', {method_exprs}) AS methods"))
        .groupBy("month", "segment", "methods")
        .agg(
            expr("count(*) AS row_count"), expr("count(DISTINCT domainname) AS domains")
        )
    )


def find_multi_segment_domains(visits: DataFrame, backtest: DataFrame) -> DataFrame:
    """Find domains in multiple segments, with their largest segment by visitors and the one the back-test selected."""
    domain_keys = ["domainname", "month"]
    valid_visits = visits.filter(all_not_null("id", "segment", "domainname"))
    conflicts = (
        valid_visits.groupBy(*domain_keys, "segment")
        .agg(expr("count(*) AS ids"))
        .groupBy(*domain_keys)
        .agg(
            expr("sort_array(collect_list(segment)) AS segments"),
            expr("min(struct(-ids, segment)).segment AS largest_segment"),
        )
        .filter("size(segments) > 1")
    )
    return (
        conflicts.join(
            valid_visits.groupBy(*domain_keys).agg(
                expr("count(DISTINCT id) AS subscribers")
            ),
            domain_keys,
        )
        .join(
            backtest.selectExpr(*domain_keys, "segment AS kept_segment"),
            domain_keys,
            "left",
        )
        .selectExpr(
            "month",
            "domainname",
            "segments",
            "subscribers",
            "largest_segment",
            "kept_segment",
        )
    )


def backtest_unmatched_domains(
    domain_visits: DataFrame, visits: DataFrame, funnels: DataFrame
) -> DataFrame:
    """Back-test the domains that have leads but no matching row in ``visits``."""
    domain_keys = ["month", "domainname"]
    matched_domains = snapshot(visits.selectExpr(*domain_keys).distinct())
    visitors = (
        domain_visits.filter(all_not_null("id", "domainname"))
        .selectExpr(*domain_keys, "id")
        .distinct()
    )
    return (
        split_join(
            lookup_join(visitors, matched_domains, domain_keys, "left_anti"),
            funnels,
            ["month", "id"],
            "left",
        )
        .groupBy(*domain_keys)
        .agg(expr("count(*) AS subscribers"), *sum_columns(*MEASURES))
        .filter("filledform > 0")
        .withColumn("lead10k", lead_rate())
    )


def suggest_keywords(
    label_matches: DataFrame,
    keyword_rules: DataFrame,
    min_length: int = 4,
    min_domains: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Suggest words from the domain names in ``label_matches`` that are both frequent in and specific to a segment."""
    domain_words = materialize(
        label_matches.filter(all_not_null("segment", "domainname"))
        .groupBy("domainname")
        .agg(expr("collect_set(segment) AS segments"))
        .select(
            "segments", explode(extract_words("domainname", min_length)).alias("word")
        )
    )
    word_counts = domain_words.groupBy("word").agg(expr("count(*) AS all_domains"))
    existing_keywords = keyword_rules.selectExpr(
        "segment", "text AS word", "true AS is_rule"
    ).distinct()
    return (
        domain_words.selectExpr("explode(segments) AS segment", "word")
        .groupBy("segment", "word")
        .agg(expr("count(*) AS domains"))
        .join(word_counts, "word")
        .selectExpr("*", "domains / all_domains AS share")
        .filter((col("domains") >= min_domains) & (col("share") >= min_share))
        .join(existing_keywords, ["segment", "word"], "left")
        .fillna(False)
    )


def find_unmatched_name_variants(
    rules: DataFrame, domain_visits: DataFrame, host_visits: DataFrame
) -> DataFrame:
    """Find visited names that match a segment's website or hostname rules only after normalization.

    Normalization runs once per distinct name, not per visit. Visits are then rescanned for the few unmatched variants.
    """
    visits = union_all(
        [
            domain_visits.selectExpr(
                "month", f"'{WEBSITE}' AS method", "domainname AS spelling", "id"
            ),
            host_visits.selectExpr(
                "month", f"'{HOSTNAME}' AS method", "server_hostname AS spelling", "id"
            ),
        ]
    )
    rule_sites = (
        rules.withColumns(
            {"method": effective_method(), "site": canonical_site_name("text")}
        )
        .groupBy("month", "method", "segment", "site")
        .agg(collect_set("text").alias("listed"))
    )
    visited_names = (
        visits.drop("id").distinct().withColumn("site", canonical_site_name("spelling"))
    )
    variants = lookup_join(
        visited_names, snapshot(rule_sites), ["month", "method", "site"]
    )
    unmatched_variants = snapshot(
        variants.filter("NOT array_contains(listed, spelling)").drop("listed")
    )
    return (
        lookup_join(visits, unmatched_variants, ["month", "method", "spelling"])
        .groupBy("month", "method", "segment", "site", "spelling")
        .agg(expr("count(*) AS visits"), expr("count(DISTINCT id) AS subscribers"))
    )


def rule_yield(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Measure what each rule finds and what it alone contributes, to prune dead and redundant rules."""
    matcher = RuleMatcher(QuerySource.of(spark, data_dir).inputs)
    return compute_rule_yield(matcher.rules, matcher.all_matches())


def method_overlap(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Measure the overlap between the visits matched by the four discovery methods."""
    return compute_method_overlap(
        RuleMatcher(QuerySource.of(spark, data_dir).inputs).all_matches()
    )


def segment_conflicts(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """List the domains that match more than one segment."""
    source = QuerySource.of(spark, data_dir)
    visits = load_or_compute_visits(source, reused=True)
    return find_multi_segment_domains(visits, load_or_compute_backtest(source, visits))


def unlabelled_domain_candidates(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Back-test every visited domain that no rule covers, to find candidates for new rules."""
    source = QuerySource.of(spark, data_dir)
    matches = RuleMatcher(source.inputs).all_matches()
    funnels = compute_subscriber_funnels(
        source.inputs["campaign_facts"], source.settings.campaigns
    )
    return backtest_unmatched_domains(source.inputs["domain_visits"], matches, funnels)


def keyword_suggestions(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Suggest keyword rules from the domain names matched by label rules."""
    matcher = RuleMatcher(QuerySource.of(spark, data_dir).inputs)
    return suggest_keywords(matcher.by_label(), matcher.rules_of(KEYWORD))


def missed_rule_spellings(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Report visits that exact-match rules miss because of case, whitespace, a port, a trailing dot or a www prefix."""
    inputs = QuerySource.of(spark, data_dir).inputs
    return find_unmatched_name_variants(
        inputs["segment_rules"], inputs["domain_visits"], inputs["host_visits"]
    )
