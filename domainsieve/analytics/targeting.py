"""Build target audiences and reach metrics from graded domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from domainsieve.analytics.audiences import get_max_scores
from domainsieve.config import HIGH, MID
from domainsieve.functions.names import safe_folder_name
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.backtest import DOMAIN_SEGMENT_KEYS
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.grading import best_grades, load_or_compute_visits_and_grades
from domainsieve.operators.coverage import greedy_cover
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.csv_files import CSV_OPTIONS, read_csv
from domainsieve.sources.frames import conform_to_schema, union_all
from domainsieve.sources.schemas import BIGINT, DOUBLE, TEXT, schema
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.tables import MonthTable

TARGETED_GRADES = (HIGH, MID)
AUDIENCE_SCHEMA = schema(
    month=TEXT, segment=TEXT, id=TEXT, risk_group=TEXT, domains=BIGINT, score=DOUBLE
)


def join_domain_visitors(domains: DataFrame, visits: DataFrame) -> DataFrame:
    """Join ``domains`` to visits on month, domain and segment, returning one row per domain row and subscriber."""
    return lookup_join(
        visits.filter(all_not_null("id")), snapshot(domains), DOMAIN_SEGMENT_KEYS
    )


def select_target_domains(
    graded: DataFrame, grades: Sequence[str] = TARGETED_GRADES
) -> DataFrame:
    return best_grades(graded.filter(col("risk_group").isin(*grades)))


def target_audience(
    visits: DataFrame, domains: DataFrame, universe: DataFrame
) -> DataFrame:
    """Return the visitors of the target domains per month and segment, with their best grade and maximum score."""
    audience = (
        join_domain_visitors(domains, visits)
        .groupBy("id", "month", "segment")
        .agg(expr("min(risk_group) AS risk_group"), expr("count(*) AS domains"))
    )
    return conform_to_schema(
        audience.join(get_max_scores(universe), "id", "left"), AUDIENCE_SCHEMA
    )


def export_audience(audience: DataFrame, folder: str) -> DataFrame:
    """Write the audience as CSV partitioned by month and segment, and return a DataFrame of the exported files.

    Each month is fully overwritten, so a removed segment leaves no stale partition. The audience is first staged
    in a table partitioned by month, so each month's export reads only its own rows.
    """
    staging_table = MonthTable(
        audience.sparkSession,
        new_scratch_path(audience.sparkSession, "audience"),
        AUDIENCE_SCHEMA,
    )
    month_paths = {
        month: f"{folder}/export_month={int(month):06d}"
        for month in staging_table.write(audience)
    }
    for month, path in month_paths.items():
        staging_table.read([month]).withColumn(
            "export_segment", safe_folder_name("segment")
        ).write.save(
            path,
            "csv",
            "overwrite",
            ["export_segment"],
            partitionOverwriteMode="static",
            **CSV_OPTIONS,
        )
    return read_csv(audience.sparkSession, list(month_paths.values()), AUDIENCE_SCHEMA)


def compute_reach_by_tile(
    visits: DataFrame, graded: DataFrame, metric: str = "lead10k_all_prod"
) -> DataFrame:
    """Compute distinct visitors and incremental and cumulative reach per month and ``metric`` tile, highest first."""
    domains = materialize(
        graded.groupBy(*DOMAIN_SEGMENT_KEYS).agg(F.max(f"{metric}_ntile").alias("tile"))
    )
    visitors = (
        join_domain_visitors(domains, visits)
        .selectExpr("month", "id", "tile")
        .distinct()
        .selectExpr(
            "month", "tile", "tile = max(tile) OVER (PARTITION BY id, month) AS is_best"
        )
    )
    return (
        union_all([domains, visitors])
        .groupBy("month", "tile")
        .agg(
            expr("count(domainname) AS domains"),
            expr("count(is_best) AS subscribers"),
            expr("count_if(is_best) AS added"),
        )
        .selectExpr(
            "*", "sum(added) OVER (PARTITION BY month ORDER BY tile DESC) AS reach"
        )
    )


def build_greedy_reach_plan(
    visits: DataFrame, domains: DataFrame, max_domains: int = 10
) -> DataFrame:
    """Greedily select up to ``max_domains`` target domains per month, maximizing incremental reach at each step."""
    plan = greedy_cover(
        join_domain_visitors(domains, visits), "month", "domainname", "id", max_domains
    )
    return plan.withColumnRenamed("size", "audience")


def target_audience_export(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Export the subscribers to target per month and segment, and return the export."""
    source = QuerySource.of(spark, data_dir)
    visits, graded = load_or_compute_visits_and_grades(source)
    audience = target_audience(
        visits, select_target_domains(graded), source.inputs["scored_universe"]
    )
    return export_audience(audience, new_scratch_path(spark, "target-audience"))


def decile_reach_curve(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Compute cumulative reach by domain decile, in descending order of lead rate."""
    return compute_reach_by_tile(
        *load_or_compute_visits_and_grades(QuerySource.of(spark, data_dir))
    )


def greedy_reach_plan(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Build a short buy list of high- and mid-grade domains by greedily maximizing combined reach."""
    visits, graded = load_or_compute_visits_and_grades(QuerySource.of(spark, data_dir))
    return build_greedy_reach_plan(visits, select_target_domains(graded))
