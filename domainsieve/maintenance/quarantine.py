"""Validate campaign facts and quarantine invalid rows that would distort the funnel rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from domainsieve.functions.funnel import MEASURES, sum_columns
from domainsieve.jobs.context import QuerySource
from domainsieve.sources.schemas import RAW_SCHEMAS, TEXT, schema
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.tables import MonthTable

STATUS_OK = "ok"
# Order matters: the first matching condition determines a row's status.
DEFECT_CONDITIONS = {
    "no_id": "id IS NULL",
    "no_type": "campaign_type IS NULL",
    "null_measure": "sent IS NULL OR clicked IS NULL OR filledform IS NULL",
    "negative": "least(sent, clicked, filledform) < 0",
    "clicks_over_sent": "clicked > sent",
    "forms_over_clicks": "filledform > clicked",
}
QUARANTINE_SCHEMA = StructType([*RAW_SCHEMAS["campaign_facts"], *schema(status=TEXT)])


def with_status(facts: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in DEFECT_CONDITIONS.items()
    )
    return facts.selectExpr(
        "*", f"CASE {when_clauses} ELSE '{STATUS_OK}' END AS status"
    )


class ValidatedCampaigns:
    """Tables of valid and quarantined rows under one folder. Each loaded row is stored in exactly one of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.sound = MonthTable(
            spark, f"{folder}/campaign_facts", RAW_SCHEMAS["campaign_facts"]
        )
        self.quarantine = MonthTable(
            spark, f"{folder}/campaign_quarantine", QUARANTINE_SCHEMA
        )

    def load(self, facts: DataFrame) -> None:
        """Overwrite the months of ``facts`` in both tables. Loading corrected data clears that month's quarantine."""
        validated = with_status(facts)
        valid_months = set(
            self.sound.write(validated.filter(col("status") == STATUS_OK))
        )
        quarantine_months = set(
            self.quarantine.write(validated.filter(col("status") != STATUS_OK))
        )
        self.sound.write_empty(quarantine_months - valid_months)
        self.quarantine.write_empty(valid_months - quarantine_months)

    def summary(self) -> DataFrame:
        """Return row counts and measure totals per month and status across both tables."""
        all_facts = (
            self.sound.read()
            .withColumn("status", lit(STATUS_OK))
            .unionByName(self.quarantine.read())
        )
        return all_facts.groupBy("month", "status").agg(
            expr("count(*) AS row_count"), *sum_columns(*MEASURES)
        )


def campaign_facts_quarantine(
    spark: SparkSession, data_dir: str | QuerySource
) -> DataFrame:
    """Validate and save the campaign facts, and total what was saved by status."""
    tables = ValidatedCampaigns(spark, new_scratch_path(spark, "quarantine"))
    tables.load(QuerySource.of(spark, data_dir).inputs["campaign_facts"])
    return tables.summary()
