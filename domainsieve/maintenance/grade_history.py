"""Domain grade history as validity periods (SCD Type 2), updated incrementally one month at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from domainsieve.functions.months import month_index, shift_month
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.grading import best_grades, load_or_compute_grades
from domainsieve.operators.snapshots import snapshot_with_months
from domainsieve.sources.frames import union_all
from domainsieve.sources.schemas import BOOLEAN, INT, TEXT, schema
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.store import Store, StoredTable

HISTORY_SCHEMA = schema(
    domainname=TEXT,
    from_month=TEXT,
    to_month=TEXT,
    segment=TEXT,
    risk_group=TEXT,
    months=INT,
    is_current=BOOLEAN,
)
_STATE_COLUMNS = ("domainname", "segment", "risk_group")


def extend_periods(periods: DataFrame, states: DataFrame, month: str) -> DataFrame:
    """Merge the ``states`` for ``month`` into ``periods``: an unchanged state extends its period, others open one.

    Any previous merge of ``month`` is rolled back first, so the month can be reprocessed or corrected.
    """
    curr_month = lit(month)
    prev_month = lit(shift_month(month, -1))
    existing = periods.filter(col("from_month") < curr_month).withColumn(
        "to_month", least("to_month", prev_month)
    )
    incoming = states.selectExpr(*_STATE_COLUMNS).withColumns(
        {"from_month": curr_month, "to_month": curr_month}
    )
    return (
        union_all([existing, incoming])
        .groupBy(*_STATE_COLUMNS, least("to_month", prev_month).alias("reaches"))
        .agg(expr("min(from_month) AS from_month"), expr("max(to_month) AS to_month"))
        .withColumn("months", month_index("to_month") - month_index("from_month") + 1)
        .withColumn("is_current", col("to_month") == curr_month)
        .selectExpr(*HISTORY_SCHEMA.names)
    )


class GradeHistory:
    """Grade history table partitioned by ``to_month``. A merge rewrites two partitions regardless of history length."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            Store(spark, path), "periods", HISTORY_SCHEMA, "to_month"
        )

    def merge(self, grades: DataFrame) -> None:
        """Merge each month of ``grades`` in chronological order. Raise if one predates the latest merged month."""
        states, months = snapshot_with_months(best_grades(grades))
        latest_month = self.table.read().agg(F.max("to_month")).first()[0]
        for month in months:
            if latest_month and month < latest_month:
                raise ValueError(
                    f"cannot merge {month} into a history that already reaches {latest_month}"
                )
            partitions = sorted({latest_month or month, shift_month(month, -1), month})
            periods = extend_periods(
                self.table.read(partitions),
                states.rows.filter(col("month") == month),
                month,
            )
            self.table.rewrite(periods, partitions)
            latest_month = month


def grade_history_merge(spark: SparkSession, data_dir: str | QuerySource) -> DataFrame:
    """Merge all graded months into a new history table and return it."""
    history = GradeHistory(spark, new_scratch_path(spark, "grade-history"))
    history.merge(load_or_compute_grades(QuerySource.of(spark, data_dir)))
    return history.table.read()
