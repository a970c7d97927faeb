"""A backfill of all months that can be stopped at any point and resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from domainsieve.jobs.backtest import backtest_rows
from domainsieve.jobs.context import JobContext
from domainsieve.jobs.discovery import discovery_rows
from domainsieve.jobs.grading import grading_rows
from domainsieve.jobs.sizing import sizing_rows
from domainsieve.sources.frames import empty_frame
from domainsieve.sources.inputs import collect_months
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.schemas import BIGINT, INT, TEXT, schema
from domainsieve.sources.tables import MonthTable, path_exists

log = logging.getLogger(__name__)

LEDGER_SCHEMA = schema(
    month=TEXT, step=TEXT, attempt=INT, row_count=BIGINT, domains=BIGINT
)


class Step(NamedTuple):
    rows: Callable[[JobContext], DataFrame]
    table: Callable[[Outputs], MonthTable]


STEPS = {
    "discover": Step(discovery_rows, lambda outputs: outputs.visits),
    "backtest": Step(backtest_rows, lambda outputs: outputs.backtest),
    "sizing": Step(sizing_rows, lambda outputs: outputs.sized),
    "grading": Step(grading_rows, lambda outputs: outputs.graded),
}


class Ledger:
    """A persistent log of completed backfill steps."""

    def __init__(self, spark: SparkSession, output_folder: str):
        self._spark = spark
        self._path = f"{output_folder}/completed_steps"

    def read(self) -> DataFrame:
        if not path_exists(self._spark, self._path):
            return empty_frame(self._spark, LEDGER_SCHEMA)
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)

    def record(self, month: str, step: str, attempt: int, output_df: DataFrame) -> None:
        entry = output_df.agg(
            lit(month),
            lit(step),
            lit(attempt),
            count("*"),
            count_distinct("domainname"),
        )
        entry.toDF(*LEDGER_SCHEMA.names).write.parquet(self._path, mode="append")


def backfill(job: JobContext, steps: Mapping[str, Step] = STEPS) -> DataFrame:
    """Run the pending steps for every month that has rules, oldest first, and return the ledger.

    A step is recorded in the ledger after its output is written and before the next step starts. Partial output from
    an interrupted step is therefore overwritten before it is read downstream, even if the rerun produces no rows.
    """
    ledger = Ledger(job.inputs.spark, job.outputs.folder)
    completed = {
        (entry.month, entry.step): entry.attempt for entry in ledger.read().collect()
    }
    attempt = max(completed.values(), default=0) + 1
    for month in collect_months(job.inputs.for_months(job.months)["segment_rules"]):
        for name, step in steps.items():
            if (month, name) not in completed:
                table = step.table(job.outputs)
                table.rewrite(step.rows(replace(job, month=month)), [month])
                ledger.record(month, name, attempt, table.read([month]))
                log.info("attempt %d completed %s for %s", attempt, name, month)
    return ledger.read()
