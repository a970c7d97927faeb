"""Temporary views over the raw and output tables for ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from domainsieve.sources.inputs import Inputs
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.schemas import RAW_SCHEMAS


def register_output_views(
    outputs: Outputs, names: Iterable[str] | None = None, prefix: str = ""
) -> None:
    """Register output tables (all by default) as temporary views named ``prefix`` plus the table name."""
    for name in outputs.tables if names is None else names:
        outputs.tables[name].read().createOrReplaceTempView(prefix + name)


def run_sql(
    statement: str, inputs: Inputs, outputs: Outputs, **parameters: object
) -> DataFrame:
    """Run Spark SQL against the raw and output tables, binding ``:name`` markers to ``parameters``.

    Only tables whose names appear in the statement are loaded and registered, so the others need not exist.
    """
    for name in RAW_SCHEMAS:
        if name in statement.lower():
            inputs[name].createOrReplaceTempView(name)
    register_output_views(
        outputs, [name for name in outputs.tables if name in statement.lower()]
    )
    return inputs.spark.sql(statement, args=parameters)
