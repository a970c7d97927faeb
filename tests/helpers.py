"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from domainsieve.sources.frames import literal_frame
from domainsieve.sources.schemas import RAW_SCHEMAS

# Scale Spark's skew join thresholds down from hundreds of megabytes to suit test-sized data.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return literal_frame(spark, rows, StructType.fromDDL(schema_ddl))


def records(
    spark: SparkSession, schema: StructType, rows: Iterable[dict], **defaults: object
) -> DataFrame:
    """Create a DataFrame from dictionaries. Columns missing from both the row and ``defaults`` are null."""
    return literal_frame(
        spark,
        ([{**defaults, **row}.get(name) for name in schema.names] for row in rows),
        schema,
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using a raw table's schema. Missing trailing values are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [
        dict(zip(RAW_SCHEMAS[table_name].names, row, strict=False)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(RAW_SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in RAW_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_duckdb_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_sql(data_dir, sql)[1]


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row):
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-13)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    actual_rows = _sort_rows(actual)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if pair[0] != pair[1]
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    columns, expected = run_duckdb_sql(data_dir, sql)
    assert actual.columns == columns
    assert_rows(actual, expected)
    return expected


def data_files(data_dir: Path | str) -> set[Path]:
    """Return the part files under ``data_dir``. Spark's file names are unique, so an unchanged set means no rewrite."""
    return set(Path(data_dir).rglob("part-*"))


def get_executed_plan(rows: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Run the query and return the final plan chosen by adaptive query execution."""
    rows.collect()
    rows.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
