"""Helpers for building DataFrames with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow so that reading it starts no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
