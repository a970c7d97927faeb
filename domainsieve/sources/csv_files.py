"""Read and write CSV files with headers so that values round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from domainsieve.sources.frames import conform_to_schema, empty_frame
from domainsieve.sources.tables import (
    overwrite_partitions,
    path_exists,
    find_stale_partitions,
)

# RFC 4180 quoting, preserving surrounding whitespace. Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    any_line_end: bool = False,
) -> DataFrame:
    """Recursively read the CSV files in ``folders``, failing on any header or record that does not match ``schema``.

    ``any_line_end`` auto-detects line endings, which suits hand-edited files but may alter line breaks within values.
    """
    if not folders:
        return empty_frame(spark, schema)
    # By default Spark reads a quoted empty field as null, so set nullValue to a sentinel that appears in no file.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "recursiveFileLookup": True,
    }
    if any_line_end:
        del options["lineSep"]
    return spark.read.options(**options).csv(
        list(folders), schema, mode="FAILFAST", enforceSchema=False
    )


@dataclass(frozen=True)
class MonthlyCsv:
    """A CSV export partitioned by month.

    With ``single_file``, each month is written as one file, as ad platforms expect for domain lists. A single task
    writes that file, so disable it for large exports to write each month in parallel.
    """

    spark: SparkSession
    path: str
    schema: StructType
    single_file: bool = True

    def read(self, months: Sequence[str]) -> DataFrame:
        folders = (f"{self.path}/export_month={month}" for month in months)
        return read_csv(
            self.spark,
            [folder for folder in folders if path_exists(self.spark, folder)],
            self.schema,
        )

    def replace(self, rows: DataFrame, clear_if_empty: Sequence[str] = ()) -> DataFrame:
        """Overwrite the month partitions present in ``rows`` and return the data read back from the export.

        Existing exports for months in ``clear_if_empty`` that now have no rows are replaced with a header-only file.
        """
        rows = conform_to_schema(rows, self.schema).withColumn(
            "export_month", col("month")
        )
        if self.single_file:
            rows = rows.repartition("export_month")
        months = overwrite_partitions(
            rows, self.path, ["export_month"], "csv", maxRecordsPerFile=0, **CSV_OPTIONS
        )
        for stale in find_stale_partitions(
            self.spark, self.path, ["export_month"], clear_if_empty, months
        ):
            folder = f"{self.path}/export_month={stale['export_month']}"
            empty_frame(self.spark, self.schema).write.save(
                folder, "csv", "overwrite", **CSV_OPTIONS
            )
        return self.read(months)
