"""Read the raw tables from files or a catalog using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from domainsieve.functions.months import is_late
from domainsieve.sources.csv_files import read_csv
from domainsieve.sources.frames import conform_to_schema, literal_frame
from domainsieve.sources.schemas import RAW_SCHEMAS


class Inputs:
    """Raw tables keyed by name, as in ``inputs["domain_visits"]``. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = cache(loader)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Inputs:
        """Read tables from ``<folder>/<name>.<file_format>``, each a file or a (month-partitioned) folder."""
        return cls(
            spark,
            lambda name: spark.read.load(
                f"{folder}/{name}.{file_format}", file_format, RAW_SCHEMAS[name]
            ),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, tables: Mapping[str, str]) -> Inputs:
        """Read catalog tables or views. ``tables`` maps each input name to its catalog name."""
        return cls(
            spark,
            lambda name: conform_to_schema(
                spark.table(tables[name]), RAW_SCHEMAS[name]
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden, for example with trial rules or streaming DataFrames."""
        return Inputs(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def for_months(self, months: Sequence[str] | None) -> Inputs:
        """Filter the inputs to ``months``; ``None`` means all months."""
        return (
            self
            if months is None
            else self._filtered("month", col("month").isin(*months))
        )

    def on_time(self) -> Inputs:
        """Return the inputs as of each month's close, excluding late-arriving rows."""
        return self._filtered("loaded_at", ~is_late())

    def _filtered(self, column: str, condition: Column) -> Inputs:
        return Inputs(
            self.spark,
            lambda name: (
                self[name].filter(condition)
                if column in RAW_SCHEMAS[name].names
                else self[name]
            ),
        )


def rules_from_rows(
    spark: SparkSession, rules: Iterable[tuple[str, str, str, str]]
) -> DataFrame:
    """Create a rule table from ``(text, segment, month, method)`` tuples."""
    return literal_frame(spark, rules, RAW_SCHEMAS["segment_rules"])


def rules_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule table from a CSV file or folder with the header ``text,segment,month,method``."""
    return read_csv(spark, [path], RAW_SCHEMAS["segment_rules"], any_line_end=True)


def collect_months(df: DataFrame) -> list[str]:
    """Return the distinct months of ``df`` in ascending order. Month cardinality is low, so collecting is safe."""
    return sorted(row.month for row in df.select("month").distinct().collect())
