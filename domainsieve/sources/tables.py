"""Month-partitioned tables written with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws
from pyspark.sql.types import StructType

from domainsieve.operators.snapshots import materialize
from domainsieve.session import HASH_JOIN_SETTINGS, session_settings
from domainsieve.sources.frames import conform_to_schema, empty_frame

_WRITE_SETTINGS = {
    **HASH_JOIN_SETTINGS,
    # Keep one writer open per output partition to avoid a per-task sort, which spills on large inputs.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Output tables have far more keys than the first-level hash map holds, so it would only add a hash per row.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}
# For these high-cardinality columns, Parquet would build a dictionary in every file only to abandon it.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in ("id", "domainname")
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on the Hadoop file system that Spark resolves for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    **options: object,
) -> list[str]:
    """Overwrite the partitions present in ``rows`` and return their names (partition values joined by ``/``).

    An ``Observation`` collects the names during the write, so detecting empty input needs no extra scan.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, collect_set(concat_ws("/", *partition_by)).alias("partitions")
    )
    with session_settings(rows.sparkSession, _WRITE_SETTINGS):
        writer = (
            observed_df.write.options(**_NO_DICTIONARY_OPTIONS)
            if file_format == "parquet"
            else observed_df.write
        )
        writer.save(
            path,
            file_format,
            "overwrite",
            list(partition_by),
            partitionOverwriteMode="dynamic",
            **options,
        )
    return sorted(observation.get["partitions"])


def find_stale_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    months: Collection[str],
    written: Collection[str],
) -> list[dict[str, str]]:
    """Return the specs of existing partitions in ``months`` that are not listed in ``written``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        "/".join([path, *(f"{column}=*" for column in partition_by)])
    )
    statuses = (
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        or []
    )
    split_paths = (
        status.getPath().toString().split("/")[-len(partition_by) :]
        for status in statuses
    )
    specs = (
        dict(component.split("=", 1) for component in components)
        for components in split_paths
    )
    return [
        spec
        for spec in specs
        if spec[partition_by[-1]] in months and "/".join(spec.values()) not in written
    ]


@dataclass(frozen=True)
class MonthTable:
    """A table partitioned by month. The month column must come last in ``partition_by``.

    Every read uses an explicit schema, which also stops Spark from inferring a numeric type for the month.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ("month",)

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read ``months`` (all by default). Return an empty DataFrame if the table does not exist."""
        if not path_exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.load(self.path, self.file_format, self.schema).selectExpr(
            *self.schema.names
        )
        return (
            df
            if months is None
            else df.filter(col(self.partition_by[-1]).isin(*months))
        )

    def write(self, rows: DataFrame) -> list[str]:
        """Overwrite only the months present in ``rows`` and return them in ascending order."""
        return self.rewrite(rows, [])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read the written months back. Return an empty DataFrame if nothing was written."""
        months = self.write(rows)
        return self.read(months) if months else empty_frame(self.spark, self.schema)

    def rewrite(self, rows: DataFrame, months: Iterable[str]) -> list[str]:
        """Like ``write``, but also truncate any of ``months`` that are absent from ``rows``.

        Each month is overwritten across all outer partitions, so those with no new rows retain no stale data.
        """
        written = overwrite_partitions(
            conform_to_schema(rows, self.schema),
            self.path,
            self.partition_by,
            self.file_format,
        )
        written_months = sorted({partition.rpartition("/")[2] for partition in written})
        self.write_empty({*months, *written_months}, but=written)
        return written_months

    def write_empty(self, months: Collection[str], but: Collection[str] = ()) -> None:
        """Truncate the existing partitions of ``months``, excluding those listed in ``but``."""
        for spec in find_stale_partitions(
            self.spark, self.path, self.partition_by, months, but
        ):
            empty_df = empty_frame(self.spark, self.schema)
            if self.file_format == "delta":
                # Delta tracks files in its transaction log, so partition directories must not be written directly.
                condition = " AND ".join(
                    f"{column} = '{value}'" for column, value in spec.items()
                )
                empty_df.write.save(
                    self.path, self.file_format, "overwrite", replaceWhere=condition
                )
            else:
                partition_path = "/".join(
                    [
                        self.path,
                        *(f"{column}={value}" for column, value in spec.items()),
                    ]
                )
                empty_df.drop(*spec).write.save(
                    partition_path, self.file_format, "overwrite"
                )


@dataclass(frozen=True)
class WholeTable:
    """An unpartitioned table, such as a snapshot of scores, that is fully overwritten on each write."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.load(self.path, self.file_format, self.schema)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, materializing them first because they may be derived from it."""
        materialize(conform_to_schema(rows, self.schema)).write.save(
            self.path, self.file_format, "overwrite"
        )
