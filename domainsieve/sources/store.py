"""Transactional storage for tables that are updated from their own contents and therefore need atomic commits.

Files are immutable. Each change is written to a new directory and committed by renaming a small manifest that lists
every table's current directories. Files orphaned by a crash are not in any manifest and are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from domainsieve.sources.frames import conform_to_schema, empty_frame

# Compact this many directories of one level into one of the next. Tiered compaction limits write amplification.
FOLDERS_PER_MERGE = 8


class Store:
    """Single-writer store for the tables under one directory and the metadata (``notes``) committed with them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._draft: dict | None = None

    @property
    def notes(self) -> dict:
        return self._manifest()["notes"]

    def folders(self, table: str) -> dict[str, list]:
        """Map each partition of ``table`` to its directories and their compaction levels, oldest first."""
        return self._manifest()["tables"].setdefault(table, {})

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit all changes in the block atomically on exit, or discard them on error."""
        if self._draft is not None:
            yield
            return
        self._draft = self._manifest()
        try:
            yield
            self._publish({**self._draft, "version": self._draft["version"] + 1})
        finally:
            self._draft = None

    def unused_folders(self) -> list[str]:
        """List compacted, replaced and orphaned directories. Delete them only when no reader or writer is active."""
        tables = self._manifest()["tables"]
        referenced = {
            folder
            for table in tables.values()
            for entries in table.values()
            for folder, _ in entries
        }
        statuses = (
            status
            for name in tables
            for status in self._files.globStatus(self._path(f"{name}/*/part=*"))
        )
        paths = (status.getPath().toString() for status in statuses)
        return sorted(
            path for path in paths if "/".join(path.split("/")[-3:]) not in referenced
        )

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _manifest_path(self, version: int):
        return self._path(f"manifests/{version}.json")

    def _latest_version(self) -> int:
        """Find the latest manifest version by binary search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while self._files.exists(self._manifest_path(step)):
            version, step = step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(self._manifest_path(version + step))
        return version

    def _manifest(self) -> dict:
        if self._draft is not None:
            return self._draft
        if not (version := self._latest_version()):
            return {"version": 0, "tables": {}, "notes": {}}
        stream = self._files.open(self._manifest_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _publish(self, manifest: dict) -> None:
        temp_path = self._path(f"manifests/_{uuid.uuid4().hex}")
        final_path = self._manifest_path(manifest["version"])
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(f"another writer has changed {self.folder} meanwhile")


@dataclass(frozen=True)
class StoredTable:
    """A table in a ``Store``, partitioned by the SQL expression ``partition`` cast to a string.

    ``combine`` merges rows from separate appends into the table's current rows, for example by summing them.
    """

    store: Store
    name: str
    schema: StructType
    partition: str = "month"
    combine: Callable[[DataFrame], DataFrame] | None = None

    def partitions(self) -> list[str]:
        return sorted(
            part for part, entries in self.store.folders(self.name).items() if entries
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read ``partitions`` (all by default) without listing or opening files in other partitions."""
        return self._combined(self.appended(partitions))

    def appended(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Like ``read``, but return the rows as stored, without applying ``combine``."""
        folders = self.store.folders(self.name)
        selected_partitions = folders if partitions is None else set(partitions)
        return self._load(
            [entry for part in selected_partitions for entry in folders.get(part, [])]
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Existing data is rewritten only when a partition reaches the compaction threshold."""
        with self.store.commit():
            folders, level = self.store.folders(self.name), 0
            while to_compact := [
                part
                for part in self._add(df, level)
                if _needs_compaction(folders[part], level)
            ]:
                df = self._load(
                    [
                        entry
                        for part in to_compact
                        for entry in folders[part][-FOLDERS_PER_MERGE:]
                    ]
                )
                folders.update(
                    {part: folders[part][:-FOLDERS_PER_MERGE] for part in to_compact}
                )
                level += 1

    def rewrite(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from those same partitions."""
        with self.store.commit():
            self.drop(partitions)
            self._add(df, 0)

    def drop(self, partitions: Iterable[str]) -> None:
        with self.store.commit():
            for part in partitions:
                self.store.folders(self.name).pop(part, None)

    def _combined(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(self.combine(df) if self.combine else df, self.schema)

    def _load(self, entries: list) -> DataFrame:
        if not entries:
            return empty_frame(self.store.spark, self.schema)
        paths = (f"{self.store.folder}/{folder}" for folder, _ in entries)
        return self.store.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _add(self, df: DataFrame, level: int) -> list[str]:
        folder = f"{self.name}/{uuid.uuid4().hex}"
        observation = Observation()
        output_df = self._combined(df).withColumn(
            "part", expr(self.partition).cast("string")
        )
        observed_df = output_df.observe(observation, collect_set("part").alias("parts"))
        observed_df.write.parquet(f"{self.store.folder}/{folder}", partitionBy="part")
        written_partitions = observation.get["parts"]
        for part in written_partitions:
            self.store.folders(self.name).setdefault(part, []).append(
                [f"{folder}/part={part}", level]
            )
        return written_partitions


def _needs_compaction(entries: list, level: int) -> bool:
    return sum(entry_level == level for _, entry_level in entries) >= FOLDERS_PER_MERGE
