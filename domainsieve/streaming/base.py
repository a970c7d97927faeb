"""Shared streaming logic: reading a file source, starting a query and resuming from a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from domainsieve.sources.schemas import RAW_SCHEMAS
from domainsieve.sources.store import Store


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the schema of the raw ``table``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that maintains a table. Data and checkpoint are stored under ``folder`` to allow restarts."""

    def __init__(self, stream: DataFrame, folder: str):
        self._stream = stream
        self._progress = f"{folder}/progress"
        self.store = Store(stream.sparkSession, folder)

    @abstractmethod
    def add_batch(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the tables of ``store``. Changes are committed atomically and exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._stream.writeStream.foreachBatch(self._commit).option(
            "checkpointLocation", self._progress
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.notes.get("batch") == batch_id:
            # A committed batch is being replayed after a crash. Use the noop sink so Spark can restore its own state.
            batch_df.write.save(format="noop", mode="append")
            return
        with self.store.commit():
            if self.store.notes.get("batch", -1) > batch_id:
                raise RuntimeError(
                    f"the stream's progress in {self._progress} is behind its tables"
                )
            self.add_batch(batch_df)
            self.store.notes["batch"] = batch_id
