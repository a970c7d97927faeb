"""Streaming version of the discovery job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from domainsieve.jobs.discovery import discover
from domainsieve.session import session_settings
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.schemas import SEGMENT_VISITS_SCHEMA
from domainsieve.sources.store import StoredTable
from domainsieve.streaming.base import StreamJob

VISIT_FEEDS = ("label_visits", "domain_visits", "host_visits")
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class SegmentVisitStream(StreamJob):
    """Appends deduplicated segment visits to a month-partitioned table.

    The three ``VISIT_FEEDS`` in ``inputs`` are streams; the rules and catalog are static as of job creation.
    Deduplication uses Spark's RocksDB state store, so a batch looks up only its own keys and never reads the table.
    """

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(discover(inputs), folder)
        self._table = StoredTable(self.store, "segment_visits", SEGMENT_VISITS_SCHEMA)

    def start(self, **trigger: object) -> StreamingQuery:
        with session_settings(
            self.store.spark,
            {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER},
        ):
            return super().start(**trigger)

    def add_batch(self, batch_df: DataFrame) -> None:
        self._table.append(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()
