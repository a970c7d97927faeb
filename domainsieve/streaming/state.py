"""State tables that streaming jobs persist across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from domainsieve.functions.funnel import sum_columns
from domainsieve.functions.months import utc_day
from domainsieve.operators.joins import likely_matches, flag_new_rows
from domainsieve.operators.snapshots import materialize
from domainsieve.sources.schemas import TEXT, TIMESTAMP, schema
from domainsieve.sources.store import Store, StoredTable

HITS_SCHEMA = schema(id=TEXT, domainname=TEXT, visit_ts=TIMESTAMP, day=TEXT)


def utc_day_string(timestamp_col: str) -> Column:
    return utc_day(timestamp_col).cast("string")


def hit_table(store: Store) -> StoredTable:
    """Return the table of deduplicated requests, partitioned by the UTC day of ``visit_ts``."""
    return StoredTable(store, "hits", HITS_SCHEMA, "day")


def flag_new_hits(
    hits: StoredTable,
    visits: DataFrame,
    join_keys: Sequence[str],
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, list[str]]:
    """Return distinct ``visits`` and stored hits matching on ``join_keys``, flagged with ``is_new``, and their days.

    ``repartition`` is applied to both the visits and the stored hits before they are compared.
    """
    observation = Observation()
    visits_with_day = repartition(visits).withColumn("day", utc_day_string("visit_ts"))
    incoming_hits = materialize(
        visits_with_day.observe(observation, collect_set("day").alias("days"))
    )
    days = observation.get["days"]
    existing_hits = repartition(
        likely_matches(hits.read(days), incoming_hits, join_keys)
    )
    return materialize(flag_new_rows(incoming_hits, existing_hits)), days


def running_totals_table(
    store: Store,
    name: str,
    table_schema: StructType,
    partition: str,
    measures: Sequence[str],
) -> StoredTable:
    """Return a table that sums ``measures`` across appends, grouped by all other columns."""
    keys = [column for column in table_schema.names if column not in measures]
    return StoredTable(
        store,
        name,
        table_schema,
        partition,
        lambda df: df.groupBy(*keys).agg(*sum_columns(*measures)),
    )
