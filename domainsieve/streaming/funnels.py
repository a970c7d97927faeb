"""Campaign funnels per domain, updated incrementally from the stream of campaign results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from domainsieve.config import DEFAULTS, CampaignPolicy
from domainsieve.functions.funnel import MEASURES, funnel_rates
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.campaigns import compute_subscriber_funnels
from domainsieve.operators.joins import (
    fits_broadcast,
    lookup_join,
    get_shuffle_partitions,
)
from domainsieve.operators.snapshots import (
    Snapshot,
    materialize_preserving_partitioning,
    snapshot,
    snapshot_with_months,
)
from domainsieve.sources.frames import union_all
from domainsieve.sources.schemas import BIGINT, TEXT, schema
from domainsieve.sources.tables import MonthTable
from domainsieve.streaming.base import StreamJob
from domainsieve.streaming.state import running_totals_table

_TOTALS_SCHEMA = schema(
    month=TEXT, domainname=TEXT, segment=TEXT, **dict.fromkeys(MEASURES, BIGINT)
)
_PENDING_SCHEMA = schema(month=TEXT, id=TEXT, **dict.fromkeys(MEASURES, BIGINT))


class FunnelStream(StreamJob):
    """Joins each micro-batch of ``facts`` to the static ``visits`` table and updates the per-domain funnel totals.

    Each batch is aggregated by subscriber before the join and broadcast if it fits, to avoid shuffling the visits.
    For larger batches, a month's visits are repartitioned by subscriber and cached until its files change.
    Results for a month with no visits are buffered until the first batch or catch-up after its discovery run.
    """

    def __init__(
        self,
        facts: DataFrame,
        visits: MonthTable,
        folder: str,
        policy: CampaignPolicy = DEFAULTS.campaigns,
    ):
        super().__init__(
            facts.select("month", "id", "campaign_type", *MEASURES), folder
        )
        self._visits = visits
        self._policy = policy
        self._partitioned: dict[str, tuple[set[str], DataFrame]] = {}
        self._totals = running_totals_table(
            self.store, "domain_funnels", _TOTALS_SCHEMA, "month", MEASURES
        )
        self._waiting = running_totals_table(
            self.store, "waiting_results", _PENDING_SCHEMA, "month", MEASURES
        )

    def add_batch(self, batch_df: DataFrame) -> None:
        self._credit_waiting()
        funnels, months = snapshot_with_months(
            compute_subscriber_funnels(batch_df, self._policy)
        )
        ready_months = self._discovered(months)
        self._credit(funnels, ready_months)
        if ready_months != months:
            self._waiting.append(funnels.rows.filter(~col("month").isin(*ready_months)))

    def catch_up(self) -> None:
        super().catch_up()
        self._credit_waiting()

    def result(self) -> DataFrame:
        return self._totals.read().withColumns(funnel_rates())

    def _discovered(self, months: list[str]) -> list[str]:
        return [month for month in months if not self._visits.read([month]).isEmpty()]

    def _credit(self, funnels: Snapshot, months: list[str]) -> None:
        if fits_broadcast(funnels) or not months:
            self._totals.append(
                lookup_join(self._complete_visits(months), funnels, ["month", "id"])
            )
            return
        funnels_by_month = {
            month: funnels.rows.filter(col("month") == month).drop("month")
            for month in months
        }
        joined_dfs = (
            self._by_subscriber(month).join(df.hint("merge"), "id")
            for month, df in funnels_by_month.items()
        )
        self._totals.append(union_all(joined_dfs))

    def _complete_visits(self, months: list[str]) -> DataFrame:
        return self._visits.read(months).filter(
            all_not_null("id", "segment", "domainname")
        )

    def _by_subscriber(self, month: str) -> DataFrame:
        visits = self._complete_visits([month])
        input_files = set(visits.inputFiles())
        month_files = {
            file for file in input_files if f"={month}/" in file
        } or input_files
        if month not in self._partitioned or self._partitioned[month][0] != month_files:
            partitioned_df = visits.repartition(
                get_shuffle_partitions(visits.sparkSession), "id"
            ).sortWithinPartitions("id")
            self._partitioned[month] = month_files, materialize_preserving_partitioning(
                partitioned_df
            )
        return self._partitioned[month][1]

    def _credit_waiting(self) -> None:
        if ready_months := self._discovered(self._waiting.partitions()):
            with self.store.commit():
                self._credit(snapshot(self._waiting.read(ready_months)), ready_months)
                self._waiting.drop(ready_months)
