"""Daily traffic per domain, aggregated from the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from domainsieve.config import DEFAULTS, TrafficBounds
from domainsieve.functions.nulls import all_not_null
from domainsieve.sources.schemas import BIGINT, DATE, TEXT, schema
from domainsieve.streaming.base import StreamJob
from domainsieve.streaming.state import hit_table, flag_new_hits, running_totals_table

_TOTALS_SCHEMA = schema(day=DATE, domainname=TEXT, hits=BIGINT, subscribers=BIGINT)
_VISITOR_KEYS = ("day", "domainname", "id")


class DailyTrafficStream(StreamJob):
    """Maintains distinct hit and subscriber counts per UTC day and domain, updating past days for late data.

    A batch's increments depend only on earlier requests with the same subscriber, domain and day.
    """

    def __init__(
        self, visits: DataFrame, folder: str, bounds: TrafficBounds = DEFAULTS.traffic
    ):
        super().__init__(
            visits.filter(all_not_null("domainname", "visit_ts")).select(
                "id", "domainname", "visit_ts"
            ),
            folder,
        )
        self._bounds = bounds
        self._hits = hit_table(self.store)
        self._totals = running_totals_table(
            self.store, "daily_traffic", _TOTALS_SCHEMA, "day", ["hits", "subscribers"]
        )

    def add_batch(self, batch_df: DataFrame) -> None:
        hits, _ = flag_new_hits(self._hits, batch_df, _VISITOR_KEYS)
        increments = hits.groupBy(*_VISITOR_KEYS).agg(
            expr("count_if(is_new) AS hits"),
            expr("bigint(bool_and(is_new) AND id IS NOT NULL) AS subscribers"),
        )
        self._hits.append(hits.filter("is_new"))
        self._totals.append(increments.filter("hits > 0"))

    def result(self) -> DataFrame:
        return self._totals.read().withColumn(
            "tps", col("hits") / self._bounds.seconds_per_day
        )
