"""Delete opted-out subscribers from stored tables and report what was removed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit

from domainsieve.functions.nulls import all_not_null
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import Snapshot, snapshot
from domainsieve.sources.frames import literal_frame, union_all
from domainsieve.sources.schemas import BIGINT, TEXT, schema
from domainsieve.sources.tables import MonthTable, WholeTable

ERASURE_REPORT_SCHEMA = schema(
    source=TEXT,
    month=TEXT,
    rows_before=BIGINT,
    rows_after=BIGINT,
    erased_ids=BIGINT,
    ids_after=BIGINT,
)

Tables = Mapping[str, MonthTable | WholeTable]


def _read_ids(table: MonthTable | WholeTable) -> DataFrame:
    return table.read().selectExpr(
        "id", "month" if isinstance(table, MonthTable) else "string(NULL) AS month"
    )


def _count_rows_and_ids(
    tables: Tables, opt_out_ids: Snapshot, id_sql: str
) -> dict[tuple, tuple[int, int, int]]:
    """Count total rows, distinct values of ``id_sql`` and opted-out rows per table and month."""
    stored_ids = union_all(
        _read_ids(table).withColumn("source", lit(name))
        for name, table in tables.items()
    )
    grouped = lookup_join(stored_ids, opt_out_ids, ["id"], "left").groupBy(
        "source", "month"
    )
    counts = grouped.agg(count("*"), count_distinct(expr(id_sql)), count("is_listed"))
    return {row[:2]: row[2:] for row in counts.collect()}


def erase_subscribers(tables: Tables, opt_outs: DataFrame) -> DataFrame:
    """Delete all rows for the ids in ``opt_outs`` and return a report of counts read from the tables before and after.

    Only months containing an opted-out id are rewritten, so the operation is idempotent. Rows with a null id are kept.
    """
    opt_out_ids = snapshot(
        opt_outs.filter(all_not_null("id"))
        .selectExpr("id", "true AS is_listed")
        .distinct()
    )
    before = _count_rows_and_ids(tables, opt_out_ids, "if(is_listed, id, NULL)")
    for name, table in tables.items():
        months = [
            month
            for (source, month), (_, num_erased, _) in before.items()
            if source == name and num_erased
        ]
        if months and isinstance(table, MonthTable):
            table.rewrite(
                lookup_join(table.read(months), opt_out_ids, ["id"], "left_anti"),
                months,
            )
        elif months:
            table.rewrite(lookup_join(table.read(), opt_out_ids, ["id"], "left_anti"))
    after = _count_rows_and_ids(tables, opt_out_ids, "id")
    if failed_partitions := [
        partition for partition, (_, _, opt_out_rows) in after.items() if opt_out_rows
    ]:
        raise RuntimeError(f"listed ids are still stored in {failed_partitions}")
    report_rows = []
    for partition, (rows_before, num_erased, _) in before.items():
        rows_after, ids_after, _ = after.get(partition, (0, 0, 0))
        report_rows.append((*partition, rows_before, rows_after, num_erased, ids_after))
    return literal_frame(opt_outs.sparkSession, report_rows, ERASURE_REPORT_SCHEMA)
