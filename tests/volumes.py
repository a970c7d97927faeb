"""Helpers for generating synthetic visits and measuring broadcast counts and shuffle size."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from domainsieve.operators.joins import BROADCAST_SETTING
from domainsieve.operators.snapshots import materialize
from domainsieve.session import session_settings


def generate_visits(
    spark: SparkSession,
    num_subscribers: int,
    num_domains: int,
    visits_per_subscriber: int,
) -> DataFrame:
    """Generate about ``visits_per_subscriber`` distinct visits for each subscriber, within one of three domain clusters."""
    subscriber_expr = f"id % {num_subscribers}"
    domain_expr = f"pmod(xxhash64(id), {num_domains // 3}) * 3 + {subscriber_expr} % 3"
    df = spark.range(num_subscribers * visits_per_subscriber, numPartitions=4)
    return materialize(
        df.selectExpr(
            f"md5(string({subscriber_expr})) AS id",
            f"md5(string({domain_expr})) AS domainname",
        ).distinct()
    )


def collect_with_broadcast_count(
    spark: SparkSession, broadcast_limit: int, compute: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Collect ``compute()`` under ``broadcast_limit`` and return the rows and the number of ``F.broadcast`` calls."""
    with session_settings(spark, {BROADCAST_SETTING: str(broadcast_limit)}):
        with patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
            return compute().collect(), broadcast_spy.call_count


def collect_with_shuffle_bytes(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Collect ``compute()`` in a local session and return the rows and the size in bytes of the new shuffle files."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    rows, shuffle_bytes = compute().collect(), 0
    for file in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes
