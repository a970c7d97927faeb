"""Skew-tolerant joins that base broadcast decisions on measured table sizes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from domainsieve.operators.snapshots import Snapshot

BROADCAST_SETTING = "spark.domainsieve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Size of one Bloom filter word in a broadcast hash table, and the offsets into the key hash that select its three bits.
_WORD_BYTES = 48
_BITS = (40, 46, 52)


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: Snapshot) -> bool:
    return table.size_bytes <= get_broadcast_limit(table.rows.sparkSession)


def _key_hash(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys, rejecting mismatched types because they hash differently and would silently fail to match."""
    left_types, right_types = (
        {name: dtype for name, dtype in df.dtypes if name in on}
        for df in (left_df, right_df)
    )
    if left_types != right_types:
        raise TypeError(f"the join keys differ in type: {left_types} and {right_types}")
    return xxhash64(*on)


def split_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the skewed keys of ``rows`` across tasks.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles and nothing
    downstream relies on its partitioning. Joining to a per-key aggregate, the usual case here, breaks that condition.
    Adding the key hash as an extra join column restores it, and gives the sort-merge join a cheap numeric leading key.
    """
    key_hash = _key_hash(rows, other, on)
    left_df, right_df = (df.withColumn("_key_hash", key_hash) for df in (rows, other))
    return left_df.join(right_df, ["_key_hash", *on], how).drop("_key_hash")


def lookup_join(
    rows: DataFrame, lookup: Snapshot, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``lookup`` to avoid shuffling ``rows``, falling back to ``split_join`` if it is too large."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), list(on), how)
    return split_join(rows, lookup.rows, on, how)


def replicated_join(rows: DataFrame, lookup: Snapshot, on: Sequence[str]) -> DataFrame:
    """Inner-join on a low-cardinality key, such as the month.

    ``lookup`` is broadcast if its measured size allows. Otherwise, ``rows`` is salted across all shuffle partitions
    and ``lookup`` is replicated once per salt.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), list(on))
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), lit(num_salts)))
    replicated_df = lookup.rows.withColumn(
        "_salt", expr(f"explode(sequence(0L, {num_salts - 1}L))")
    )
    return salted_df.join(replicated_df.hint("merge"), ["_salt", *on]).drop("_salt")


def likely_matches(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pre-filter ``rows`` to keys that may occur in the materialized table ``wanted``, treating nulls as equal.

    This reduces a large table before it is shuffled for an exact comparison with a small one. It broadcasts a blocked
    Bloom filter sized by the broadcast limit: more keys only raise the false positive rate, and no match is dropped.
    """
    key_hash = _key_hash(rows, wanted, on)
    word_index = pmod(
        key_hash, lit(max(get_broadcast_limit(rows.sparkSession) // _WORD_BYTES, 1))
    )
    bits = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, offset).cast("int")
        )
        for offset in _BITS
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_df = broadcast(
        wanted.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_mask"))
    )
    return rows.join(
        bloom_df,
        (word_index == col("_word")) & (col("_mask").bitwiseAND(mask) == mask),
        "left_semi",
    )


def flag_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Union and deduplicate both tables, setting ``is_new`` on rows missing from ``existing_df``. Nulls compare equal.

    This needs one shuffle, with map-side deduplication; ``subtract`` needs three and deduplicates last.
    """
    union_df = rows.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    return union_df.groupBy(*rows.columns).agg(bool_and("is_new").alias("is_new"))
