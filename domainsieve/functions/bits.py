"""Pack boolean flags into a bitmask to reduce row size during shuffles."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when

MASK_BITS = 63


def bit_mask(conditions: Iterable[Column]) -> Column:
    """Return a bitmask with bit ``i`` set when the ``i``-th condition is true. Null is treated as false."""
    flags = list(conditions)
    if not 0 < len(flags) <= MASK_BITS:
        raise ValueError(f"a mask holds 1 to {MASK_BITS} conditions, not {len(flags)}")
    bits = (
        when(flag, 1 << position).otherwise(0) for position, flag in enumerate(flags)
    )
    return reduce(Column.bitwiseOR, bits).cast("bigint")
