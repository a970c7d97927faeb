"""Null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the file scan."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
