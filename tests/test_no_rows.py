"""Check that every query handles empty input tables."""

from __future__ import annotations

import pytest

from domainsieve.queries import available_queries

QUERIES = available_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_empty_result(spark, no_rows, name):
    assert QUERIES[name](spark, no_rows).collect() == []
