"""Check that corpus queries expressible in SQL return the same rows as their SQL definitions."""

from __future__ import annotations

import duckdb
import pytest

from domainsieve.definitions import get_sql_definition
from domainsieve.llm.decontamination import benchmark_contamination
from domainsieve.llm.near_duplicates import ngram_jaccard_join
from domainsieve.llm.substrings import substring_dedup
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    "query", [benchmark_contamination, substring_dedup, ngram_jaccard_join]
)
def test_query_matches_sql_definition(spark, tiny_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tiny_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(get_sql_definition(query.__name__))
        result_df = query(spark, tiny_tables)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
