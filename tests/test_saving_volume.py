from __future__ import annotations

import pyarrow.parquet as pq

from domainsieve.sources.schemas import SEGMENT_VISITS_SCHEMA
from domainsieve.sources.tables import MonthTable
from tests.helpers import assert_rows
from tests.volumes import generate_visits


def test_write_disables_dictionary_encoding_for_subscriber_and_domain_columns(
    spark, tmp_path
):
    visits_df = generate_visits(spark, 60, 30, 10).selectExpr(
        "*", "'s' AS segment", "'202501' AS month"
    )
    MonthTable(spark, str(tmp_path), SEGMENT_VISITS_SCHEMA).write(visits_df)
    footers = (
        pq.read_metadata(path).to_dict() for path in tmp_path.glob("*/*.parquet")
    )
    columns = (
        column
        for footer in footers
        for row_group in footer["row_groups"]
        for column in row_group["columns"]
    )
    assert {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    } == {"segment"}


def test_write_handles_more_partitions_than_concurrent_writers_and_preserves_session_conf(
    spark, tmp_path
):
    month_expr = "string(200001 + id % 40 * 100) AS month"
    visits_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id)", "'s' AS segment", "'d' AS domainname", month_expr
    )
    table = MonthTable(spark, str(tmp_path), SEGMENT_VISITS_SCHEMA)
    original_conf = dict(spark.conf.getAll)
    assert table.write(visits_df) == [f"{year}01" for year in range(2000, 2040)]
    assert_rows(table.read(), [tuple(row) for row in visits_df.collect()])
    assert dict(spark.conf.getAll) == original_conf
