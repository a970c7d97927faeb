from __future__ import annotations

import csv
from types import SimpleNamespace

import pytest

from domainsieve.jobs.discovery import discover
from domainsieve.sources.csv_files import MonthlyCsv
from domainsieve.sources.inputs import Inputs, rules_from_csv, rules_from_rows
from domainsieve.sources.label_feed import (
    as_label_visits,
    label_totals,
    read_label_feed,
)
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.schemas import BIGINT, DOUBLE, TEXT, schema
from domainsieve.sources.scratch import ensure_checkpoint_dir
from domainsieve.sources.tables import MonthTable
from domainsieve.sources.views import run_sql
from tests.helpers import assert_rows, data_files, make_df, write_rows

COUNTS_SCHEMA = schema(month=TEXT, n=BIGINT)
# Synthetic strings that often fail to round-trip through CSV writers and readers.
EDGE_CASE_STRINGS = (None, "", " ", " a ", "a,b", '"', '""', 'a"b', "\\", '\\"')
EDGE_CASE_STRINGS += ("a\nb", "a\r\nb", "\r", "#a", "\\N", "null", "é")


def counts(spark, *rows):
    return make_df(spark, "month string, n long", rows)


@pytest.fixture(params=["parquet", "orc"])
def table(request, spark, tmp_path):
    month_table = MonthTable(
        spark, str(tmp_path / "table"), COUNTS_SCHEMA, request.param
    )
    month_table.write(counts(spark, ("202412", 1), ("202501", 2), ("202501", 2)))
    return month_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = MonthTable(spark, str(tmp_path / "missing"), COUNTS_SCHEMA).read()
    assert df.schema == COUNTS_SCHEMA and df.isEmpty()


def test_replace_preserves_other_partitions(spark, table):
    december_files = data_files(f"{table.path}/month=202412")
    for _ in range(2):
        assert_rows(table.replace(counts(spark, ("202501", 3))), [("202501", 3)])
    assert_rows(table.read(), [("202412", 1), ("202501", 3)])
    assert data_files(f"{table.path}/month=202412") == december_files


def test_replace_with_empty_input_is_noop(spark, table):
    files_before = data_files(table.path)
    result_df = table.replace(table.read().filter("n > 9").distinct())
    assert result_df.schema == COUNTS_SCHEMA and result_df.isEmpty()
    assert data_files(table.path) == files_before


def test_rewrite_can_clear_partition(spark, table):
    table.rewrite(
        table.read(["202412"]).selectExpr("'202502' AS month", "n"),
        ["202412", "202502"],
    )
    assert_rows(table.read(), [("202501", 2), ("202501", 2), ("202502", 1)])


def test_failed_write_preserves_existing_partition(spark, table):
    failing_df = spark.range(8).selectExpr(
        "'202501' AS month", "if(id = 7, raise_error('boom'), id) AS n"
    )
    with pytest.raises(Exception, match="boom"):
        table.write(failing_df)
    assert_rows(table.read(["202501"]), [("202501", 2)] * 2)


def test_read_by_month_prunes_partitions(table, capsys):
    table.read(["202501"]).explain("formatted")
    assert (
        "202501"
        in capsys.readouterr().out.split("PartitionFilters:")[1].splitlines()[0]
    )


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    rows = [
        (text, 1 / (3 + i) ** 9, "202501", text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    export = MonthlyCsv(
        spark, str(tmp_path), schema(first=TEXT, rate=DOUBLE, month=TEXT, last=TEXT)
    )
    written_df = export.replace(
        make_df(spark, "first string, rate double, month string, last string", rows)
    )
    assert set(map(tuple, written_df.collect())) == set(rows)

    (csv_path,) = data_files(tmp_path)
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(record["last"] for record in csv.DictReader(csv_file)) == sorted(
            text or "" for text in EDGE_CASE_STRINGS
        )


def test_csv_export_overwrites_only_months_in_input(spark, tmp_path):
    export = MonthlyCsv(spark, str(tmp_path), COUNTS_SCHEMA)
    export.replace(counts(spark, ("202412", 1), ("202501", 2), ("202501", 3)))
    export.replace(counts(spark, ("202501", 4)))
    assert export.replace(counts(spark)).isEmpty()
    assert_rows(
        export.read(["202412", "202501", "202502"]), [("202412", 1), ("202501", 4)]
    )
    assert len(data_files(tmp_path)) == 2


def test_csv_export_supports_parallel_writes(spark, tmp_path):
    df = spark.range(100, numPartitions=4).selectExpr("'202501' AS month", "id AS n")
    assert_rows(
        MonthlyCsv(spark, str(tmp_path), COUNTS_SCHEMA, single_file=False).replace(df),
        df,
    )
    assert len(data_files(tmp_path)) == 4


def test_csv_label_feed_supports_aggregation_and_discovery(spark, no_rows, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "id,domainname,label,month\n"
        'u,"[a.test, b.test]",money,202501\nv,[a.test],money,202501\n,[],"",202501\nu,,,202501\n'
    )
    feed_df = read_label_feed(spark, str(tmp_path))
    assert_rows(
        label_totals(feed_df),
        [
            ("202501", "money", "a.test", 2, 2),
            ("202501", "", "", 1, 0),
            ("202501", None, None, 1, 1),
        ],
    )
    rules_df = rules_from_rows(spark, [("money", "m", "202501", "gws")])
    inputs = Inputs.from_folder(spark, no_rows).replacing(
        label_visits=as_label_visits(feed_df), segment_rules=rules_df
    )
    assert_rows(
        discover(inputs),
        [("u", "m", "a.test", "202501"), ("v", "m", "a.test", "202501")],
    )


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    spark.sql("SELECT 'spare' AS note, 1 AS score, 7 AS id").createOrReplaceTempView(
        "model_scores"
    )
    assert_rows(
        Inputs.from_catalog(spark, {"scored_universe": "model_scores"})[
            "scored_universe"
        ],
        [("7", 1.0)],
    )


def test_rejects_rules_csv_with_wrong_column_order(spark, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "segment,text,month,method\nmoney,loan,202501,kw\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rules_from_csv(spark, str(tmp_path)).collect()


def test_run_sql_binds_parameters_and_requires_only_referenced_tables(spark, tmp_path):
    write_rows(
        tmp_path / "scored_universe.parquet",
        "scored_universe",
        [("it's", 0.5), ("other", 0.1)],
    )
    tables = Inputs.from_folder(spark, str(tmp_path)), Outputs(
        spark, str(tmp_path / "out")
    )
    assert_rows(
        run_sql(
            "SELECT score FROM Scored_Universe WHERE id = :who", *tables, who="it's"
        ),
        [(0.5,)],
    )


def test_month_filter_is_pushed_down_to_file_scan(spark, awkward, capsys):
    inputs = Inputs.from_folder(spark, awkward).for_months(["202501"])
    inputs["domain_visits"].explain("formatted")
    assert "EqualTo(month,202501)" in capsys.readouterr().out
    assert not inputs["scored_universe"].isEmpty()


def mock_cluster_session(conf, checkpoint_dirs):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    assert (
        ensure_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "/shared"}, checkpoint_dirs)
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_cluster_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["/shared"]
