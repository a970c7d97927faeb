from __future__ import annotations

import json

import pytest

from domainsieve.cli import main
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.schemas import RAW_SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.helpers import assert_rows, data_files, records, write_rows


def test_monthly_pipeline_end_to_end(spark, awkward, tmp_path, caplog):
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "out"
    settings_path.write_text(json.dumps({"traffic": {"min_tps": 0.5}}))
    io_args = ["--input", awkward, "--output", str(output_dir)]
    main(
        ["run", *io_args, "--run-date", "2025-03-15", "--settings", str(settings_path)]
    )
    exported = Outputs(spark, str(output_dir)).export.read(["202502"]).collect()
    assert exported and min(row.tps for row in exported) >= 0.5
    assert f"graded domains, 202502: row_count={len(exported)}" in caplog.text

    table_by_command = {
        "audience": "target_audience_csv",
        "history": "grade_history",
        "hits": "current_hits",
    }
    for command, table in {
        **table_by_command,
        "quarantine": "campaign_quarantine",
        "charts": "level_counts",
    }.items():
        main([command, *io_args])
        assert data_files(output_dir / table)

    write_rows(
        tmp_path / "landing/campaign_facts/0.parquet",
        "campaign_facts",
        make_edge_case_tables()["campaign_facts"],
    )
    main(["stream", "funnels", *io_args, "--landing", str(tmp_path / "landing")])
    assert list(output_dir.glob("streams/funnels/domain_funnels/*/part=202502/part-*"))

    saved_output_args = [
        "--input",
        str(tmp_path / "no raw tables"),
        "--output",
        str(output_dir),
        "--month",
        "202502",
    ]
    main(
        [
            "query",
            "greedy_reach_plan",
            *saved_output_args,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    recompute_args = [
        "--input",
        awkward,
        "--settings",
        str(settings_path),
        "--month",
        "202502",
    ]
    main(
        [
            "query",
            "greedy_reach_plan",
            *recompute_args,
            "--save",
            str(tmp_path / "recomputed"),
        ]
    )
    plan = spark.read.parquet(str(tmp_path / "saved")).collect()
    assert plan and {row.domainname for row in plan} <= {
        row.domainname for row in exported
    }
    assert_rows(spark.read.parquet(str(tmp_path / "recomputed")), plan)

    main(
        [
            "compare",
            str(output_dir),
            str(tmp_path / "empty run"),
            "--save",
            str(tmp_path / "compared"),
        ]
    )
    assert {
        row.shared_domains
        for row in spark.read.parquet(str(tmp_path / "compared")).collect()
    } == {0}
    main(
        [
            "erase",
            "--output",
            str(output_dir),
            "--ids",
            f"{awkward}/domain_visits.parquet",
        ]
    )
    assert (
        Outputs(spark, str(output_dir))
        .method_matches.read()
        .filter("id IS NOT NULL")
        .isEmpty()
    )


def test_try_rules_supports_orc_input(spark, tmp_path, capsys):
    tables = {"domain_visits": [{"id": "u", "domainname": "a.test"}]}
    for name, schema in RAW_SCHEMAS.items():
        records(spark, schema, tables.get(name, []), month="202501").write.orc(
            str(tmp_path / f"{name}.orc")
        )
    (tmp_path / "trial.csv").write_text(
        "text,segment,month,method\na.test,homes,202501,ws\n"
    )
    main(
        [
            "try-rules",
            str(tmp_path / "trial.csv"),
            "--input",
            str(tmp_path),
            "--input-format",
            "orc",
        ]
    )
    assert "|202501|homes|subscriber|1|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_discover_with_csv_rules_and_catalog_table_is_queryable_with_sql(
    spark, no_rows, tmp_path
):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_bytes(
        b'text,segment,month,method\r\na.test,"home, garden",202501,ws\r\nb.test,hosts,202501,sh\r\n'
    )
    requests_sql = """SELECT 'u' AS id, explode(array('a.test', 'b.test')) AS domainname, 202501 AS month,
                         NULL AS visit_ts, NULL AS loaded_at"""
    spark.sql(requests_sql).createOrReplaceTempView("requests")
    io_args = ["--input", no_rows, "--output", str(tmp_path / "out")]
    main(
        [
            "discover",
            *io_args,
            "--rules",
            str(rules_path),
            "--table",
            "domain_visits=requests",
        ]
    )

    statement = "SELECT * FROM segment_visits LEFT JOIN scored_universe USING (id)"
    main(["sql", statement, *io_args, "--save", str(tmp_path / "answer")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "answer")),
        [("u", "home, garden", "a.test", "202501", None)],
    )


def test_queries_are_listed_and_saved(spark, tiny_tables, tmp_path, capsys):
    main(["list"])
    assert "rule_yield: Measure what each rule finds" in capsys.readouterr().out
    main(
        [
            "query",
            "campaign_product_groups",
            "--input",
            tiny_tables,
            "--save",
            str(tmp_path / "groups"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "groups"))
        .select("product_group")
        .distinct()
        .count()
        == 3
    )


@pytest.mark.parametrize(
    "option",
    [["--month", "202513"], ["--settings", "missing.json"], ["--table", "a=b"]],
)
def test_invalid_option_fails_fast(option, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["discover", "--input", str(tmp_path), "--output", str(tmp_path), *option])
    assert option[1] in capsys.readouterr().err
