from __future__ import annotations

import pytest

from domainsieve.sources.schemas import BIGINT, TEXT, schema
from domainsieve.sources.store import Store, StoredTable
from domainsieve.streaming.state import running_totals_table
from tests.helpers import assert_rows, make_df

COUNTS_SCHEMA = schema(month=TEXT, n=BIGINT)


def counts(spark, *rows):
    return make_df(spark, "month string, n long", rows)


def test_appended_directories_are_compacted_by_generation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("domainsieve.sources.store.FOLDERS_PER_MERGE", 2)
    table = running_totals_table(
        Store(spark, str(tmp_path)), "counts", COUNTS_SCHEMA, "month", ["n"]
    )
    table.append(counts(spark, ("202412", 100)))
    for n in range(1, 6):
        table.append(counts(spark, ("202501", n)))
    assert_rows(table.read(), [("202412", 100), ("202501", 15)])
    reopened_store = Store(spark, str(tmp_path))
    generations = {
        partition: [generation for _, generation in entries]
        for partition, entries in reopened_store.folders("counts").items()
    }
    assert generations == {"202412": [0], "202501": [2, 0]}
    assert len(reopened_store.unused_folders()) == 6


def test_failed_commit_rolls_back_tables_and_metadata(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table_a, table_b = (StoredTable(store, name, COUNTS_SCHEMA) for name in "ab")
    table_a.append(counts(spark, ("202501", 1)))
    with pytest.raises(OSError), store.commit():
        table_a.rewrite(table_a.read().selectExpr("month", "n + 1 AS n"), ["202501"])
        table_b.append(table_a.read())
        store.notes["batch"] = 1
        raise OSError
    assert_rows(table_a.read(), [("202501", 1)])
    assert table_b.read().isEmpty() and store.notes == {}


def test_rejects_concurrent_writer(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another writer"):
        with Store(spark, str(tmp_path)).commit(), Store(spark, str(tmp_path)).commit():
            pass
