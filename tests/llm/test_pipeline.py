from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from tests.helpers import data_files, make_df
from tests.llm.corpus import apply_random_edits, random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "xx", None, text and len(text) or None)
            for doc_id, text in rows
        ],
    )
    with_conflicting_columns(docs_df).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(
        spark, "item_id long, text string", [(1, random_text("item", 30))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    base_text = f"{random_text(1, 150)}\n{random_text('footer', 12)}"
    near_duplicate_text = apply_random_edits(base_text, 0, 2).replace("0 ", "0\n")
    rows = [
        (1, base_text),
        (2, base_text),
        (3, f"{random_text(3, 80)}\n{random_text('footer', 12)}"),
        (4, near_duplicate_text),
        (5, "12 34"),
    ]
    rows += [
        (6, f"{random_text(6, 70)} {random_text('item', 12)}"),
        (7, None),
        (8, ""),
        (9, random_text(9, 30_000)),
    ]
    rows += [(10, random_text(10, 60))] * 2 + [(None, random_text(0, 60))]
    return data_dir, run(spark, write_corpus(spark, data_dir, rows), f"{data_dir}/out")


def test_each_stage_removes_expected_documents(spark, finished):
    data_dir, packed_df = finished
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}") for name, _ in STAGES[:-1]
    ]
    doc_ids_by_stage = [
        sorted(row.doc_id or 0 for row in df.select("doc_id").collect())
        for df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 6, 9, 10, 10],
        [1, 3, 4, 6, 9, 10],
        [1, 3, 6, 9, 10],
        [1, 3, 9, 10],
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert stage_dfs[-1].filter("doc_id = 3").select("text", "n_chars").first() == (
        random_text(3, 80),
        len(random_text(3, 80)),
    )
    assert {row.doc_id for row in packed_df.collect()} == {1, 3, 9, 10}


def test_rerun_reuses_completed_stages(spark, finished):
    data_dir, packed_df = finished
    files_before = data_files(data_dir)
    assert run(spark, str(data_dir), f"{data_dir}/out").count() == packed_df.count()
    assert data_files(data_dir) == files_before

    # Remove the success marker to simulate an interrupted final stage.
    (data_dir / "out/best_fit_packing/_SUCCESS").unlink()
    assert run(spark, str(data_dir), f"{data_dir}/out").count() == packed_df.count()
    assert {path.parent.name for path in data_files(data_dir) ^ files_before} == {
        "best_fit_packing-2"
    }


def test_empty_input(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []
