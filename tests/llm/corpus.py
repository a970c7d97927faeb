"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "_key_hash",
    "size",
    "score",
    "found",
    "removed",
    "lines",
    "spans",
    "n_words",
    "a.b",
)


def random_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1])] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.choice([0, 1, 1])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c "),
    (-4, "one"),
    (-3, "Straße ÉTÉ  😀😀 é \x00 \x1f\x85 漢字 " + "long" * 3000),
    (-2, random_text("very long", 250_000, 10**6)),
    (-1, "a row that comes twice"),
    (-1, "a row that comes twice"),
    (2**62, "an id with two texts"),
    (2**62, "the greater of them stays"),
    (2**62, None),
    (None, "a row without an id"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def max_text_by_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Return the lexicographically largest text for each non-null ID, sorted by ID."""
    rows_with_id = (row for row in rows if row[0] is not None)
    return dict(
        sorted(
            rows_with_id,
            key=lambda row: (row[0], row[1] is not None, (row[1] or "").encode()),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str]
) -> DataFrame:
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows)
    ).coalesce(3)


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
