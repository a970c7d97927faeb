"""From raw documents to packed training sequences, in five stages that each save their result.

Every stage except the last preserves its input columns, regardless of their names, and empty input gives empty output.
The first stage drops texts that are null or contain no letters. From the second stage on, document ids are unique: rows
with a null id are dropped, and duplicate ids keep the row with the maximum text value. Long texts are never truncated.
"""

from __future__ import annotations

import argparse
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from domainsieve.llm.decontamination import drop_contaminated
from domainsieve.llm.language import filter_by_language_confidence
from domainsieve.llm.lines import drop_duplicate_lines
from domainsieve.llm.near_duplicates import drop_near_duplicates
from domainsieve.llm.packing import VOCABULARY, tokenise_and_split, pack_pieces
from domainsieve.llm.tables import read_table
from domainsieve.llm.vocabularies import Vocabulary
from domainsieve.session import build_session
from domainsieve.sources.scratch import new_scratch_path
from domainsieve.sources.tables import path_exists


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the corpus languages."""
    return filter_by_language_confidence(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    return drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence."""
    return pack_pieces(
        tokenise_and_split(docs, Vocabulary.read(VOCABULARY)).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def _resolve_stage_dir(
    spark: SparkSession, base_dir: str, stage_name: str
) -> tuple[str, bool]:
    """Return the stage's output path and whether it is complete, skipping directories left by failed attempts."""
    for attempt in itertools.count(1):
        path = (
            f"{base_dir}/{stage_name}"
            if attempt == 1
            else f"{base_dir}/{stage_name}-{attempt}"
        )
        if (is_complete := path_exists(spark, f"{path}/_SUCCESS")) or not path_exists(
            spark, path
        ):
            return path, is_complete


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory named after it under ``output_dir``, which defaults to a new shared scratch
    directory. Reusing the directory of an interrupted run resumes from its completed stages; nothing is overwritten.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        path, is_complete = _resolve_stage_dir(spark, base_dir, stage_name)
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder in which each stage saves its result"
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
