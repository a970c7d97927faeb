"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984, Moffat's method C).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the longest context in
which it was seen, after an escape from each longer context. Symbols predicted by a longer context are excluded from
shorter ones. Counts are fixed after training, so a byte's code length depends only on the few preceding bytes. The
predicted language is the one that encodes the text in the fewest bits.

An n-gram (a context followed by one byte) is packed into an integer with its last byte least significant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from domainsieve.llm.tables import pack_row_struct, read_table, snapshot_coalesced
from domainsieve.llm.words import raw_bytes, runs
from domainsieve.llm.workers import map_texts, ship_library, text_slices
from domainsieve.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_ORDER = 6
# This byte never occurs in UTF-8, so it can safely pad the context at the start of a text.
_PADDING_BYTE = 0xFF
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class ContextLevel:
    """Sorted contexts and n-grams, with their counts, for a single context length."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Number of distinct bytes seen after each context, used as its escape weight.
    kinds: np.ndarray
    # Total count of those bytes in the next shorter context.
    excluded: np.ndarray


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (order + 1)) - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value in the sorted ``keys`` and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


class ContextTree:
    """A static PPM model for one language. The input must include every lower-order suffix of each n-gram."""

    def __init__(self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[ContextLevel] = []
        for order in range(orders.max() + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(ngrams[indices])]
            level_ngrams = ngrams[indices]
            level_counts = counts[indices]
            starts, distinct_counts = runs(level_ngrams >> 8)
            parent_counts = np.zeros_like(level_counts)
            if order:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(
                        parent.grams, _truncate_ngrams(level_ngrams, order - 1)
                    )
                ]
            totals = np.add.reduceat(level_counts, starts)
            excluded_counts = np.add.reduceat(parent_counts, starts)
            self.levels.append(
                ContextLevel(
                    level_ngrams,
                    level_counts,
                    level_ngrams[starts] >> 8,
                    totals,
                    distinct_counts,
                    excluded_counts,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        excluded_counts, num_excluded_symbols = np.zeros((2, len(ngrams)), np.int64)
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            context_idx, context_found = _search_sorted(
                level.contexts, _truncate_ngrams(ngrams[rows], order) >> 8
            )
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            ngram_idx, ngram_found = _search_sorted(
                level.grams, _truncate_ngrams(ngrams[rows], order)
            )
            weight = np.where(
                ngram_found, level.counts[ngram_idx], level.kinds[context_idx]
            )
            probs[rows] *= weight / (
                level.totals[context_idx]
                - excluded_counts[rows]
                + level.kinds[context_idx]
            )
            excluded_counts[rows], num_excluded_symbols[rows], is_pending[rows] = (
                level.excluded[context_idx],
                level.kinds[context_idx],
                ~ngram_found,
            )
        probs[is_pending] /= 256 - num_excluded_symbols[is_pending]
        return -np.log2(probs)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of ``texts`` and the offsets of the text boundaries."""
    data, offsets = raw_bytes(texts)
    padded = b"".join([bytes(7), data, bytes(1)])
    ngrams = _truncate_ngrams(np.ndarray(len(data), ">i8", padded, strides=(1,)), order)
    for position in range(order):
        padding = int.from_bytes([_PADDING_BYTE] * (order - position), "big") << 8 * (
            position + 1
        )
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] |= padding
    return ngrams, offsets


def _count_ngrams(batch: pa.RecordBatch, order: int) -> pa.RecordBatch:
    count_batches = []
    for lang in batch["lang"].unique():
        ngrams, _ = _extract_ngrams(
            batch["text"].filter(pc.equal(batch["lang"], lang)), order
        )
        ngrams, counts = np.unique(ngrams, return_counts=True)
        count_batches.append(
            pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )
        )
    return pa.concat_batches(count_batches)


def train_context_trees(
    labelled_df: DataFrame,
    order: int = 4,
    rows_per_language: int = 10_000,
    max_grams: int = 2_000_000,
) -> dict[str, ContextTree]:
    """Train one context tree per language in ``labelled_df``, skipping rows without ``text`` or ``lang``.

    Languages with more than ``rows_per_language`` rows are downsampled to about that many by text hash. Texts are
    deduplicated within each language. Only the ``max_grams`` most frequent n-grams across all languages are kept,
    which bounds the model size and prunes each tree to the depth its data supports.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    valid_df = labelled_df.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL AND text != ''"
    )
    with_counts_df = lookup_join(
        valid_df, snapshot_coalesced(valid_df.groupBy("lang").count()), ["lang"]
    )
    sample_df = (
        with_counts_df.filter(pmod(xxhash64("text"), "count") < rows_per_language)
        .select("lang", "text")
        .distinct()
    )
    batch_counts_df = map_texts(
        sample_df,
        lambda batch: _count_ngrams(batch, order),
        "lang string, gram long, n long",
    )
    ngram_counts_df = (
        batch_counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "lang",
            "depth",
            expr("gram & (shiftleft(1L, 8 * (depth + 1)) - 1)").alias("gram"),
        )
        .agg(F.sum("n").alias("n"))
    )
    top_ngrams = (
        ngram_counts_df.orderBy(desc("n"), "depth", "lang", "gram")
        .limit(max_grams)
        .toArrow()
    )
    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        trees[lang] = ContextTree(
            *(lang_ngrams[name].to_numpy() for name in ("depth", "gram", "n"))
        )
    return trees


def compute_text_code_lengths(
    trees: Sequence[ContextTree], texts: pa.Array
) -> np.ndarray:
    """Return code lengths in bits by text (rows) and tree (columns). Each distinct n-gram is scored once per tree."""
    ngrams, offsets = _extract_ngrams(
        texts, max(len(tree.levels) for tree in trees) - 1
    )
    encoded = pa.array(ngrams).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    sort_indices = np.argsort(distinct_ngrams)
    lengths = np.empty((len(trees), len(distinct_ngrams)))
    lengths[:, sort_indices] = [
        tree.code_lengths(distinct_ngrams[sort_indices]) for tree in trees
    ]
    return np.array(
        [
            lengths.take(indices[start:end], axis=1).sum(axis=1)
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def _predict(trees: Mapping[str, ContextTree], texts: pa.Array) -> pa.StructArray:
    is_scorable = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
        zero_copy_only=False
    ) & bool(trees)
    lang, (score, bits_per_byte) = np.full(len(texts), UNDETERMINED, object), np.zeros(
        (2, len(texts))
    )
    if is_scorable.any():
        texts = texts.filter(is_scorable)
        bits = compute_text_code_lengths(list(trees.values()), texts)
        min_bits = bits.min(axis=1)
        lang[is_scorable] = np.array(list(trees), object)[bits.argmin(axis=1)]
        score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[is_scorable] = min_bits / pc.binary_length(texts).to_numpy()
    fields = [
        pa.array(lang, pa.string()),
        pa.array(score),
        pa.array(bits_per_byte, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits_per_byte"])


def predict_language(
    spark: SparkSession, trees: Mapping[str, ContextTree], text: Column | str
) -> Column:
    """Return a struct of ``lang_pred``, its probability as ``score``, and the ``bits_per_byte`` under its tree.

    The prior over languages is uniform, and ties go to the first language in ``trees``. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if ``trees`` is empty. Long texts are not truncated. Only the text
    is read, so IDs, duplicate rows and other columns do not affect the result.
    """
    ship_library(spark)
    broadcast_trees = spark.sparkContext.broadcast(trees)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(broadcast_trees.value, texts[row_slice])
                for row_slice in text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(text)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def filter_by_language_confidence(
    docs_df: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
) -> DataFrame:
    """Return the unmodified rows that are confidently classified as one of the languages labelled in ``docs_df``.

    A row is dropped if its text has no letters, scores below ``min_score`` (ambiguous language), or exceeds
    ``max_bits_per_byte`` under every tree. Without labelled training data, only texts with no letters are dropped.
    """
    trees = train_context_trees(docs_df.filter(~is_held_out()))
    if not trees:
        return docs_df.filter(col("text").rlike(r"\p{L}"))
    predictions_df = pack_row_struct(docs_df).withColumn(
        "found", predict_language(docs_df.sparkSession, trees, "row.text")
    )
    is_confident = (col("found.score") >= min_score) & (
        col("found.bits_per_byte") <= max_bits_per_byte
    )
    return predictions_df.filter(is_confident).select("row.*")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents outside the holdout set and predict the language of every row."""
    docs_df = read_table(spark, data_dir, "documents")
    prediction = predict_language(
        spark, train_context_trees(docs_df.filter(~is_held_out())), "text"
    )
    predictions_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")
