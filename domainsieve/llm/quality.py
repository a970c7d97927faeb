"""Quality filters based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so low-quality text tokenises abnormally: too few or too many
characters per token, many byte-fallback tokens, or low token entropy. Normal ranges vary widely across languages and
scripts, so tolerance bands are fitted per language and script.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile,
    size,
    when,
)

from domainsieve.llm.tables import read_table, snapshot_coalesced
from domainsieve.llm.vocabularies import Vocabulary, encoder
from domainsieve.llm.words import (
    Words,
    counts_to_offsets,
    covered,
    find_duplicate_windows,
    raw_bytes,
    runs,
)
from domainsieve.llm.workers import map_texts
from domainsieve.operators.joins import lookup_join

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SCRIPTS = (
    "Other",
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)
# The token entropy of long prose levels off near that of a uniform distribution over this many tokens.
_ENTROPY_PLATEAU = 256
_MEASURES_SCHEMA = (
    "doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric from its group median: ``spreads`` interquartile ranges, at least ``margin``.

    ``lowest`` and ``highest`` are absolute bounds for every group, so a uniformly low-quality group cannot pass just by
    being consistent. If ``open_above`` is set, ``highest`` is the only upper bound.
    """

    measure: str
    margin: float
    lowest: float
    highest: float
    spreads: float = 4.0
    open_above: bool = False


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", margin=0.25, lowest=0.25, highest=8.0),
        ToleranceBand("fallback_share", margin=0.1, lowest=0.0, highest=0.95),
        ToleranceBand(
            "token_entropy",
            margin=0.085,
            lowest=0.4,
            highest=2.0,
            spreads=2.0,
            open_above=True,
        ),
    )


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table mapping each UTF-16 code unit to its index in ``SCRIPTS``."""
    lookup = np.zeros(1 << 16, np.int32)
    bmp_chars = "".join(map(chr, range(1 << 16)))
    for script_index, script in enumerate(SCRIPTS[1:], 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", bmp_chars):
            lookup[match.start() : match.end()] = script_index
    return lookup


def _detect_dominant_script(text: str) -> str:
    counts = np.bincount(
        _build_script_lookup().take(np.frombuffer(text.encode("utf-16-le"), "<u2")),
        minlength=1,
    )
    counts[0] = 0
    return SCRIPTS[counts.argmax()]


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(
    words: Words, dictionary: pa.DictionaryArray
) -> np.ndarray:
    """Count the words in each text that belong to a word trigram repeated within that text."""
    word_ids = dictionary.indices.to_numpy() + np.repeat(
        np.arange(len(words.counts)) << 32, words.counts
    )
    starts = words.windows(3)
    duplicate_starts = starts[
        np.concatenate(find_duplicate_windows(word_ids, starts, 3))
    ]
    return words.totals(covered(duplicate_starts, duplicate_starts + 3, len(words)))


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(texts)
    symbol_mask = bytes(data).translate(
        bytes(byte in b"#*$%&|<>" for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(symbol_mask, bool)), offsets)
    )


def _compute_fertility(
    vocabulary: Vocabulary,
    words: Words,
    dictionary: pa.DictionaryArray,
    n_chars: np.ndarray,
) -> np.ndarray:
    """Return characters per token, byte-fallback share and normalised token entropy, one row per metric."""
    tokeniser = encoder(vocabulary)
    token_ids, word_offsets = tokeniser.encode_words(dictionary)
    doc_offsets = word_offsets[words.edges]
    n_tokens = np.maximum(np.diff(doc_offsets), 1)
    doc_token_keys = np.sort(
        np.repeat(np.arange(len(n_tokens)) << 32, np.diff(doc_offsets)) | token_ids
    )
    starts, counts = runs(doc_token_keys)
    doc_indices = doc_token_keys[starts] >> 32
    token_probs = counts / n_tokens[doc_indices]
    entropy = np.bincount(
        doc_indices, -token_probs * np.log2(token_probs), len(n_tokens)
    )
    n_fallback = np.diff(
        counts_to_offsets(tokeniser.is_fallback[token_ids])[doc_offsets]
    )
    return np.stack(
        [
            n_chars / n_tokens,
            n_fallback / n_tokens,
            entropy / np.log2(np.clip(n_tokens, 2, _ENTROPY_PLATEAU)),
        ]
    )


def _measure_batch(
    vocabularies: Sequence[Vocabulary], batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words(batch["text"])
    texts = batch["text"].fill_null("").to_pylist()
    dictionary = words.dictionary()
    n_chars = words.totals(
        pc.utf8_length(dictionary.dictionary.cast("large_string"))
        .take(dictionary.indices)
        .to_numpy()
    )
    fertility = np.mean(
        [
            _compute_fertility(vocabulary, words, dictionary, n_chars)
            for vocabulary in vocabularies
        ],
        axis=0,
    )
    chars_per_token, fallback_share, entropy = (
        pa.array(values, mask=words.counts == 0) for values in fertility
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang": batch["lang"],
            "script": [_detect_dominant_script(text) for text in texts],
            "n_words": words.counts,
            "word_chars": n_chars,
            "n_symbols": _count_symbols(batch["text"]),
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_trigram_words(words, dictionary),
            "chars_per_token": chars_per_token,
            "fallback_share": fallback_share,
            "token_entropy": entropy,
        }
    )


def measure_fertility(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Compute each row's word counts, dominant script and three fertility metrics averaged over ``vocabularies``.

    Whitespace produces no tokens. ``token_entropy`` is normalised by the maximum entropy for the text's token count,
    capped at 256 tokens. A missing or null ``lang`` defaults to ``und``, and texts without words have null metrics.
    """
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    input_df = docs.select(
        col("doc_id").cast("long"), coalesce(lang, lit("und")).alias("lang"), "text"
    )
    return map_texts(input_df, partial(_measure_batch, vocabularies), _MEASURES_SCHEMA)


def fit_bands(metrics_df: DataFrame, bands: Sequence[ToleranceBand]) -> DataFrame:
    """Compute ``<measure>_low`` and ``<measure>_high`` from the quartiles of each language and script group.

    Values are rounded first, so the exact quartiles come from small histograms that are combined on the map side.
    """
    quartiles = [
        percentile(F.round(band.measure, 3), [0.25, 0.5, 0.75]).alias(band.measure)
        for band in bands
    ]
    bounds = []
    for band in bands:
        q1, median, q3 = (col(band.measure)[i] for i in range(3))
        tolerance = greatest((q3 - q1) * band.spreads, lit(band.margin))
        bounds.append(
            greatest(median - tolerance, lit(band.lowest)).alias(f"{band.measure}_low")
        )
        upper_bound = (
            lit(band.highest)
            if band.open_above
            else least(median + tolerance, lit(band.highest))
        )
        bounds.append(upper_bound.alias(f"{band.measure}_high"))
    return (
        metrics_df.groupBy("lang", "script")
        .agg(*quartiles)
        .select("lang", "script", *bounds)
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the ``measure_fertility`` columns plus ``base_failed``, the ``out_of_band`` metric names and ``kept``.

    A text fails the base rules if it is too short or too repetitive. Bands are fitted on the remaining texts, counting
    duplicates once. Texts without a language are grouped by script. Band bounds are inclusive.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty texts have no
    words and fail. Long texts are not truncated. Other columns are ignored, and empty input gives an empty result.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    failed = (col("n_words") < rules.min_words) | too_repetitive
    metrics_df = snapshot_coalesced(
        measure_fertility(docs, vocabularies).withColumn("base_failed", failed)
    ).rows
    bands = snapshot_coalesced(
        fit_bands(
            metrics_df.filter("NOT base_failed").drop("doc_id").distinct(), rules.bands
        )
    )
    violations = [
        when(~col(name).between(col(f"{name}_low"), col(f"{name}_high")), name)
        for name in (band.measure for band in rules.bands)
    ]
    return (
        lookup_join(metrics_df, bands, ["lang", "script"], "left")
        .select(
            *metrics_df.columns, array_compact(array(*violations)).alias("out_of_band")
        )
        .withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))
    )


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, filter decision and fertility metrics for each document."""
    vocabularies = [Vocabulary.read(name) for name in VOCABULARIES]
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), vocabularies
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
        array_join("out_of_band", ",").alias("out_of_band"),
    )
