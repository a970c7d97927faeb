"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., WWW 2008).

A line's tokens are its distinct words, sorted by ascending frequency. Two similar lines must share a token in their
prefixes, so only the prefixes are joined. Candidate pairs must then pass the length filter, the positional filter and
a parity bitmap filter (Sandes et al. 2020) before their Jaccard similarity is verified on the original words.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count_min_sketch,
    crc32,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from domainsieve.llm.tables import (
    Workspace,
    pack_row_struct,
    deduplicate_by_id,
    read_table,
    snapshot_coalesced,
)
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import Snapshot

SIMILARITY_PERCENT = 80
SKETCH_WIDTH = 1 << 20
# This seed makes the count-min sketch's hash multiplier 1, so item i is counted in cell i. Counters follow a header.
_IDENTITY_SEED = -1962696506
_SKETCH_HEADER_BYTES = 28
# A token that occurs in more lines than this may be shared by a large group of near duplicates.
_COMMON = 256
# Lines that share a token are paired directly, without a leader, up to this many lines.
_HOT_TOKEN_THRESHOLD = 16
# One 64-bit bitmap is selective enough for lines of up to this many tokens; longer lines get a second bitmap.
_BITMAP_TOKENS = 80
_LINE_KEYS = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest", "checksum"]
_OTHER_LINE_KEYS = ["other_doc_id", "other_line_no"]
_POSTING_COLUMNS = [*_LINE_KEYS, "size", "rest", "parity", "half_parity"]


def _word_set(line_col: str) -> Column:
    """Return the distinct words of a line. Where possible, split on a single character to avoid a regex."""
    has_other_whitespace = reduce(
        operator.or_, (contains(line_col, lit(char)) for char in "\t\v\f\r")
    )
    return array_except(
        when(has_other_whitespace, split(line_col, r"\s")).otherwise(
            split(line_col, " ")
        ),
        lit([""]),
    )


def _bind_lines_sql(text: str, expression: str) -> str:
    """Return SQL for ``expression`` over the ``lines`` of ``text``, splitting only once even if Spark inlines it."""
    return f"transform(array(split({text}, '\\n')), lines -> {expression})[0]"


def _tokenise_lines(texts: DataFrame) -> DataFrame:
    """Compute each line's 96-bit digest and a hash per distinct word. Word hash collisions can only add candidates."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashes = transform(_word_set("line"), lambda word: F.hash(word))
    return lines.select(*_LINE_KEYS, xxhash64("line"), crc32("line"), hashes).toDF(
        *_LINE_KEYS, *_DIGEST_COLUMNS, "tokens"
    )


def _frequency_level_sql(count: object) -> str:
    """Return SQL that quantises a count to a one-byte log scale, so that a million levels fit in the CPU cache."""
    return f"tinyint(least(4 * log2(1 + {count}), 127))"


def _estimate_frequency_levels(lines: DataFrame, sketch_width: int) -> Column:
    """Return an array of token frequencies over all ``lines``, one ``_frequency_level_sql`` level per hash cell.

    A count-min sketch of depth one serves as a counter array, which avoids a hash table and a shuffle of the tokens.
    Two sketches are built per core, regardless of the number of input files.
    """
    tokens = lines.select(explode("tokens").alias("token"))
    sketch = count_min_sketch(
        col("token").bitwiseAND(sketch_width - 1), 2 / sketch_width, 0.5, _IDENTITY_SEED
    )
    counters_sql = "transform(sequence(1, length(chunk), 8), at -> bigint(conv(hex(substring(chunk, at, 8)), 16, 10)))"
    return (
        tokens.coalesce(2 * lines.sparkSession.sparkContext.defaultParallelism)
        .agg(sketch.alias("sketch"))
        .selectExpr(
            "sketch",
            f"explode(sequence({_SKETCH_HEADER_BYTES + 1}, length(sketch), 256)) AS start",
        )
        .selectExpr("start", "substring(sketch, start, 256) AS chunk")
        .selectExpr(
            "start",
            f"transform({counters_sql}, n -> {_frequency_level_sql('n')}) AS levels",
        )
        .agg(expr("flatten(sort_array(collect_list(struct(start, levels))).levels)"))
        .scalar()
    )


def _build_signatures(lines: DataFrame, percent: int, sketch_width: int) -> DataFrame:
    """Compute each line's size, bitmaps and prefix. Prefix tokens sort by the frequency level in their high 32 bits."""
    ranked_token_sql = f"coalesce(shiftleft(bigint(levels[token & {sketch_width - 1}]), 32) + token, 0L)"
    parity_sql = "aggregate(tokens, 0L, (bits, token) -> {})".format
    flip_bit_sql = "bits ^ shiftleft(1L, token)"
    # The array is added in its own projection and used once, so Spark inlines it instead of copying it into every row.
    with_levels = lines.withColumn("size", size("tokens")).withColumn(
        "levels", _estimate_frequency_levels(lines, sketch_width)
    )
    sorted_tokens_sql = (
        f"sort_array(transform(tokens, token -> {ranked_token_sql})) AS ordered"
    )
    return with_levels.selectExpr(*lines.columns, "size", sorted_tokens_sql).selectExpr(
        *_LINE_KEYS,
        "copies",
        "size",
        f"{parity_sql(flip_bit_sql)} AS parity",
        f"if(size > {_BITMAP_TOKENS}, {parity_sql(f'if(token < 0, {flip_bit_sql}, bits)')}, 0L) AS half_parity",
        f"slice(ordered, 1, int(size * {100 - percent}L div 100) + 1) AS prefix",
    )


def _build_postings(signatures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per prefix token, where ``rest`` is the number of tokens from that position onwards."""
    derived_columns = (
        "size - position AS rest",
        "shiftright(token + 2147483648, 32) AS level",
    )
    exploded = signatures.select(
        "*", posexplode("prefix").alias("position", "token")
    ).selectExpr("*", *derived_columns)
    return exploded.selectExpr(
        "token",
        "level",
        f"level > {_frequency_level_sql(_COMMON)} AS common",
        *_POSTING_COLUMNS,
        *extra_columns,
    )


def _is_candidate_pair(percent: int) -> Column:
    """Build the length, positional and bitmap filters for postings ``a`` and ``b`` of the same token."""
    hamming_distance_sql = f"""if(least(a.size, b.size) > {_BITMAP_TOKENS},
        bit_count(a.half_parity ^ b.half_parity) + bit_count(a.parity ^ b.parity ^ a.half_parity ^ b.half_parity),
        bit_count(a.parity ^ b.parity))"""
    return expr(
        f"""{100 + percent}L * bit_count(a.parity ^ b.parity) <= {100 - percent}L * (a.size + b.size)
        AND 100L * least(a.size, b.size) >= {percent}L * greatest(a.size, b.size)
        AND {100 + percent}L * least(a.rest, b.rest) >= {percent}L * (a.size + b.size)
        AND {100 + percent}L * {hamming_distance_sql} <= {100 - percent}L * (a.size + b.size)"""
    )


_A_IS_LATER = "(a.doc_id > b.doc_id OR a.doc_id = b.doc_id AND a.line_no > b.line_no)"


def _select_distinct_pairs(joined: DataFrame) -> DataFrame:
    """Select distinct pairs of lines ``a`` and ``b``: the later line's keys, then the earlier's as ``other_*``."""
    later_keys = (
        f"if({_A_IS_LATER}, a.{name}, b.{name}) AS {name}" for name in _LINE_KEYS
    )
    earlier_keys = (
        f"if({_A_IS_LATER}, b.{name}, a.{name}) AS other_{name}" for name in _LINE_KEYS
    )
    return (
        joined.filter("a.doc_id != b.doc_id OR a.line_no != b.line_no")
        .selectExpr(*later_keys, *earlier_keys)
        .distinct()
    )


def _find_leader_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Pair each line with the leader (the most duplicated, then earliest, line) of each hot token in its prefix.

    A line needs only one earlier match, so this resolves most of any near-duplicate group. Leaders are chosen for all
    common tokens but only one in eight of the others, since the lines of a group share many tokens.
    """
    postings = _build_postings(signatures, "copies").filter(
        f"common OR level > {_frequency_level_sql(_HOT_TOKEN_THRESHOLD)} AND token % 8 = 0"
    )
    leader = F.min(struct((-col("copies")).alias("order"), *_POSTING_COLUMNS)).alias(
        "leader"
    )
    hot_tokens = (
        postings.groupBy("token")
        .agg(leader, F.count("*").alias("lines"))
        .filter(col("lines") > _HOT_TOKEN_THRESHOLD)
    )
    leaders = snapshot_coalesced(hot_tokens.select("token", "leader.*"))
    joined = lookup_join(
        postings.alias("a"), leaders.part(leaders.rows.alias("b")), ["token"]
    )
    return _select_distinct_pairs(joined.filter(_is_candidate_pair(percent)))


def _pack_postings(postings: DataFrame) -> DataFrame:
    """Bit-pack the three small fields into one, since every field of a shuffled row takes eight bytes."""
    packed_sql = "shiftleft(bigint(size), 32) | shiftleft(bigint(rest), 1) | bigint(settled) AS shape"
    return postings.selectExpr(
        "token", *_LINE_KEYS, packed_sql, "parity", "half_parity"
    )


def _unpack_posting_sql(side: str) -> str:
    return f"""struct({side}.*, shiftright({side}.shape, 32) AS size, shiftright({side}.shape, 1) & 2147483647 AS rest,
        ({side}.shape & 1) = 1 AS settled) AS {side}"""


def _find_remaining_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Find all pairs that pass the filters and whose later line is not already a known duplicate (``settled``).

    Each line probes for lines no longer than itself, so the index side needs only a shorter prefix. For common tokens,
    known duplicates probe a separate join key that indexes no known duplicates, avoiding a self-join within a group.
    """
    postings = _build_postings(signatures, "settled")
    probes = postings.withColumn("token", expr("if(settled AND common, ~token, token)"))
    join_keys = explode(
        expr("if(common AND NOT settled, array(token, ~token), array(token))")
    )
    index = postings.filter(
        f"{100 + percent}L * rest >= {2 * percent}L * size"
    ).withColumn("token", join_keys)
    joined = (
        _pack_postings(probes)
        .alias("a")
        .join(_pack_postings(index).alias("b").hint("merge"), "token")
    )
    joined = joined.selectExpr(_unpack_posting_sql("a"), _unpack_posting_sql("b"))
    a_is_longer = f"a.size > b.size OR a.size = b.size AND {_A_IS_LATER}"
    return _select_distinct_pairs(
        joined.filter(_is_candidate_pair(percent))
        .filter(a_is_longer)
        .filter(f"NOT if({_A_IS_LATER}, a.settled, b.settled)")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, percent: int
) -> DataFrame:
    pairs_with_text = split_join(
        split_join(pairs, lines, _LINE_KEYS),
        lines.toDF(*_OTHER_LINE_KEYS, "other_line"),
        _OTHER_LINE_KEYS,
    )
    word_sets = pairs_with_text.select(
        *_LINE_KEYS,
        _word_set("line").alias("these"),
        _word_set("other_line").alias("those"),
    )
    is_similar = f"{100 + percent}L * size(array_intersect(these, those)) >= {percent}L * (size(these) + size(those))"
    return (
        word_sets.groupBy(*_LINE_KEYS)
        .agg(expr(f"bool_or({is_similar}) AS similar"))
        .filter("similar")
        .select(*_LINE_KEYS)
    )


def _verified(texts: DataFrame, candidates: DataFrame, percent: int) -> Snapshot:
    """Return the later line of each pair in ``candidates`` whose word sets meet the similarity threshold."""
    pairs = snapshot_coalesced(candidates).rows
    line_keys = pairs.selectExpr(
        "stack(2, doc_id, line_no, other_doc_id, other_line_no) AS (doc_id, line_no)"
    )
    line_numbers_by_doc = snapshot_coalesced(
        line_keys.groupBy("doc_id").agg(collect_set("line_no").alias("numbers"))
    )
    numbered_lines_sql = _bind_lines_sql(
        "text", "transform(numbers, n -> (n, lines[n]))"
    )
    extracted_lines = lookup_join(texts, line_numbers_by_doc, ["doc_id"]).selectExpr(
        "doc_id", f"inline({numbered_lines_sql})"
    )
    lines = snapshot_coalesced(extracted_lines.toDF(*_LINE_KEYS, "line")).rows
    # Verify the earliest candidate first: it nearly always matches, and then the others can be skipped.
    earliest_pairs = (
        pairs.groupBy(*_LINE_KEYS)
        .agg(F.min(struct(*_OTHER_LINE_KEYS)).alias("other"))
        .select(*_LINE_KEYS, "other.*")
    )
    matched = snapshot_coalesced(
        _verify_candidate_pairs(earliest_pairs, lines, percent)
    )
    return snapshot_coalesced(
        matched.rows.union(
            _verify_candidate_pairs(
                lookup_join(pairs, matched, _LINE_KEYS, "left_anti"), lines, percent
            )
        )
    )


def _find_exact_duplicates_and_signatures(
    texts: DataFrame, percent: int, sketch_width: int, workspace: Workspace
) -> tuple[Snapshot, DataFrame]:
    """Return the exact duplicates of earlier lines, and the signatures of all other lines with at least one word."""
    tokenised = _tokenise_lines(texts).persist()
    try:
        lines = tokenised.filter("size(tokens) > 0")
        first_occurrence = F.min(struct(*_LINE_KEYS)).alias("first")
        duplicate_groups = snapshot_coalesced(
            lines.groupBy(*_DIGEST_COLUMNS)
            .agg(first_occurrence, F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        with_groups = lookup_join(
            lines, duplicate_groups, _DIGEST_COLUMNS, "left"
        ).fillna({"copies": 1})
        is_duplicate = coalesce(struct(*_LINE_KEYS) != col("first"), lit(False))
        duplicates = snapshot_coalesced(
            with_groups.filter(is_duplicate).select(*_LINE_KEYS)
        )
        return duplicates, workspace.save(
            "signatures",
            _build_signatures(with_groups.filter(~is_duplicate), percent, sketch_width),
        )
    finally:
        tokenised.unpersist()


def find_duplicate_lines(
    texts: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    rarity_cells: int = SKETCH_WIDTH,
) -> Snapshot:
    """Return the sorted duplicate line numbers, as ``removed``, for each document in ``texts`` that has any.

    Token frequencies are counted over the whole corpus in ``rarity_cells`` hash cells, which are sent to every task.
    The cell count, ideally a power of two, affects only performance; increase it for a much larger vocabulary.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    with Workspace(texts.sparkSession, "lines") as workspace:
        exact_duplicates, signatures = _find_exact_duplicates_and_signatures(
            texts, percent, rarity_cells, workspace
        )
        leader_matches = _verified(
            texts, _find_leader_pairs(signatures, percent), percent
        )
        flags = leader_matches.part(
            leader_matches.rows.withColumn("settled", lit(True))
        )
        flagged = lookup_join(signatures, flags, _LINE_KEYS, "left").fillna(
            {"settled": False}
        )
        remaining_matches = _verified(
            texts, _find_remaining_pairs(flagged, percent), percent
        )

        duplicates = exact_duplicates.rows.union(leader_matches.rows).union(
            remaining_matches.rows
        )
        return snapshot_coalesced(
            duplicates.groupBy("doc_id").agg(
                sort_array(collect_list("line_no")).alias("removed")
            )
        )


def _rewrite_documents(docs: DataFrame, percent: int, rarity_cells: int) -> DataFrame:
    """Return each document's original ``row``, its ``removed`` line numbers and the remaining ``text``."""
    rows = pack_row_struct(deduplicate_by_id(docs)).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    duplicate_lines = find_duplicate_lines(
        rows.select("doc_id", "row.text"), percent, rarity_cells
    )
    joined = lookup_join(rows, duplicate_lines, ["doc_id"], "left")
    retained_lines_sql = _bind_lines_sql(
        "row.text",
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])",
    )
    text_sql = f"if(removed IS NULL, row.text, array_join({retained_lines_sql}, '\\n')) AS text"
    return joined.selectExpr(
        "doc_id", "row", "coalesce(removed, array()) AS removed", text_sql
    )


def remove_duplicate_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, rarity_cells: int = SKETCH_WIDTH
) -> DataFrame:
    """Return each document's ``text`` without its duplicate lines, and their line numbers in ``removed``.

    Lines are split on line feeds. Words are split on ASCII whitespace and compared without normalisation. A line is
    removed if its word set has a Jaccard similarity of at least ``percent`` with that of any earlier input line (by
    document id, then line number), even if that line is also removed. Of identical lines, the first is retained.

    Lines without words are retained, null texts stay null, and long lines are not truncated. Null and duplicate ids
    are handled by ``deduplicate_by_id``. Other columns are ignored, and an empty table gives an empty result.
    """
    return _rewrite_documents(
        docs.select("doc_id", "text"), percent, rarity_cells
    ).drop("row")


def drop_duplicate_lines(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, rarity_cells: int = SKETCH_WIDTH
) -> DataFrame:
    """Return ``docs`` with the texts from ``remove_duplicate_lines``, dropping documents that lose all their words."""
    rewritten = _rewrite_documents(docs, percent, rarity_cells)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("removed") > 0, length).otherwise(col("row.n_chars"))
        )
    retained_docs = rewritten.filter((size("removed") == 0) | col("text").rlike(r"\S"))
    return retained_docs.select(row.alias("row")).select("row.*")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from every document and report which lines were removed."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(removed)) AS n_removed",
        "array_join(removed, ',') AS removed_lines",
        "text",
    )
