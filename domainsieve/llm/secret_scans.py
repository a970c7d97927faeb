"""Detect and redact credentials in documents using only built-in Spark functions.

Each rule's pattern runs only on the candidate documents returned by the trigram index. Rules without a required
trigram run on all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from domainsieve.llm.tables import (
    read_table,
    snapshot_coalesced,
    deduplicate_texts_by_id,
)
from domainsieve.llm.trigrams import (
    MATCH_ALL,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from domainsieve.operators.joins import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose Java regex must not match the empty string. Matches are leftmost and non-overlapping.

    A match whose capture ``group`` is shorter than ``min_length`` consumes its text but is not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{6,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _match_lengths(rule: SecretRule, rule_index: int) -> Column:
    """Return the lengths of the preceding gap, full match and capture group for each match of ``rule`` in ``text``."""
    pattern = lit(rule.pattern)
    parts = {
        "gap": split("text", rule.pattern),
        "length": regexp_extract_all("text", pattern, 0),
        "group": regexp_extract_all("text", pattern, rule.group),
    }
    lengths = arrays_zip(
        *(
            transform(substrings, length).alias(name)
            for name, substrings in parts.items()
        )
    )
    fields = {"rule": rule_index, "kind": rule.kind, "min_length": rule.min_length}
    return struct(
        *(lit(value).alias(name) for name, value in fields.items()),
        lengths.alias("matches"),
    )


def _verify_candidates(
    texts: DataFrame, rules: Sequence[SecretRule], is_candidate: dict[str, Column]
) -> DataFrame:
    """Return one row per finding, with offsets computed from the cumulative sum of gap and match lengths."""
    rule_matches = [
        when(
            is_candidate.get(rule.kind, lit(True)) & col("text").rlike(rule.pattern),
            _match_lengths(rule, i),
        )
        for i, rule in enumerate(rules)
    ]
    cumulative_window = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select("doc_id", inline(array_compact(array(*rule_matches))))
        .select(
            "doc_id",
            "rule",
            "kind",
            "min_length",
            posexplode("matches").alias("at", "match"),
        )
        .filter("match.length IS NOT NULL")
        .repartition("doc_id")
        .withColumn(
            "end", F.sum(expr("match.gap + match.length")).over(cumulative_window)
        )
        .filter("match.group >= min_length")
        .selectExpr("doc_id", "end - match.length AS start", "rule", "kind", "end")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``text`` and its ``secrets``: structs of ``start``, ``rule``, ``kind`` and ``end``.

    Offsets are zero-based, in code points, and end-exclusive. Findings are sorted by start, then by the order of
    ``rules``, and may overlap across rules. ``index`` is the saved ``build_trigram_index`` output for these documents.

    Null and empty texts have no findings, and long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Other columns are ignored, and empty input gives an empty result.
    """
    texts = deduplicate_texts_by_id(docs)
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("there must be rules, each of a kind of its own")
    prefilters = {kind: query for kind, query in queries.items() if query != MATCH_ALL}
    # Spark short-circuits AND on false but not on null, so a null-safe comparison is needed to skip the regex.
    is_candidate = {
        kind: array_contains("candidate_for", kind).eqNullSafe(True)
        for kind in prefilters
    }
    scan_df = texts
    if prefilters:
        candidates = snapshot_coalesced(
            search_index(
                build_trigram_index(texts) if index is None else index, prefilters
            )
        )
        scan_df = lookup_join(
            texts, candidates, ["doc_id"], "inner" if prefilters == queries else "left"
        )
    secrets = array_sort(collect_list(struct("start", "rule", "kind", "end"))).alias(
        "secrets"
    )
    findings = snapshot_coalesced(
        _verify_candidates(scan_df, rules, is_candidate).groupBy("doc_id").agg(secrets)
    )
    return lookup_join(texts, findings, ["doc_id"], "left").withColumn(
        "secrets", coalesce("secrets", array())
    )


def redact_secrets(text_col: str = "text", secrets_col: str = "secrets") -> Column:
    """Replace each ``find_secrets`` finding in the text with ``[kind]``. Overlapping findings are merged."""
    return expr(f"""aggregate(
            {secrets_col},
            named_struct('kept', '', 'reach', 0L),
            (done, found) -> named_struct(
                'kept', if(found.start < done.reach, done.kept, concat(
                    done.kept, substring({text_col}, int(done.reach) + 1, int(found.start - done.reach)),
                    '[', found.kind, ']')),
                'reach', greatest(done.reach, found.end)),
            done -> concat(done.kept, substring({text_col}, int(done.reach) + 1)))""")


def _listed(secrets: Column) -> Column:
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span.kind.isin(*kinds))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base rules' findings, plus the spans of all findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_listed(_filter_secrets_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _listed(col("secrets")).alias("spans"),
    )
