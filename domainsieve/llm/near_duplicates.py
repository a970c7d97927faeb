"""Near-duplicate document grouping using an exact Jaccard join on word shingles.

See ``segments.py`` for the pigeonhole signatures. Identical sets are deduplicated and the remaining signatures are
indexed as posting lists. Each set probes the shortest lists, and sets that share a list are verified. Only pairs that
could still merge two groups are verified, so a large near-duplicate group is never expanded into all of its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    floor,
    lit,
    min_by,
    row_number,
    xxhash64,
)

from domainsieve.llm.parcels import map_buckets
from domainsieve.llm.segments import (
    ShingleSets,
    JaccardSimilarity,
    describe_sets,
    post_signatures,
    scatter_crowded,
    shared_postings,
)
from domainsieve.llm.tables import (
    Workspace,
    deduplicate_by_id,
    read_table,
    snapshot_coalesced,
    deduplicate_texts_by_id,
    exclude_ids,
)
from domainsieve.llm.workers import map_texts
from domainsieve.operators.components import find_component_roots
from domainsieve.operators.joins import lookup_join, split_join
from domainsieve.operators.snapshots import Snapshot

BUCKET_SHINGLES = 500_000
# Posting lists are expanded into pairs once that yields at most this many pairs per entry.
_PAIRS_PER_ENTRY = 8
_LINKS_PER_TASK = 250_000
_ENTRY_COLUMNS = ("list", "doc_id", "reads", "size", "reach")
_SET_METADATA_SCHEMA = "doc_id long, size long, digest_1 long, digest_2 long, indexed boolean, band long, spare_steps long"
_POSTINGS_SCHEMA = "signature long, doc_id long, segment int, indexed boolean, deletion boolean, two_steps boolean"


def _find_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for each document with the same non-empty shingle set as an earlier one."""
    content_keys = ["digest_1", "digest_2", "size"]
    groups = (
        sets.filter("size > 0")
        .groupBy(*content_keys)
        .agg(F.min("doc_id").alias("original"), count("*").alias("n"))
    )
    duplicate_groups = snapshot_coalesced(groups.filter("n > 1"))
    return (
        lookup_join(sets, duplicate_groups, content_keys)
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _select_probe_lists(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(list, doc_id)`` for the posting lists that each set probes after pruning its most expensive steps.

    A signature has two lists: the indexed subsets and the indexed deletions. Step 1 probes the subsets equal to the
    set's own subset. Step 2 probes the deletions equal to it, and the subsets equal to any of its deletions. Costs are
    cumulative, so step 2 is always pruned before step 1. Steps without postings have zero cost.
    """
    list_sizes = postings.groupBy("signature").agg(
        expr("count_if(indexed AND NOT deletion) AS subsets"),
        expr("count_if(indexed AND deletion) AS deletions"),
    )
    probes = (
        split_join(postings, list_sizes, ["signature"])
        .selectExpr(
            "doc_id",
            "indexed",
            "segment",
            """stack(2,
                if(deletion, 2, 1), signature, subsets - int(indexed AND NOT deletion),
                2, ~signature, if(two_steps AND NOT deletion, deletions, NULL)) AS (step, list, entries)""",
            "deletion",
        )
        .filter("entries > 0 OR entries = 0 AND step = 2 AND NOT deletion")
    )
    search_window = Window.partitionBy("doc_id", "indexed")
    cost = F.sum("entries").over(
        Window.partitionBy("doc_id", "indexed", "segment").orderBy("step")
    )
    return (
        probes.join(
            searches.select("doc_id", "indexed", "spare_steps"), ["doc_id", "indexed"]
        )
        .withColumn("cost", cost)
        .withColumn(
            "rank",
            dense_rank().over(
                search_window.orderBy(desc("cost"), "segment", desc("step"))
            ),
        )
        .filter("rank > spare_steps AND entries > 0")
        .select("list", "doc_id")
    )


def _list_entries(
    postings: DataFrame, searches: DataFrame, work: Workspace
) -> DataFrame:
    """Return ``(list, doc_id, reads)`` for the sets that probe each posting list and the sets indexed in it.

    A set with too few probe steps, which requires an extremely unlikely hash distribution, probes its whole band.
    """
    band_list_columns = ("xxhash64(band) AS list", "doc_id")
    probes = work.save("readers", _select_probe_lists(postings, searches))
    probes = probes.union(
        searches.filter("spare_steps < 0").selectExpr(*band_list_columns)
    )
    index = postings.filter("indexed").selectExpr(
        "if(deletion, ~signature, signature) AS list", "doc_id"
    )
    index = index.union(searches.filter("indexed").selectExpr(*band_list_columns))
    probed_index = split_join(
        index, probes.select("list").distinct(), ["list"], "left_semi"
    )
    return probes.withColumn("reads", lit(True)).unionByName(
        probed_index.withColumn("reads", lit(False))
    )


def _build_rare_shingle_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Build posting lists keyed by shingle, in which any two similar ``sets`` co-occur at their rarest shared shingle.

    ``reach`` is the maximum size of a matching set, assuming that the two share no rarer shingle.
    """
    shingles = sets.selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "explode(shingles) AS list"
    )
    shared_shingles = shingles.groupBy("list").count().filter("count > 1")
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), desc("list")))
        .cast("long")
    )
    return (
        split_join(shingles, shared_shingles, ["list"])
        .withColumn(
            "reach", floor(suffix_length * (100 + percent) / percent) - col("size")
        )
        .filter(f"100 * reach >= {percent} * size")
        .withColumn(
            "reads", expr("explode(if(reach >= size, array(true, false), array(true)))")
        )
        .select(*_ENTRY_COLUMNS)
    )


def _split_skewed_lists(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Re-index the sets in skewed posting lists (those with many pairs per entry) by their rare shingles.

    Loose variants of one text match on most segments without being similar, but rarely share their edits. An original
    list is retained only if it contains a set that appears in no skewed list.
    """
    list_sizes = entries.groupBy("list").agg(
        expr("count_if(reads) AS readers"), expr("count(*) AS entries")
    )
    skewed_lists = list_sizes.filter(
        f"double(readers) * (entries - readers) > {_PAIRS_PER_ENTRY} * entries"
    )
    skewed_doc_ids = snapshot_coalesced(
        lookup_join(entries, snapshot_coalesced(skewed_lists.select("list")), ["list"])
        .select("doc_id")
        .distinct()
    )
    retained_lists = snapshot_coalesced(
        lookup_join(entries, skewed_doc_ids, ["doc_id"], "left_anti")
        .select("list")
        .distinct()
    )
    retained_entries = lookup_join(entries, retained_lists, ["list"]).selectExpr(
        "list", "doc_id", "reads", "0L AS size", "0L AS reach"
    )
    return retained_entries.union(
        _build_rare_shingle_entries(
            lookup_join(sets, skewed_doc_ids, ["doc_id"]), percent
        )
    )


def _find_unresolved_lists(entries: DataFrame, attempt: int) -> DataFrame:
    """Find posting lists that span multiple components, with an upper bound on their cross-component ``pairs``.

    The ``pivot`` is the most central set (the one with the greatest ``reach``) on the first attempt, then a random set.
    """
    pivot_sort_key = (
        xxhash64("doc_id", lit(attempt))
        if attempt
        else expr("shiftleft(size - reach, 32) + hash(doc_id)")
    )
    component_stats = entries.groupBy("list", "component").agg(
        expr("count_if(reads) AS readers"),
        expr("count_if(NOT reads) AS held"),
        expr("min(if(reads, NULL, size)) AS smallest"),
        min_by("doc_id", pivot_sort_key).alias("doc_id"),
        F.min(pivot_sort_key).alias("draw"),
    )
    list_stats = component_stats.groupBy("list").agg(
        expr("double(sum(readers)) * sum(held) - sum(double(readers) * held) AS pairs"),
        expr("sum(readers + held) AS entries"),
        expr("count(*) > 1 AND sum(held) > 0 AS is_open"),
        expr("min(smallest) AS smallest"),
        min_by("doc_id", "draw").alias("pivot"),
    )
    return list_stats.filter("is_open")


def _find_pivot_pairs(entries: DataFrame, roots: Snapshot) -> DataFrame:
    """Pair each set with the pivots of its posting lists, skipping pivots in its own component."""
    pairs = entries.selectExpr(
        "pivot AS doc_id", "doc_id AS this", "component AS own"
    ).distinct()
    return (
        _with_components(pairs, roots)
        .filter("own != component")
        .selectExpr("this", "doc_id AS that")
    )


def _find_cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Pair each probing set with the sets indexed in its lists that are in other components and of compatible size."""
    probes = entries.filter("reads").selectExpr(
        "list",
        "doc_id AS reader",
        "component AS own",
        "size AS own_size",
        "least(size, reach) AS own_reach",
    )
    index = entries.filter("NOT reads")
    group_keys = ["list", "component", "size"]
    index_groups = index.groupBy(*group_keys).agg(F.max("reach").alias("best_reach"))
    is_eligible = "own != component AND size <= own_reach AND own_size <= best_reach"
    joined = split_join(
        split_join(probes, index_groups, ["list"]).filter(is_eligible),
        index.select(*group_keys, "doc_id"),
        group_keys,
    )
    return joined.selectExpr(
        "greatest(reader, doc_id) AS this", "least(reader, doc_id) AS that"
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs_with_shingles = split_join(
        split_join(pairs, sets.toDF("this", "these"), ["this"]),
        sets.toDF("that", "those"),
        ["that"],
    )
    is_similar = f"{100 + percent}L * size(array_intersect(these, those)) >= {percent}L * (size(these) + size(those))"
    return pairs_with_shingles.filter(is_similar).select("this", "that")


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce one task's edges to a star graph per connected component, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        for edge in zip(*batch.to_pydict().values(), strict=True):
            low, high = sorted(map(find_root, edge))
            parents[high] = low
    if parents:
        yield pa.record_batch(
            {"doc_id": list(parents), "root": [find_root(node) for node in parents]}
        )


def _merge_components(roots: Snapshot, edges: Snapshot) -> Snapshot:
    num_tasks = 1 + (roots.count + edges.count) // _LINKS_PER_TASK
    star_edges = (
        roots.rows.union(edges.rows)
        .coalesce(num_tasks)
        .mapInArrow(_to_star_edges, "doc_id long, root long")
    )
    return snapshot_coalesced(
        find_component_roots(star_edges, "doc_id", "root").toDF("doc_id", "root")
    )


def _with_components(rows: DataFrame, roots: Snapshot) -> DataFrame:
    joined = lookup_join(rows, roots, ["doc_id"], "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _find_connected_components(
    entries: DataFrame, sets: DataFrame, percent: int
) -> Snapshot:
    """Return ``(doc_id, root)`` for each set that is connected to an earlier one.

    Comparing each set with one pivot per list merges duplicate groups at linear cost. This repeats until few
    cross-component pairs remain, or two iterations have failed to halve them. All remaining pairs are then verified.
    """
    roots = snapshot_coalesced(entries.selectExpr("doc_id", "doc_id AS root").limit(0))
    previous_pair_count, stall_count = float("inf"), 0
    for attempt in itertools.count():
        labelled = _with_components(entries, roots)
        observation = Observation()
        totals = (F.sum(name).alias(name) for name in ("pairs", "entries"))
        unresolved_lists = snapshot_coalesced(
            _find_unresolved_lists(labelled, attempt)
            .observe(observation, *totals)
            .select("list", "pivot", "smallest")
        )
        if not unresolved_lists.count:
            return roots
        pair_count = observation.get["pairs"]
        previous_pair_count, stall_count = pair_count, stall_count + (
            2 * pair_count > previous_pair_count
        )
        is_final_pass = attempt > 0 and (
            pair_count <= _PAIRS_PER_ENTRY * observation.get["entries"]
            or stall_count == 2
        )
        pending_entries = snapshot_coalesced(
            lookup_join(labelled, unresolved_lists, ["list"]).filter(
                "reach >= smallest"
            )
        ).rows
        candidates = (
            _find_cross_component_pairs(pending_entries)
            if is_final_pass
            else _find_pivot_pairs(pending_entries, roots)
        )
        edges = snapshot_coalesced(_verified(candidates, sets, percent))
        if edges.count:
            roots = _merge_components(roots, edges)
        if is_final_pass:
            return roots
        entries = pending_entries.select(*_ENTRY_COLUMNS)


def _shingle_batch(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "shingles": ShingleSets(batch["text"], width).as_lists(),
        }
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    bucket_shingles: int = BUCKET_SHINGLES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id reachable via similar documents.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    Shingles are compared by 64-bit hash, and the similarity threshold is inclusive.

    Null and empty texts match nothing, and long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Other columns are ignored, and an empty table gives an empty result.
    """
    texts = deduplicate_texts_by_id(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        set_metadata = snapshot_coalesced(
            map_texts(texts, partial(describe_sets, similarity), _SET_METADATA_SCHEMA)
        ).rows
        indexed_metadata = set_metadata.filter("indexed")
        exact_duplicates = snapshot_coalesced(_find_exact_duplicates(indexed_metadata))
        num_buckets = (
            1 + (indexed_metadata.agg(F.sum("size")).first()[0] or 0) // bucket_shingles
        )
        produce = partial(post_signatures, similarity, num_buckets)
        combine = partial(scatter_crowded, num_buckets)
        candidate_postings = map_buckets(
            exclude_ids(texts, exact_duplicates),
            produce,
            combine,
            num_buckets,
            shared_postings,
            _POSTINGS_SCHEMA,
        )
        postings = workspace.save("postings", candidate_postings)
        entries = snapshot_coalesced(
            _list_entries(
                postings,
                exclude_ids(set_metadata.filter("size > 0"), exact_duplicates),
                workspace,
            )
        ).rows
        candidate_texts = lookup_join(
            texts,
            snapshot_coalesced(entries.select("doc_id").distinct()),
            ["doc_id"],
            "left_semi",
        )
        compute_shingles = partial(_shingle_batch, similarity.shingle_words)
        sets = workspace.save(
            "sets",
            map_texts(
                candidate_texts, compute_shingles, "doc_id long, shingles array<long>"
            ),
        )
        roots = _find_connected_components(
            snapshot_coalesced(
                _split_skewed_lists(entries, sets, similarity.percent)
            ).rows,
            sets,
            similarity.percent,
        )
    canonical_mapping = lookup_join(
        indexed_metadata, exact_duplicates, ["doc_id"], "left"
    ).selectExpr("doc_id AS member", "size", "coalesce(original, doc_id) AS doc_id")
    labelled = _with_components(canonical_mapping, roots)
    return labelled.selectExpr(
        "member AS doc_id", "size AS n_shingles", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all its columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return exclude_ids(deduplicate_by_id(docs), snapshot_coalesced(duplicate_ids))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of every document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
