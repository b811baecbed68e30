"""Find near-duplicate pairs and groups with an exact Jaccard self-join on parity sketches.

1. Shuffle the segment keys of all sketches once to compute each key's document frequency.
2. Join each sketch on its slack + 1 rarest keys (prefix filtering), since matching sketches must
   share one of them. Most documents share none and need no further work. Exact duplicates are
   linked and replaced by one canonical document.
3. Choose one *pivot* among the documents that share a key, rather than generating all pairs.
4. Compare every document with its best pivot. This connects a cluster of near duplicates in
   linear time.
5. If a pivot's documents still span several groups, compare those outside the pivot's group with
   all the others, so that no link between groups is missed.

Comparisons run in tiles of bounded size. The Hamming distance between sketches prunes most pairs
in a tile, and the rest are verified on their exact shingles. Only step 5 can be superlinear, when
many texts fall just below the similarity threshold with each other.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from embergrid.llm.batches import iter_slices
from embergrid.llm.frames import (
    skew_safe_join,
    pack_rows,
    bloom_filter_join,
    text_digest,
    unpack_rows,
)
from embergrid.llm.parity_sketch import (
    SKETCH_SCHEMA,
    Similarity,
    build_folded_sketches,
    hamming_distances,
    build_shingle_sets,
    build_segmented_sketches,
)
from embergrid.operators.components import connected_components
from embergrid.sources.scratch import checkpoint

# A tile is two blocks of about this many shingles each. A fixed overhead is added to each
# document's shingle count, which also bounds the number of documents per block.
BLOCK_SHINGLES = 500_000
_SHINGLES_PER_DOCUMENT = 1_000
# Hot keys are detected on a 1-in-N document sample. To avoid skew, their rows are not shuffled to
# one partition for counting. The sample only affects key order, never which links are found.
SAMPLE_ONE_IN = 256
_MAX_HOT_KEYS = 200_000


class _Candidates(NamedTuple):
    """Per-row shingle counts, exact-duplicate links, pivot assignments and candidate texts."""

    sizes: DataFrame
    copies: DataFrame
    nominations: DataFrame
    texts: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    A null or blank text has no shingles and forms its own group. Rows with the same ``doc_id`` are
    one document, which can match on any of its texts. A row with a null id matches nothing and has
    a null ``component_id``. Other columns are ignored. ``n_shingles`` counts 64-bit hashes.
    """
    candidates = _generate_candidates(docs, similarity)
    pivot_tiles = _assign_block_pairs(
        _group_by_best_pivot(candidates.nominations), pair_outsiders=False
    )
    pivot_links = checkpoint(
        _verify_candidates(pivot_tiles, candidates.texts, similarity, every_link=False)
    )
    remaining_tiles = _assign_block_pairs(
        _find_unresolved_candidates(candidates.nominations, pivot_links),
        pair_outsiders=True,
    )
    remaining_links = _verify_candidates(
        remaining_tiles, candidates.texts, similarity, every_link=False
    )
    groups = connected_components(
        candidates.copies.union(pivot_links).union(remaining_links)
    ).toDF("doc_id", "least")
    return skew_safe_join(candidates.sizes, groups, ["doc_id"], "left").select(
        "doc_id", "n_shingles", coalesce("least", "doc_id").alias("component_id")
    )


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return each similar pair once, as ids ``src`` < ``dst`` and their ``jaccard`` similarity.

    Each distinct text is represented by its smallest id, and its exact duplicates are paired only
    with that id. A cluster of near duplicates still yields quadratically many pairs, which grouping
    avoids enumerating. Nulls, blank texts and repeated ids are handled as in
    :func:`near_duplicate_groups`.
    """
    candidates = _generate_candidates(docs, similarity)
    members = candidates.nominations.withColumns(
        {"cell": col("pivot"), "group": col("doc_id")}
    )
    links = _verify_candidates(
        _assign_block_pairs(members, pair_outsiders=True),
        candidates.texts,
        similarity,
        every_link=True,
    )
    return (
        candidates.copies.union(links)
        .groupBy("src", "dst")
        .agg(F.max("jaccard").alias("jaccard"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, breaking ties by smallest text.

    All rows with a null id are kept, as is one row per id for texts with no words.
    """
    duplicate_ids = checkpoint(
        near_duplicate_groups(docs.filter(col("doc_id").isNotNull()), similarity)
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    rows = pack_rows(docs, doc_id=col("doc_id").cast("long"))
    deduplicated = bloom_filter_join(
        rows, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        first_row = min_by("row", struct("row.text")).alias("row")
        repeated_rows = bloom_filter_join(rows, repeated_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(first_row)
        )
    return unpack_rows(deduplicated)


def _generate_candidates(docs: DataFrame, similarity: Similarity) -> _Candidates:
    texts = docs.select(col("doc_id").cast("long"), "text")
    is_sampled = pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0
    sketch_stats = checkpoint(
        _compute_sketches(
            texts.withColumn("digest", text_digest("text")), similarity
        ).withColumns({"n_keys": size("keys"), "keys": when(is_sampled, col("keys"))})
    )
    stats_with_canonical_ids = _with_canonical_ids(
        sketch_stats.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    exact_duplicates = stats_with_canonical_ids.filter("original < doc_id").select(
        "original", "doc_id", lit(1.0)
    )
    canonical_stats = stats_with_canonical_ids.filter(
        "original IS NULL OR original = doc_id"
    )

    texts_with_id = texts.filter(col("doc_id").isNotNull())
    shared_key_counts = _count_shared_keys(
        _compute_sketches(texts_with_id, similarity), _find_hot_keys(sketch_stats)
    )
    pivot_assignments = checkpoint(_assign_pivots(canonical_stats, shared_key_counts))
    candidate_texts = bloom_filter_join(
        texts_with_id,
        pivot_assignments.select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    return _Candidates(
        sketch_stats.filter("home").select("doc_id", "n_shingles"),
        exact_duplicates.toDF("src", "dst", "jaccard"),
        pivot_assignments,
        checkpoint(candidate_texts.distinct()),
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` with the sketch columns, producing one row per sketch."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch["text"]):
                row_indices, sketch_columns = build_segmented_sketches(
                    batch["text"][batch_slice], similarity
                )
                passthrough = {
                    name: batch[name][batch_slice].take(row_indices)
                    for name in passthrough_cols
                }
                yield pa.record_batch(passthrough | sketch_columns)

    passthrough_cols = texts.drop("text").columns
    return texts.mapInArrow(
        sketch_batches,
        f"{texts.select(passthrough_cols).schema.toDDL()}, {SKETCH_SCHEMA}",
    )


def _with_canonical_ids(sketch_stats: DataFrame) -> DataFrame:
    """Add ``original``: the smallest id with the same text, or null if only one id has that text."""
    canonical_ids = (
        sketch_stats.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("original < last")
    )
    return skew_safe_join(
        sketch_stats.drop("keys"), canonical_ids.drop("last"), ["digest"], "left"
    )


def _find_hot_keys(sketch_stats: DataFrame) -> DataFrame:
    """Return the most frequent sampled keys with their estimated frequency and smallest sampled id."""
    return (
        sketch_stats.select("doc_id", explode("keys").alias("key"))
        .groupBy("key")
        .agg(
            (count("doc_id") * SAMPLE_ONE_IN).alias("estimate"),
            F.min("doc_id").alias("holder"),
        )
        .filter(col("estimate") > 2 * SAMPLE_ONE_IN)
        .orderBy(desc("estimate"), "key")
        .limit(_MAX_HOT_KEYS)
    )


def _count_shared_keys(sketches: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Count each sketch's keys by document frequency (``holders``) and representative (``leader``).

    Both values are the same for every document with a given key, so they define a global key order.
    Ties need not be broken, and keys that occur only once are dropped.
    """
    key_window = Window.partitionBy("key")
    salted_key = when(col("holder").isNull(), col("key")).otherwise(
        xxhash64("key", "doc_id")
    )
    return (
        sketches.select("doc_id", "sketch", explode("keys").alias("key"))
        .join(broadcast(hot_keys), "key", "left")
        .withColumn("key", salted_key)
        .select(
            "doc_id",
            "sketch",
            coalesce("estimate", count("*").over(key_window)).alias("holders"),
            coalesce("holder", F.min("doc_id").over(key_window)).alias("leader"),
        )
        .filter("holders > 1")
        .groupBy("doc_id", "sketch", "holders", "leader")
        .count()
    )


def _assign_pivots(sketch_stats: DataFrame, shared_key_counts: DataFrame) -> DataFrame:
    """Assign pivots so that matching documents share at least one.

    Returns ``doc_id``, ``n_shingles``, ``pivot`` and the pivot's fraction of unshared keys
    (``oddness``). Among documents whose rarest keys have the same ``leader``, the pivot is the one
    with the lowest fraction. In a cluster of edited copies, that is the closest to the original.
    """
    sketch_window = Window.partitionBy("doc_id", "sketch")
    frequency_window = sketch_window.orderBy(desc("holders"), desc("leader"))
    rarer_keys = col("n_keys") - F.sum("count").over(frequency_window)
    unique_key_ratio = 1 - F.sum("count").over(sketch_window) / col("n_keys")
    sizes = sketch_stats.groupBy("doc_id", "sketch").agg(
        *(F.max(name).alias(name) for name in ("n_shingles", "n_keys", "slack"))
    )
    probes = checkpoint(
        shared_key_counts.join(sizes.hint("merge"), ["doc_id", "sketch"])
        .withColumns({"rarer_keys": rarer_keys, "oddness": unique_key_ratio})
        .filter("rarer_keys <= slack")
        .select("doc_id", "n_shingles", "oddness", "leader")
    )
    pivots = (
        probes.groupBy("leader")
        .agg(
            F.min(struct("oddness", "doc_id")).alias("best"),
            (F.min("doc_id") < F.max("doc_id")).alias("has_company"),
        )
        .filter("has_company")
        .select("leader", col("best.doc_id").alias("pivot"), "best.oddness")
    )
    return (
        skew_safe_join(probes.drop("oddness"), pivots, ["leader"])
        .groupBy("doc_id", "pivot")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min("oddness").alias("oddness"))
    )


def _group_by_best_pivot(pivot_assignments: DataFrame) -> DataFrame:
    """Assign each document to the ``cell`` of its best pivot, and each pivot to its own cell too."""
    best_pivot = min_by("pivot", struct("oddness", "pivot"))
    return (
        pivot_assignments.groupBy("doc_id", col("doc_id") == col("pivot"))
        .agg(best_pivot.alias("cell"), F.max("n_shingles").alias("n_shingles"))
        .select("cell", "doc_id", "n_shingles", col("doc_id").alias("group"))
    )


def _find_unresolved_candidates(
    pivot_assignments: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the candidates of pivots that still span several groups, keyed by the pivot's group."""
    groups = connected_components(links).toDF("doc_id", "group")
    grouped = skew_safe_join(pivot_assignments, groups, ["doc_id"], "left")
    grouped = grouped.withColumn("group", coalesce("group", "doc_id"))
    unresolved_pivots = (
        grouped.groupBy("pivot")
        .agg(
            F.max(when(col("doc_id") == col("pivot"), col("group"))).alias("cell"),
            (F.min("group") < F.max("group")).alias("divided"),
        )
        .filter("divided")
    )
    members = skew_safe_join(grouped, unresolved_pivots, ["pivot"])
    return members.select("cell", "doc_id", "n_shingles", "group").distinct()


def _assign_block_pairs(members: DataFrame, pair_outsiders: bool) -> DataFrame:
    """Hash-partition each cell into blocks and emit each member once per block pair to compare.

    Members whose ``group`` equals the ``cell`` are already connected, so they are only compared
    with members outside that group.
    """
    members = checkpoint(members)
    in_pivot_group = col("group") == col("cell")
    block_fraction = (col("n_shingles") + _SHINGLES_PER_DOCUMENT) / BLOCK_SHINGLES
    block_fraction = least(block_fraction, lit(1.0))
    block_counts = (
        members.groupBy("cell")
        .agg(
            ceil(F.sum(when(~in_pivot_group, block_fraction))).alias("outer_blocks"),
            ceil(F.sum(when(in_pivot_group, block_fraction))).alias("inner_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(in_pivot_group, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    partner_blocks = when(in_pivot_group, sequence(lit(0), n_outer - 1)).otherwise(
        sequence(lit(0) if pair_outsiders else n_outer, n_outer + n_inner - 1)
    )
    tile = least("block", "partner") * (n_outer + n_inner) + greatest(
        "block", "partner"
    )
    return (
        skew_safe_join(members, block_counts, ["cell"])
        .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
        .filter("block != partner")
        .select("doc_id", "group", "cell", tile.alias("tile"))
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        tile_texts = tile["text"].combine_chunks().cast(pa.large_binary())
        links = dict(
            _find_similar_pairs(
                tile_texts, tile["group"].to_numpy(), similarity, every_link
            )
        )
        id_pairs = np.sort(
            tile["doc_id"].to_numpy()[np.array([*links], np.int64).reshape(-1, 2)]
        )
        return pa.table(
            [*id_pairs.T, np.array([*links.values()])], ["src", "dst", "jaccard"]
        )

    tiles_with_text = skew_safe_join(texts, tiles, ["doc_id"])
    return tiles_with_text.groupBy("cell", "tile").applyInArrow(
        verify_tile, "src long, dst long, jaccard double"
    )


def _find_similar_pairs(
    texts: pa.Array, groups: np.ndarray, similarity: Similarity, every_link: bool
) -> Iterator[tuple[tuple[int, int], float]]:
    """Yield the row indices and Jaccard similarity of matching texts in different groups.

    Yields all pairs if ``every_link`` is set, otherwise one pair per merge of two groups.
    """
    shingle_sets = build_shingle_sets(texts, similarity)
    sketches = build_folded_sketches(shingle_sets)
    sizes = shingle_sets.sizes
    get_shingles = lru_cache(maxsize=4)(
        lambda row: similarity.shingles(texts[row].as_py())
    )

    _, groups, group_sizes = np.unique(groups, return_inverse=True, return_counts=True)
    is_pending = np.ones(len(groups), bool)
    # Skip the largest group: every cross-group pair has at least one row outside it.
    for row in np.flatnonzero(groups != group_sizes.argmax()).tolist():
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (groups != groups[row]))
        distances = hamming_distances(sketches[row], sketches[candidates])
        is_close = similarity.allows(distances, sizes[row] + sizes[candidates])
        for other in candidates[is_close][np.argsort(distances[is_close])].tolist():
            if groups[other] == groups[row]:
                continue
            row_shingles = get_shingles(row)
            other_shingles = get_shingles(other)
            total_size = len(row_shingles) + len(other_shingles)
            overlap = len(row_shingles & other_shingles)
            if overlap and similarity.allows(total_size - 2 * overlap, total_size):
                yield (row, other), overlap / (total_size - overlap)
                if not every_link:
                    groups[groups == groups[other]] = groups[row]
