"""Detect benchmark contamination in documents using winnowing (Schleimer et al., 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Two texts
that share a full window select the same k-gram, so joining on fingerprints finds every shared
window. Each fingerprint stores the context words covered by its windows. A match is extended word
by word over that context and is accepted if it spans at least one window.

Documents are read once and never shuffled: a size-bounded Bloom filter discards nearly all
fingerprints that are not in the benchmark.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    pmod,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    transform,
    zip_with,
)

from embergrid.llm.batches import list_array, concat_ranges, iter_slices
from embergrid.llm.frames import pack_rows, bloom_filter_join, text_digest, unpack_rows
from embergrid.llm.words import PUNCTUATION_TABLE, Words, hash_ngrams, split_words
from embergrid.operators.joins import many_to_many_join
from embergrid.sources.scratch import Measured, checkpoint, measured

WINDOW_WORDS = 10

# Longer k-grams produce fewer chance matches but more fingerprints.
_GRAM_SHARE = 0.65
_FILTER_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 2**28

# ``before`` and ``after`` are ordered outward from the k-gram, which starts at word ``position``.
_FINGERPRINTS = (
    "array<struct<window: int, hash: long, position: long, "
    "gram: binary, before: array<binary>, after: array<binary>>>"
)
_FINGERPRINT = pa.struct(
    {
        "window": pa.int32(),
        "hash": pa.int64(),
        "position": pa.int64(),
        "gram": pa.binary(),
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
    }
)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find the spans in each document that match at least ``window`` consecutive words of an item.

    ``benchmark`` must have ``item_id`` and ``text``. Text is tokenised on non-alphanumeric ASCII
    characters, and A-Z are lowercased. Items shorter than the window must match in full, and items
    with no words never match. Items with a null id still match but are omitted from ``item_ids``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted distinct ``item_ids``, and ``spans``: the
    maximal runs of matched words, as zero-based ``[start, stop)`` word ranges. Each row is
    evaluated on its own text, regardless of its id. Other columns are ignored.
    """
    fingerprinted, overlaps = _find_overlaps(docs, benchmark, window)
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return bloom_filter_join(
        fingerprinted.drop("fingerprints"), overlaps, ["digest"], "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which :func:`benchmark_overlap` finds a match. Empty and null texts are kept."""
    _, overlaps = _find_overlaps(docs, benchmark, window)
    packed = pack_rows(docs, digest=text_digest("text"))
    return unpack_rows(
        bloom_filter_join(packed, overlaps.select("digest"), ["digest"], "left_anti")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents, and the ``item_ids`` and ``spans`` per ``digest``."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    items = measured(_item_fingerprints(benchmark, window))
    fingerprinted = checkpoint(_document_fingerprints(docs, items))
    probes = (
        fingerprinted.filter(F.size("fingerprints") > 0)
        .dropDuplicates(["digest"])
        .select("digest", inline("fingerprints"))
    )
    matches = many_to_many_join(
        probes, items.frame, ["window", "hash", "gram"], items.bytes
    )

    gram_size = regexp_count(col("gram").cast("string"), lit(" ")) + 1
    start = col("position") - _common_prefix_length("before", "item_before")
    stop = col("position") + gram_size + _common_prefix_length("after", "item_after")
    overlaps = (
        matches.withColumn("span", struct(start.alias("start"), stop.alias("stop")))
        .filter(col("span.stop") - col("span.start") >= col("window"))
        .groupBy("digest")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            _merge_spans(sort_array(collect_set("span"))).alias("spans"),
        )
    )
    return fingerprinted, overlaps


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    matches = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(matches, False), False) - 1


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        # With both arrays sorted, there is a gap wherever a start exceeds the previous stop.
        new_starts = F.filter(
            starts, lambda x, i: coalesce(x > get(stops, i - 1), lit(True))
        )
        new_stops = F.filter(
            stops, lambda x, i: coalesce(x < get(starts, i + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    endpoints = struct(
        spans["start"].alias("starts"), sort_array(spans["stop"]).alias("stops")
    )
    return transform(array(endpoints), merge)[0]


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Compute each item's distinct fingerprints, capping the window at the item's length."""

    def winnow_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = split_words(batch["text"][chunk], PUNCTUATION_TABLE)
                sizes = np.diff(words.bounds).clip(max=window)
                window_masks = {
                    size: sizes == size for size in np.unique(sizes[sizes > 0]).tolist()
                }
                fingerprints = _compute_fingerprints(words, window_masks, wanted=None)
                yield pa.record_batch(
                    {"item_id": batch["item_id"][chunk], "fingerprints": fingerprints}
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select("item_id", "text")
        .mapInArrow(winnow_items, f"item_id {id_type}, fingerprints {_FINGERPRINTS}")
        .select("item_id", inline("fingerprints"))
        .drop("position")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct()
    )


def _document_fingerprints(docs: DataFrame, items: Measured) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_words`` and the Bloom-filtered ``fingerprints``."""
    sizes = [row.window for row in items.frame.select("window").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def winnow_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = split_words(batch["text"][chunk], PUNCTUATION_TABLE)
                fingerprints = _compute_fingerprints(
                    words, dict.fromkeys(sizes, True), bloom_filter.value
                )
                output = batch[chunk].drop_columns("text")
                output = output.append_column(
                    "n_words", pa.array(np.diff(words.bounds))
                )
                yield output.append_column("fingerprints", fingerprints)

    texts = docs.select(
        col("doc_id").cast("long"), text_digest("text").alias("digest"), "text"
    )
    schema = f"doc_id long, digest binary, n_words long, fingerprints {_FINGERPRINTS}"
    return texts.mapInArrow(winnow_documents, schema)


def _build_bloom_filter(items: Measured) -> np.ndarray:
    """Build a single-hash Bloom filter of fingerprints as a power-of-two number of 64-bit words."""
    n_bits = min(
        _FILTER_BITS_PER_FINGERPRINT << items.rows.bit_length(), _MAX_FILTER_BITS
    )
    nonzero_words = (
        items.frame.groupBy(shiftright(pmod("hash", lit(n_bits)), 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _compute_fingerprints(
    words: Words, window_masks: dict[int, np.ndarray | bool], wanted: np.ndarray | None
) -> pa.ListArray:
    """Compute each text's fingerprints for the window sizes that apply to it.

    If the Bloom filter ``wanted`` is given, only fingerprints that pass it are returned.
    """
    word_hashes, entries = words.hashes(), []
    for window, text_mask in window_masks.items():
        k = math.ceil(_GRAM_SHARE * window)
        gram_hashes = hash_ngrams(word_hashes, k).view(np.int64)
        counts = (np.diff(words.bounds) - window + 1).clip(min=0) * text_mask
        indices = winnow(
            gram_hashes, concat_ranges(words.bounds[:-1], counts), window - k + 1
        )
        if wanted is not None:
            hashes = gram_hashes[indices]
            indices = indices[
                wanted[hashes >> 6 & len(wanted) - 1] >> (hashes & 63) & 1 == 1
            ]
        entries += _fingerprints_with_context(
            words, indices.tolist(), gram_hashes[indices].tolist(), k, window
        )
    entries.sort(key=lambda entry: entry[0])
    offsets = np.searchsorted(
        [text_index for text_index, _ in entries], np.arange(len(words.bounds))
    )
    return list_array(
        pa.array([fingerprint for _, fingerprint in entries], _FINGERPRINT), offsets
    )


def winnow(gram_hashes: np.ndarray, starts: np.ndarray, choices: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each window.

    Each window covers ``choices`` consecutive hashes from a position in ``starts``.
    """
    n_windows = max(len(gram_hashes) - choices + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for step in range(1, choices):
        shifted = gram_hashes[step : step + n_windows]
        np.maximum(
            min_offsets, (shifted <= min_hashes) * np.int32(step), out=min_offsets
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    return np.flatnonzero(is_selected)


def _fingerprints_with_context(
    words: Words,
    positions: Sequence[int],
    hashes: Sequence[int],
    gram_size: int,
    window: int,
) -> Iterator[tuple[int, tuple]]:
    """Yield the text index and the fingerprint, including context words, of each k-gram."""
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    for text_index, position, gram_hash in zip(
        text_indices.tolist(), positions, hashes
    ):
        text_start, text_stop = words.bounds[text_index : text_index + 2].tolist()
        gram = b" ".join(words.spelled(position, position + gram_size))
        before = words.spelled(
            max(position + gram_size - window, text_start), position
        )[::-1]
        after = words.spelled(position + gram_size, min(position + window, text_stop))
        yield text_index, (
            window,
            gram_hash,
            position - text_start,
            gram,
            before,
            after,
        )
