"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import jaccard_join, parity_sketch
from embergrid.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from embergrid.llm.parity_sketch import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def linked(left, right, threshold_percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(left) + len(right) - overlap
    )


def brute_force_groups(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if groups[a] is not groups[b] and linked(
            shingle_sets[a], shingle_sets[b], similarity.percent
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(rng, 1)
    return words


def generate_edge_case_corpus():
    """Generate near-threshold clusters, chains across size bands, shared passages and short texts."""
    rng = random.Random(1)
    original = generate_words(rng, 120)
    passage = generate_words(rng, 100)
    chain_words = generate_words(rng, 900)
    word_lists = [
        apply_random_edits(rng, original, rng.randint(0, 7)) for _ in range(250)
    ]
    word_lists += [passage + generate_words(rng, rng.randint(5, 40)) for _ in range(80)]
    word_lists += [chain_words[: round(8 * 1.14**step)] for step in range(36)]
    word_lists += [chain_words[start : start + 60] for start in range(300, 500, 4)]
    word_lists += [rng.choices("abAB", k=rng.randint(1, 12)) for _ in range(120)]
    for size in range(6, 300, 9):
        word_lists += [
            words := generate_words(rng, size),
            apply_random_edits(rng, words, 1 + size // 45),
        ]
    texts = [
        rng.choice(" \t\n").join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-(2**62), 2**61), len(texts)), texts))


def test_groups_match_brute_force(spark):
    rows = generate_edge_case_corpus()
    similarity = Similarity(4, 85)
    groups_df = near_duplicate_groups(documents(spark, rows), similarity)
    assert_same_rows(groups_df.collect(), brute_force_groups(rows, similarity))


def test_groups_match_brute_force_with_hot_keys_and_many_tiles(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 15_000)
    monkeypatch.setattr(jaccard_join, "SAMPLE_ONE_IN", 4)
    rows = generate_edge_case_corpus()
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(groups_df.collect(), brute_force_groups(rows, Similarity(5, 80)))


def test_returns_all_similar_pairs_and_one_pair_per_exact_duplicate(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 30_000)
    rows = generate_edge_case_corpus()
    canonical_ids = {}
    expected = []
    for doc_id, text in sorted(rows):
        if shingles(text, 5) and canonical_ids.setdefault(text, doc_id) != doc_id:
            expected.append((canonical_ids[text], doc_id, 1.0))
    shingle_sets = [
        (doc_id, shingles(text, 5)) for text, doc_id in canonical_ids.items()
    ]
    for (src, left), (dst, right) in combinations(shingle_sets, 2):
        if linked(left, right, 80):
            expected.append((src, dst, len(left & right) / len(left | right)))
    assert_same_rows(similar_pairs(documents(spark, rows)).collect(), expected)


@pytest.mark.parametrize("huge", [False, True])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    request, spark, huge
):
    if huge:
        request.getfixturevalue("nothing_is_small")
    words = generate_words(random.Random(2), 24)
    # The second text has 16 of the first's 20 shingles, exactly meeting the threshold.
    # The third is one shingle short of matching the second.
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (24, 20, 16)
    )
    rows = [
        (7, full_text),
        (3, at_threshold),
        (3, at_threshold),
        (9, full_text.upper()),
        (4, below_threshold),
    ]
    rows += [
        (None, full_text),
        (5, None),
        (6, ""),
        (8, "one text"),
        (8, "another text"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and are_conflicting_columns_preserved(deduplicated_df.collect())
    )
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")),
        [
            (3, at_threshold),
            (4, below_threshold),
            (None, full_text),
            (5, None),
            (6, ""),
            (8, "another text"),
        ],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 400), st.integers(0, 60), st.integers(0, 60), st.integers(70, 100)
)
def test_sketch_distance_is_lower_bound_and_similar_sets_share_join_key(
    overlap, left_only, right_only, percent
):
    similarity = Similarity(1, percent)
    token_ranges = [range(-left_only, overlap), range(overlap + right_only)]
    texts = pa.array([" ".join(map(str, tokens)) for tokens in token_ranges])
    sketches = parity_sketch.build_folded_sketches(
        parity_sketch.build_shingle_sets(texts, similarity)
    )
    assert (
        parity_sketch.hamming_distances(sketches[0], sketches[1:])[0]
        <= left_only + right_only
    )

    if linked(*map(set, token_ranges), percent):
        row_indices, columns = parity_sketch.build_segmented_sketches(texts, similarity)
        prefix_keys = [set(), set()]
        for row_index, slack, keys in zip(
            row_indices, columns["slack"], columns["keys"].to_pylist()
        ):
            prefix_keys[row_index].update(sorted(keys)[: slack + 1])
        assert prefix_keys[0] & prefix_keys[1]


def test_sketches_matching_only_on_empty_segments_share_join_key():
    # Roughly two in ten thousand of these sets have all their words in a single segment.
    word_sets = [[f"{trial}-{word}" for word in range(4)] for trial in range(60_000)]
    texts = pa.array(
        [" ".join(subset) for words in word_sets for subset in (words[:3], words)]
    )
    keys = parity_sketch.build_segmented_sketches(texts, Similarity(1, 75))[1][
        "keys"
    ].to_pylist()
    assert all(set(left) & set(right) for left, right in zip(keys[::2], keys[1::2]))


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="percent"):
        Similarity(5, 50)
