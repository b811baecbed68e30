"""Tests for winnowing-based decontamination, checked against a brute-force n-gram lookup."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import decontamination
from embergrid.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def brute_force_overlap(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + 10]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for pos in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[pos : pos + width])):
                    matched_positions.update(range(pos, pos + width))
                    matched_ids |= item_ids
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        stops = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), list(zip(starts, stops))


def generate_overlap_edge_cases():
    """Generate passages around the window size, short and repetitive items, and duplicate rows."""
    rng = random.Random(3)
    items = [generate_words(rng, count) for count in (1, 2, 5, 9, 10, 11, 40, 40, 300)]
    items += [
        items[6][:25] + generate_words(rng, 9),
        ["ha"] * 14,
        rng.choices("ab", k=60),
        ["É", "日本語"],
    ]
    doc_words = [rng.choices("ab", k=80) for _ in range(20)] + [
        ["Ha"] * 9,
        ["HA"] * 300,
        ["é", "日本語"],
    ]
    for _ in range(200):
        passages = [
            item[rng.randrange(3) :][: rng.randint(8, 30)]
            for item in rng.sample(items, 2)
        ]
        doc_words.append(
            generate_words(rng, rng.randrange(3))
            + passages[0]
            + generate_words(rng, rng.randrange(2))
        )
        doc_words[-1] += passages[1]
    texts = [
        rng.choice([" ", ", ", "\n", "_"]).join(words) for words in doc_words
    ] + EDGE_CASE_TEXTS
    docs = [*enumerate(texts), (None, texts[21]), (21, texts[21]), (21, texts[20])]
    item_rows = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    return docs, item_rows + [item_rows[6], (50, None), (51, "?!"), (None, "w1 w2 w3")]


def assert_equals_brute_force(spark):
    docs, items = generate_overlap_edge_cases()
    overlap_rows = benchmark_overlap(
        documents(spark, docs), create_benchmark_df(spark, items)
    ).collect()
    actual = [(*row[:4], [tuple(span) for span in row.spans]) for row in overlap_rows]
    assert_same_rows(actual, brute_force_overlap(docs, items))


def test_overlap_matches_brute_force(spark):
    assert_equals_brute_force(spark)


def test_large_benchmark_overlap_matches_brute_force(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 4096)
    assert_equals_brute_force(spark)


@pytest.mark.parametrize("huge", [False, True])
def test_only_contaminated_rows_are_dropped(request, spark, huge):
    if huge:
        request.getfixturevalue("nothing_is_small")
    rows = [
        (1, "The answer is: 42."),
        (1, "the answer is 43"),
        (None, "ANSWER IS 42"),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, create_benchmark_df(spark, [(0, "answer is 42")])
    )
    assert clean_docs.columns == docs.columns and are_conflicting_columns_preserved(
        clean_docs.collect()
    )
    assert_same_rows([row[:2] for row in clean_docs.collect()], [rows[1], rows[3]])
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(rows)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3), max_size=40), st.integers(1, 6))
def test_winnowing_keeps_the_rightmost_minimum_of_every_window(hashes, window_size):
    starts = range(len(hashes) - window_size + 1)
    expected = {
        min(reversed(range(start, start + window_size)), key=hashes.__getitem__)
        for start in starts
    }
    assert (
        set(winnow(np.array(hashes, np.int64), np.array(starts, np.int64), window_size))
        == expected
    )


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one word"):
        benchmark_overlap(
            documents(spark, []), create_benchmark_df(spark, []), window=0
        )
