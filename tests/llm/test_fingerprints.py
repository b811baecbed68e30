"""Tests for I-Match lexicon construction, fingerprint invariance and similarity."""

import math
import random
import re
from collections import Counter

import pytest

from embergrid.llm.fingerprints import (
    build_lexicon,
    fingerprints,
    fingerprint_similarity,
)
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_rows, create_texts_df


def compute_fingerprints(spark, texts, terms):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    fingerprints_df = fingerprints(docs_df, create_texts_df(spark, "term", terms))
    return [fingerprint for _, fingerprint in sorted(collect_rows(fingerprints_df))]


def compute_similarities(spark, pairs):
    pairs_df = create_local_dataframe(spark, list(pairs), "one string, other string")
    return [
        value
        for (value,) in collect_rows(
            pairs_df.select(fingerprint_similarity("one", "other"))
        )
    ]


def test_lexicon_contains_only_terms_within_idf_range(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"Tü{int(rng.paretovariate(0.6))}," for _ in range(20))
        for _ in range(200)
    ]
    doc_freqs = Counter(
        term for text in texts for term in set(re.findall(r"\w+", text.lower()))
    )
    idfs = {term: math.log(202 / count) for term, count in doc_freqs.items()}
    lexicon_df = build_lexicon(
        documents(spark, enumerate([*texts, None, ""])), (1.0, 4.0)
    )
    assert dict(collect_rows(lexicon_df)) == pytest.approx(
        {t: v for t, v in idfs.items() if 1 <= v <= 4}
    )


def test_fingerprint_ignores_order_case_repeats_and_non_lexicon_words(
    spark, nothing_is_small
):
    texts = [
        "the cab waits at rank nine",
        "NINE, rank; zzz waits cab cab!",
        "cab waits rank ten",
    ]
    original, equivalent, different = compute_fingerprints(
        spark, texts, "cab waits rank nine ten".split()
    )
    assert original == equivalent != different


def test_texts_with_few_terms_share_fingerprint_only_when_identical(spark):
    signatures = compute_fingerprints(spark, EDGE_CASE_TEXTS * 2, ["x", "line"])
    assert signatures[: len(EDGE_CASE_TEXTS)] == signatures[len(EDGE_CASE_TEXTS) :]
    # Null and empty texts share a fingerprint.
    assert len(set(signatures)) == len(EDGE_CASE_TEXTS) - 1
    assert compute_similarities(
        spark, [(signatures[0], signatures[1]), (signatures[1], signatures[2])]
    ) == [1, 0]


def test_fingerprints_deduplicate_rows_and_allow_null_ids(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a")])
    rows = collect_rows(fingerprints(docs_df, create_texts_df(spark, "term", [])))
    assert Counter(doc_id for doc_id, _ in rows) == {1: 2, None: 1}


def test_similarity_decreases_with_replaced_fraction_across_text_lengths(spark):
    rng = random.Random(6)
    fractions = [0, 0.03, 0.25, 1]
    texts = []
    for size in (100, 1000, 5000):
        words, replacements = generate_words(rng, size), generate_words(rng, size)
        cutoffs = [int(fraction * size) for fraction in fractions]
        texts += [
            " ".join(replacements[:cutoff] + words[cutoff:]) for cutoff in cutoffs
        ]
    signatures = compute_fingerprints(
        spark, texts, {word for text in texts for word in text.split()}
    )
    similarities = compute_similarities(
        spark, ((signatures[i - i % 4], other) for i, other in enumerate(signatures))
    )
    for identical, close, far, unrelated in zip(*[iter(similarities)] * len(fractions)):
        assert 1 == identical > close > far >= unrelated == 0


@pytest.mark.parametrize(
    ("copies", "changes"), [(150, 0), (150, 1), (150, 15), (450, 1), (5700, 1)]
)
def test_near_duplicates_stay_similar_regardless_of_duplicate_rate(
    spark, copies, changes
):
    # Synthetic corpus: 300 unrelated texts, plus copies of another with some words replaced.
    rng = random.Random(7)

    def sample_words():
        return [f"w{word_id}" for word_id in rng.sample(range(3000), 100)]

    def build_text(words, num_edits=0):
        replacements = dict(
            zip(
                rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
            )
        )
        return "the " + " ".join(
            replacements.get(i, word) for i, word in enumerate(words)
        )

    original = sample_words()
    others = [sample_words() for _ in range(300)]
    corpus = [
        *map(build_text, others),
        *(build_text(original, changes) for _ in range(copies)),
    ]
    terms = {
        term
        for term, _ in collect_rows(build_lexicon(documents(spark, enumerate(corpus))))
    }
    texts = [
        build_text(original),
        build_text(original, 1),
        build_text(original, 25),
        build_text(others[0]),
    ]
    reference, *signatures = compute_fingerprints(spark, texts, terms)
    close, far, unrelated = compute_similarities(
        spark, ((reference, other) for other in signatures)
    )
    assert close > 0.5 and close > far > unrelated == 0
    assert terms >= set(original) and "the" not in terms


def test_lexicon_keeps_shared_terms_when_all_texts_are_near_duplicates(spark):
    texts = [f"the cab waits at rank {i}" for i in range(50)]
    lexicon_df = build_lexicon(documents(spark, enumerate(texts)), (2.0, 3.0))
    assert {term for term, _ in collect_rows(lexicon_df)} == {
        "the",
        "cab",
        "waits",
        "at",
        "rank",
    }


@pytest.mark.parametrize("copy", ["the cab waits", None])
def test_duplicates_do_not_push_other_terms_out_of_idf_range(spark, copy):
    unique_texts = [f"w{i}" for i in range(20)]
    lexicon_df = build_lexicon(
        documents(spark, enumerate([*unique_texts, *[copy] * 2000]))
    )
    assert {term for term, _ in collect_rows(lexicon_df)} >= set(unique_texts)
