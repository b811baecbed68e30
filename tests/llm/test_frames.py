"""Tests for Bloom filter joins, which avoid shuffling unmatched rows."""

import pytest
from pyspark.sql.functions import count, count_if, expr

from embergrid.llm import frames
from embergrid.sources.scratch import measured
from tests.support import assert_same_rows, get_final_plan


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: a third have join key 0 and a sixth have a null key."""
    return spark.range(3_000).selectExpr(
        "id AS _word",
        "CASE WHEN id < 1000 THEN 0 WHEN id >= 1500 THEN int(id) END AS key",
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with 200 join keys of a wider type, each twice, plus a null key."""
    return spark.range(401).selectExpr(
        "nullif(id DIV 2 * 15, 3000) AS key", "id AS value"
    )


@pytest.mark.parametrize(
    "how, words",
    [("inner", 8), ("left_semi", 8), ("left", 8), ("left_anti", 8), ("left", 1)],
)
def test_join_with_undersized_bloom_filter_matches_plain_join(
    nothing_is_small, monkeypatch, rows, lookup, how, words
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", words)
    actual_df = frames.bloom_filter_join(rows, lookup, ["key"], how)
    expected_df = rows.join(lookup, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_million_key_bloom_filter_has_few_false_positives_and_no_shuffle(spark):
    lookup_df = measured(spark.range(1_000_000))
    candidates_df, _ = frames.split_by_bloom_filter(
        spark.range(999_000, 1_100_000), lookup_df, ["id"]
    )
    matches, false_positives = candidates_df.agg(
        count_if(expr("id < 1e6")), count("*") - 1_000
    ).first()
    assert matches == 1_000 and false_positives < 100_000 / 500
    assert "Exchange hash" not in get_final_plan(candidates_df)


def test_rejects_join_types_that_preserve_unmatched_lookup_rows(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        frames.bloom_filter_join(rows, lookup, ["key"], "full")
