"""Tests for weighted hash tree sharding: key distribution, rebalancing and slot assignment."""

from collections import Counter
from dataclasses import replace

import pytest

from embergrid.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

KEYS = 40_000


def count_shard_reassignments(spark, old_layout, new_layout):
    """Return the number of keys for each (old shard, new shard) pair."""
    shards_df = (
        spark.range(KEYS)
        .select(shard_for_key("id", old_layout), shard_for_key("id", new_layout))
        .toDF("a", "b")
    )
    return {
        (a, b): count for a, b, count in shards_df.groupBy("a", "b").count().collect()
    }


def test_key_distribution_follows_weights_regardless_of_layout_order(spark):
    layout = [
        Shard(10, "east", "a", 1),
        Shard(11, "east", "a", 3),
        Shard(12, "east", "b", 2),
        Shard(13, "west", "a", 4),
        Shard(14, "west", "b", 0),
    ]
    expected = {(s.number, s.number): KEYS * s.weight / 10 for s in layout if s.weight}
    assert count_shard_reassignments(spark, layout, layout[::-1]) == pytest.approx(
        expected, rel=0.05
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    reassignments = count_shard_reassignments(
        spark, build_uniform_layout(8), build_uniform_layout(9)
    )
    assert {
        new_shard for old_shard, new_shard in reassignments if old_shard != new_shard
    } == {8}
    assert sum(reassignments[old_shard, 8] for old_shard in range(8)) == pytest.approx(
        KEYS / 9, rel=0.05
    )


def test_rows_move_only_into_subtrees_that_gain_weight(spark):
    layout = build_uniform_layout(12)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    for old_shard, new_shard in count_shard_reassignments(
        spark, layout, reweighted_layout
    ):
        for subtree_size in (4, 2, 1):
            if old_shard // subtree_size != new_shard // subtree_size:
                assert new_shard // subtree_size == 0
                break


def test_slots_are_contiguous_and_deterministic_with_hot_key_and_edge_case_rows(
    spark, tmp_path
):
    rows = [(doc_id, "copy") for doc_id in range(900)] + [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, build_uniform_layout(4), key="text")
    sharded_rows = sharded_df.collect()
    assert are_conflicting_columns_preserved(sharded_rows)
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert sorted(row[-2:] for row in sharded_rows) == sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )

    resharded_df = assign_shards(
        sharded_df.repartition(3), build_uniform_layout(4), key="text"
    )
    write_shards(resharded_df.select("doc_id", "slot", "shard"), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        collect_rows(written_df),
        [(row.doc_id, row.slot, row.shard) for row in sharded_rows],
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [Shard(0, "a", "a", 0)],
        [Shard(0, "a", "a", -1)],
        build_uniform_layout(1) * 2,
    ],
)
def test_rejects_invalid_layout(layout):
    with pytest.raises(ValueError):
        shard_for_key("id", layout)
