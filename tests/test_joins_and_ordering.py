"""Tests for the operators that avoid single-task bottlenecks in skewed joins and global sorts."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from embergrid.operators import joins
from embergrid.operators.ordering import with_position, with_running_min
from embergrid.sources.scratch import (
    measured,
    create_scratch_folder,
    get_checkpoint_folder,
    create_local_dataframe,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    create_texts_df,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third have key 0 and a sixth have a null key."""
    return spark.range(30_000).selectExpr(
        "CASE WHEN id < 10000 THEN 0 WHEN id >= 15000 THEN id END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, skewed, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    lookup_df = spark.range(0, 40_000, 5).selectExpr("id AS key", "-id AS value")
    salted_df = joins.salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(20_000).selectExpr("id DIV 20000 AS key", "id")
    joined_df = joins.salted_join(df, session.range(3).toDF("key"), ["key"])
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6_000


def test_join_with_skew_on_both_sides_yields_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30)
    monkeypatch.setattr(joins, "PARTNERS_PER_SALT", 20)
    left_df = spark.range(200).selectExpr("id DIV 190 AS key", "id")
    right_df = spark.range(100).selectExpr("id DIV 95 AS key", "id AS partner")
    joined_df = joins.many_to_many_join(left_df, right_df, ["key"], partner_bytes=2**40)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())


def test_lookup_join_broadcasts_based_on_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = create_texts_df(spark, "text", ["a", "b"])
    small, large = (
        measured(create_texts_df(spark, "text", ["a", "b" * size]))
        for size in (10, 20_000)
    )
    assert "BroadcastHashJoin" in get_final_plan(joins.lookup_join(df, small, ["text"]))
    assert "Broadcast" not in get_final_plan(joins.lookup_join(df, large, ["text"]))


@pytest.mark.parametrize("max_rows", [None, 500])
def test_running_aggregates_accumulate_across_range_partitions(spark, max_rows):
    rng = random.Random(9)
    rows = [(rng.randint(0, 150), rng.randint(0, 10_000)) for _ in range(500)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_local_dataframe(session, rows, "key int, value int")
    order_by = [desc("key")]
    ranked_df = with_position(df, order_by, "position", max_rows)
    result_df = with_running_min(ranked_df, order_by, col("value"), "least", max_rows)

    windows = {
        key: [value for other_key, value in rows if other_key >= key] for key, _ in rows
    }
    expected = [
        (key, value, len(windows[key]), min(windows[key])) for key, value in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def mock_session_without_checkpoints(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = mock_session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_session_without_checkpoints("yarn", {}))


@pytest.mark.parametrize(
    "ours, theirs", [("int", "long"), ("long", "int"), ("long", "double")]
)
def test_salted_join_matches_hot_key_when_key_types_differ(
    spark, monkeypatch, ours, theirs
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    df = spark.range(300).select("id", lit(7).cast(ours).alias("key"))
    lookup_df = spark.range(10).select(col("id").cast(theirs).alias("key"))
    assert joins.salted_join(df, lookup_df, ["key"]).count() == 300
