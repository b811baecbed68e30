"""Count each event's neighbours within a spatial radius and a time window.

A self-join would materialize every nearby pair, which is quadratic in the events at a hotspot.
Instead, events are partitioned into space-time blocks, each with a halo of surrounding events, and
a task counts whole quadtree nodes of a block at a time. Skewed blocks are subdivided, and those
that remain skewed are salted across tasks, so the input of every task is bounded.
"""

from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from embergrid.functions.clock import epoch_seconds
from embergrid.functions.geometry import pad_radius, squared_radius
from embergrid.operators.joins import lookup_join
from embergrid.operators.sampling import hash_sample
from embergrid.sources.scratch import Measured, checkpoint, measured

ROWS_PER_TASK = 100_000
# Skewed blocks are detected by sampling, which affects partitioning but never the counts.
_SAMPLED_ROWS_PER_TASK = 200

# Block side lengths, in radii and time windows: first for all events, then for skewed blocks.
_BLOCK_SIDES = (32, 4)
_BLOCK_ID_BYTES = 24
# A quadtree node with at most this many events in the time window is searched by brute force.
_FEW_EVENTS = 48
# Query batch size, which bounds the size of the intermediate arrays.
_ASKING_AT_ONCE = 1_024


def count_nearby_events(
    events: DataFrame, key: str, radius: float, seconds: int
) -> DataFrame:
    """Count the other events within ``radius`` degrees and ``seconds`` of each event.

    The result has the columns ``key`` and ``nearby``. ``key`` must be unique and non-null.
    """
    # Rows with a key are query points; rows with a weight are reference points. Most are both.
    rows = events.select(
        col(key).alias("event"),
        col(key).alias("key"),
        "lon",
        "lat",
        epoch_seconds(col("ts")).alias("second"),
        lit(1).cast("long").alias("weight"),
        lit(0).cast("long").alias("block"),
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK)
    counts = []
    for side in _BLOCK_SIDES:
        sample = _replicate_to_blocks(
            hash_sample(rows, "event", fraction), side, radius, seconds
        )
        skewed, unskewed_count = _find_skewed_blocks(sample, fraction)
        rows = _replicate_to_blocks(rows, side, radius, seconds)
        unskewed_rows = (
            lookup_join(rows, skewed, ["block"], "anti") if skewed.rows else rows
        )
        counts.append(_count_in_blocks(unskewed_rows, unskewed_count, radius, seconds))
        if not skewed.rows:
            break
        rows = checkpoint(lookup_join(rows, skewed, ["block"], "semi"))
    else:
        salted = measured(_salt_blocks(rows.drop("event")))
        partial_counts = _count_in_blocks(salted.frame, salted.rows, radius, seconds)
        counts.append(partial_counts.groupBy("key").agg(F.sum("close").alias("close")))
    all_counts = reduce(DataFrame.unionByName, counts)
    return all_counts.select(col("key").alias(key), (col("close") - 1).alias("nearby"))


def _replicate_to_blocks(
    rows: DataFrame, side: int, radius: float, seconds: int
) -> DataFrame:
    """Subdivide blocks and replicate rows to all sub-blocks in range; halo rows get a null key."""
    in_own_block = lit(True)
    replicated = rows
    for name, margin in (
        ("lon", pad_radius(radius)),
        ("lat", pad_radius(radius)),
        ("second", seconds),
    ):
        value, width = col(name), side * margin or 1
        block_range = sequence(
            floor((value - margin) / width), floor((value + margin) / width)
        )
        replicated = replicated.withColumn(f"{name}_block", explode(block_range))
        in_own_block &= col(f"{name}_block") == floor(value / width)
    block_id = xxhash64("block", "lon_block", "lat_block", "second_block")
    assigned = replicated.withColumns(
        {"key": when(in_own_block, col("key")), "block": block_id}
    )
    return assigned.select(*rows.columns)


def _find_skewed_blocks(sample: DataFrame, fraction: float) -> tuple[Measured, int]:
    """Return the blocks too large for one task and the estimated row count of all other blocks."""
    block_sizes = checkpoint(
        sample.groupBy("block").agg((count("*") / fraction).alias("rows"))
    )
    is_skewed = col("rows") > ROWS_PER_TASK
    unskewed_size = when(~is_skewed, col("rows"))
    num_skewed, unskewed_count = block_sizes.agg(
        count_if(is_skewed), F.sum(unskewed_size)
    ).first()
    skewed = Measured(
        block_sizes.filter(is_skewed).select("block"),
        num_skewed,
        num_skewed * _BLOCK_ID_BYTES,
    )
    return skewed, int(unskewed_count or 0)


def _salt_blocks(rows: DataFrame) -> DataFrame:
    """Split each block into one block per combination of query salt and reference salt.

    Reference rows with the same position and second are pre-aggregated, so duplicates add no work.
    """
    queries = rows.filter(col("key").isNotNull()).withColumn(
        "weight", lit(0).cast("long")
    )
    references = rows.groupBy("block", "lon", "lat", "second").agg(
        F.sum("weight").alias("weight")
    )
    combined = checkpoint(queries.unionByName(references, allowMissingColumns=True))

    is_query = col("key").isNotNull()
    salt_counts = measured(
        combined.groupBy("block")
        .agg(
            ceil(count_if(is_query) / ROWS_PER_TASK).alias("asking_shares"),
            ceil(count_if(~is_query) / ROWS_PER_TASK).alias("counted_shares"),
        )
        .filter(col("asking_shares") > 0)
    )
    num_salts = when(is_query, col("asking_shares")).otherwise(col("counted_shares"))
    num_other_salts = when(is_query, col("counted_shares")).otherwise(
        col("asking_shares")
    )
    salt = pmod(xxhash64("key", "lon", "lat", "second"), num_salts)
    other_salt = col("other")
    block_id = when(is_query, xxhash64("block", salt, other_salt)).otherwise(
        xxhash64("block", other_salt, salt)
    )
    return (
        lookup_join(combined, salt_counts, ["block"])
        .withColumn("other", explode(sequence(lit(0), num_other_salts - 1)))
        .withColumn("block", block_id)
        .select(*rows.columns)
    )


def _count_in_blocks(
    rows: DataFrame, row_count: int, radius: float, seconds: int
) -> DataFrame:
    """Sum the nearby weights per ``key`` as ``close``, bucketing small blocks to fill a task."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(row_count // ROWS_PER_TASK + 1, 2 * parallelism)
    radius_sq = squared_radius(radius)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, close long"
    return (
        rows.drop("event")
        .withColumn("bundle", pmod("block", lit(num_buckets)))
        .groupBy("bundle")
        .applyInArrow(
            lambda bucket: _count_in_bucket(bucket, radius_sq, seconds), schema
        )
    )


class _Events(NamedTuple):
    """Columnar event arrays. ``part`` is the zero-based ID of each event's quadtree node."""

    part: np.ndarray
    second: np.ndarray
    lon: np.ndarray
    lat: np.ndarray
    weight: np.ndarray

    def take(self, rows: np.ndarray) -> "_Events":
        return _Events(*(column[rows] for column in self))


class _Parts:
    """One quadtree level: reference events sorted by node and time, with each node's extent."""

    def __init__(self, events: _Events, duration: int):
        self.duration = duration
        self.events = events.take(
            np.argsort(events.part * duration + events.second, kind="stable")
        )
        self.moments = self.events.part * duration + self.events.second
        self.running_weight = np.concatenate([[0], np.cumsum(self.events.weight)])
        node_starts = np.flatnonzero(np.diff(self.events.part, prepend=-1))
        self.extents = [
            (
                np.minimum.reduceat(coords, node_starts),
                np.maximum.reduceat(coords, node_starts),
            )
            for coords in (self.events.lon, self.events.lat)
        ]

    @cached_property
    def quarters(self) -> tuple["_Parts", np.ndarray]:
        """The next level, with nodes split at their midpoints, and each node's first child ID."""
        quadrant = node = self.events.part
        for coords, (low, high) in zip(
            (self.events.lon, self.events.lat), self.extents
        ):
            midpoint = low / 2 + high / 2
            quadrant = quadrant * 2 + (
                coords > np.where(midpoint < high, midpoint, low)[node]
            )
        is_occupied = np.bincount(quadrant, minlength=4 * (node[-1] + 1)) > 0
        child_ids = np.concatenate([[0], np.cumsum(is_occupied)])
        return (
            _Parts(self.events._replace(part=child_ids[quadrant]), self.duration),
            child_ids[::4],
        )


def _count_in_bucket(bucket: pa.Table, radius_sq: float, seconds: int) -> pa.Table:
    block_id, second, *rest = (
        bucket[name].to_numpy() for name in ("block", *_Events._fields[1:])
    )
    _, node = np.unique(block_id, return_inverse=True)
    events = _Events(node, second - second.min() + seconds, *rest)
    blocks = _Parts(
        events.take(events.weight > 0), duration=events.second.max() + seconds + 1
    )

    query_idx = np.flatnonzero(bucket["key"].is_valid())
    query_idx = query_idx[
        np.argsort((events.part * blocks.duration + events.second)[query_idx])
    ]
    counts = [
        _sum_nearby_weights(events.take(batch), blocks, radius_sq, seconds)
        for batch in np.array_split(query_idx, len(query_idx) // _ASKING_AT_ONCE + 1)
    ]
    return pa.table(
        {"key": bucket["key"].take(query_idx), "close": np.concatenate(counts)}
    )


def _sum_nearby_weights(
    queries: _Events, level: _Parts, radius_sq: float, seconds: int
) -> np.ndarray:
    """Sum nodes fully inside each query's radius, prune those outside, scan or split the rest."""
    totals = np.zeros(len(queries.part), dtype=np.int64)
    query_idx = np.arange(len(totals))
    node = queries.part
    while True:
        min_dist_sq = max_dist_sq = 0
        for coords, (low, high) in zip(
            (queries.lon[query_idx], queries.lat[query_idx]), level.extents
        ):
            below = low[node] - coords
            above = coords - high[node]
            min_dist_sq = min_dist_sq + np.square(
                np.maximum(np.maximum(below, above), 0)
            )
            max_dist_sq = max_dist_sq + np.square(np.minimum(below, above))
        overlaps = np.flatnonzero(min_dist_sq <= radius_sq)
        query_idx = query_idx[overlaps]
        node = node[overlaps]
        inside = max_dist_sq[overlaps] <= radius_sq

        search_key = node * level.duration + queries.second[query_idx]
        start = level.moments.searchsorted(search_key - seconds)
        stop = level.moments.searchsorted(search_key + seconds, side="right")
        np.add.at(
            totals,
            query_idx,
            (level.running_weight[stop] - level.running_weight[start]) * inside,
        )

        should_scan = ~inside & (stop - start <= _FEW_EVENTS)
        query, row = _expand_ranges(
            query_idx[should_scan], start[should_scan], stop[should_scan]
        )
        dx = level.events.lon[row] - queries.lon[query]
        dy = level.events.lat[row] - queries.lat[query]
        np.add.at(
            totals, query, level.events.weight[row] * (dx * dx + dy * dy <= radius_sq)
        )

        should_split = ~inside & ~should_scan
        if not should_split.any():
            return totals
        level, first_child = level.quarters
        query_idx, node = _expand_ranges(
            query_idx[should_split],
            first_child[node[should_split]],
            first_child[node[should_split] + 1],
        )


def _expand_ranges(
    ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each ID with every index in its half-open range ``[start, stop)``."""
    sizes = stop - start
    return np.repeat(ids, sizes), np.arange(sizes.sum()) + np.repeat(
        stop - sizes.cumsum(), sizes
    )
