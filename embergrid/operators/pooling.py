"""Greedily match rides that could be shared, shortest wait first.

Rides are range-partitioned by time into partitions of roughly equal size. Each task also receives
the rides just outside its boundaries, and resolves the rides it owns whose result cannot depend on
them. The few unresolved rides are repartitioned with shifted boundaries and retried. Candidate
pairs are never shuffled.

The number of candidate pairs is quadratic in the rides at a busy taxi stand, so they are never
fully materialized. Rides in the same second are matched first, in a single pass. Longer waits are
then processed in widening bands: rides left unmatched by one band are far apart, so each has few
candidates in the next.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from embergrid.functions.clock import epoch_seconds
from embergrid.functions.geometry import pad_radius, squared_length, squared_radius
from embergrid.sources.scratch import checkpoint

# Each time partition holds enough rides for about this many pairs.
PAIRS_PER_TASK = 200_000

_ENDS = ("lon", "lat", "to_lon", "to_lat")
_BAND_GROWTH = 8
# Cell width in search radii, chosen so that most rides probe only a few cells.
_RADII_PER_CELL = 6
# Multipliers that hash a cell into the upper 32 bits of a long. Collisions only add candidates.
_CELL_FACTORS = np.array([0x1E3779B1, 0x05EBCA77, 0x42B2AE3D, 0x27D4EB2F]) << 32
_CANDIDATES_AT_ONCE = 100_000
# Sentinel for null timestamps: these rides share a single second, far from all other rides.
_NO_TIME = -(2**50)
_UNSETTLED = ", ".join(["time long", *(f"{name} double" for name in _ENDS)])
_OUTCOMES = (
    f"id long, partner_id long, wait_seconds int, unsettled struct<{_UNSETTLED}>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Maximum wait (seconds) and pickup and dropoff distances (degrees) between matched rides."""

    wait: int = 300
    pickup: float = 0.002
    dropoff: float = 0.01

    @property
    def radii(self) -> list[float]:
        return [pad_radius(self.pickup)] * 2 + [pad_radius(self.dropoff)] * 2

    def holds(self, one, other):
        """Check that both endpoints are within tolerance, given 4 numbers or columns per ride."""
        deltas = [left - right for left, right in zip(one, other)]
        pickup_in_range = squared_length(*deltas[:2]) <= squared_radius(self.pickup)
        return pickup_in_range & (
            squared_length(*deltas[2:]) <= squared_radius(self.dropoff)
        )


def match_shared_rides(
    rides: DataFrame, key: str, closeness: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``key``, ``partner_id`` and ``wait_seconds`` per ride, with nulls if unmatched.

    Pairs are chosen in order of wait, smaller key, then larger key. ``key`` must be a unique long.
    """
    unresolved = rides.select(
        col(key).cast("long").alias("id"),
        coalesce(epoch_seconds(col("ts")), lit(_NO_TIME)).alias("time"),
        *(col(name).cast("double") for name in _ENDS),
    )
    results = []
    for attempt in count():
        unresolved = checkpoint(unresolved)
        boundaries = _compute_time_boundaries(unresolved, closeness.wait, attempt)
        partitioned = _partition_by_time_range(unresolved, boundaries, closeness.wait)
        results.append(
            checkpoint(
                partitioned.mapInArrow(partial(_match_partition, closeness), _OUTCOMES)
            )
        )
        if not boundaries:
            break
        unresolved = (
            results[-1].filter("unsettled IS NOT NULL").select("id", "unsettled.*")
        )
    resolved = reduce(lambda one, other: one.union(other), results).filter(
        "unsettled IS NULL"
    )
    return resolved.select(col("id").alias(key), "partner_id", "wait_seconds")


def _compute_time_boundaries(
    rides: DataFrame, max_wait: int, attempt: int
) -> list[int]:
    """Return the partition boundary times, or an empty list if the rides fit in one task.

    Attempts alternate between even and odd multiples of ``max_wait``. No pair can span both kinds
    of boundary, so the highest-priority candidate pair is resolved within two attempts.
    """
    num_partitions = math.ceil(rides.count() / (2 * PAIRS_PER_TASK))
    if num_partitions <= 1:
        return []
    probabilities = [index / num_partitions for index in range(1, num_partitions)]
    quantiles = rides.approxQuantile("time", probabilities, 0.1 / num_partitions)
    step = max(max_wait, 1)
    return sorted(
        {(int(time) // (2 * step) * 2 + attempt % 2) * step for time in quantiles}
    )


def _partition_by_time_range(
    rides: DataFrame, boundaries: list[int], max_wait: int
) -> DataFrame:
    """Build sorted time partitions of ``own`` rides plus those within ``max_wait`` of the range."""
    offsets = {"earlier": -max_wait, "home": 0, "later": max_wait}
    if boundaries:
        time_cols = {
            f"{name}_time": col("time") + offset for name, offset in offsets.items()
        }
        splits = [[-math.inf, *boundaries, math.inf]] * len(offsets)
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(time_cols), outputCols=list(offsets)
        )
        bucketed = bucketizer.transform(rides.withColumns(time_cols))
    else:
        bucketed = rides.withColumns(dict.fromkeys(offsets, lit(0)))
    partition_ids = sequence(col("earlier").cast("int"), col("later").cast("int"))
    return (
        bucketed.withColumn("stretch", explode(partition_ids))
        .select(*rides.columns, "stretch", (col("stretch") == col("home")).alias("own"))
        .repartitionById(len(boundaries) + 1, "stretch")
        .drop("stretch")
        .sortWithinPartitions("time", "id")
    )


def _match_partition(
    closeness: MatchTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield results for a partition's own rides, buffering only rides with no same-second match."""
    buffered = []
    for rides, partners, is_complete in _match_same_second(batches, closeness):
        yield from _build_match_batches(
            rides, partners, partners >= 0, np.zeros(len(rides), bool)
        )
        buffered.append(rides.filter(is_complete & (partners < 0)))
    if buffered:
        rides = pa.concat_tables(buffered).combine_chunks()
        partners, is_unresolved = _match_by_wait_band(rides, closeness)
        yield from _build_match_batches(
            rides, partners, np.ones(len(rides), bool), is_unresolved
        )


def _build_match_batches(
    rides: pa.Table, partners: np.ndarray, wanted: np.ndarray, is_unresolved: np.ndarray
) -> list[pa.RecordBatch]:
    """Build output for own rides in the ``wanted`` mask. ``partners`` holds indices, -1 if none."""
    time = rides["time"].to_numpy()
    is_unmatched = partners < 0
    field_names = ["time", *_ENDS]
    fields = [rides[name].combine_chunks() for name in field_names]
    columns = {
        "id": rides["id"],
        "partner_id": rides["id"].take(pa.array(partners, mask=is_unmatched)),
        "wait_seconds": pa.array(
            abs(time - time[partners]).astype(np.int32), mask=is_unmatched
        ),
        "unsettled": pa.StructArray.from_arrays(
            fields, field_names, mask=pa.array(~is_unresolved)
        ),
    }
    return pa.table(columns).filter(wanted & rides["own"].to_numpy()).to_batches()


def _match_same_second(
    batches: Iterator[pa.RecordBatch], closeness: MatchTolerance
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield rides, their same-second partners, and a mask of rides whose second is fully read.

    Unmatched rides in an incomplete second are carried over and yielded again. No two of them are
    within tolerance, so their number is bounded by the area rather than by ride volume.
    """
    pending, carryover_count = [], 0
    for batch in batches:
        pending.append(batch)
        # Carried-over rides are rescanned, so amortize that cost over at least as many new rides.
        if sum(map(len, pending)) > 2 * carryover_count:
            rides = pa.Table.from_batches(pending)
            partners = _match_greedily(rides, closeness)
            time = rides["time"].to_numpy()
            yield rides, partners, time < time[-1]
            carryover = rides.filter((partners < 0) & (time == time[-1]))
            pending = carryover.to_batches()
            carryover_count = len(carryover)
    if any(map(len, pending)):
        rides = pa.Table.from_batches(pending)
        yield rides, _match_greedily(rides, closeness), np.ones(len(rides), bool)


def _match_greedily(rides: pa.Table, closeness: MatchTolerance) -> np.ndarray:
    """Match each ride, in id order, to the first compatible unmatched ride in the same second."""
    time = rides["time"].to_numpy()
    coords = _get_endpoint_coords(rides)
    radii = closeness.radii
    eligible = np.arange(len(rides))
    for coord, radius in zip(coords, radii):
        eligible = eligible[np.lexsort((coord[eligible], time[eligible]))]
        is_near = (np.diff(time[eligible]) == 0) & (np.diff(coord[eligible]) <= radius)
        eligible = np.union1d(eligible[:-1][is_near], eligible[1:][is_near])

    cell_sizes = [_RADII_PER_CELL * radius for radius in radii]
    partners, current_second, unmatched_by_cell = np.full(len(rides), -1), None, {}
    for ride_idx, second, ride_coords in zip(
        eligible.data, time[eligible].data, coords.T[eligible].tolist()
    ):
        if second != current_second:
            current_second, unmatched_by_cell = second, {}
        cells_per_axis = (
            {(coord - radius) // cell_size, (coord + radius) // cell_size}
            for coord, radius, cell_size in zip(ride_coords, radii, cell_sizes)
        )
        candidates = [
            (other_idx, cell)
            for cell in (
                unmatched_by_cell.keys() & product(*cells_per_axis)
                if unmatched_by_cell
                else ()
            )
            for other_idx, other_coords in unmatched_by_cell[cell].items()
            if closeness.holds(ride_coords, other_coords)
        ]
        if candidates:
            other_idx, cell = min(candidates)
            del unmatched_by_cell[cell][other_idx]
            partners[ride_idx], partners[other_idx] = other_idx, ride_idx
        else:
            cell = tuple(
                coord // cell_size for coord, cell_size in zip(ride_coords, cell_sizes)
            )
            unmatched_by_cell.setdefault(cell, {})[ride_idx] = ride_coords
    return partners


def _get_endpoint_coords(rides: pa.Table) -> np.ndarray:
    return np.array([rides[name].to_numpy() for name in _ENDS])


def _match_by_wait_band(
    rides: pa.Table, closeness: MatchTolerance
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches that cannot depend on other partitions, and a mask of unresolved rides."""
    time = rides["time"].to_numpy()
    coords = _get_endpoint_coords(rides)
    id_ranks = pc.rank(rides["id"]).to_numpy()
    partners = np.full(len(rides), -1)
    is_unresolved = ~rides["own"].to_numpy()
    max_wait = 0
    while max_wait < closeness.wait:
        min_wait = max_wait + 1
        max_wait = min(max(max_wait, 1) * _BAND_GROWTH, closeness.wait)
        unmatched = np.flatnonzero(partners < 0)
        candidates = _find_candidate_pairs(
            time[unmatched], coords[:, unmatched], min_wait, max_wait, closeness
        )
        # Skip pairs in which both rides are unresolved, since they cannot affect the result.
        eligible_pairs = [
            pairs[:, ~is_unresolved[pairs].all(axis=0)]
            for pairs in map(unmatched.take, candidates)
        ]
        pairs = np.hstack(eligible_pairs)
        waits = time[pairs[1]] - time[pairs[0]]
        order = np.lexsort(
            (id_ranks[pairs].max(axis=0), id_ranks[pairs].min(axis=0), waits)
        )
        for left, right in zip(pairs[0][order].data, pairs[1][order].data):
            if partners[left] >= 0 or partners[right] >= 0:
                continue
            if is_unresolved[left] or is_unresolved[right]:
                is_unresolved[left] = is_unresolved[right] = True
            else:
                partners[left], partners[right] = right, left
    return partners, is_unresolved


def _find_candidate_pairs(
    time: np.ndarray,
    coords: np.ndarray,
    min_wait: int,
    max_wait: int,
    closeness: MatchTolerance,
) -> Iterator[np.ndarray]:
    """Yield nearby pairs in the wait range as (earlier, later) indices into the sorted ``time``."""
    radii = np.array(closeness.radii)[:, None]
    min_cells, ride_cells, max_cells = (
        np.floor((coords + offset) / (_RADII_PER_CELL * radii)).astype(np.int64)
        for offset in (-radii, 0, radii)
    )
    # Sort by cell, then time, so that a ride's candidates within a cell are contiguous.
    keys = _CELL_FACTORS @ ride_cells + np.arange(len(time))
    order = np.argsort(keys)
    keys, coords, crosses_cell = (
        keys[order],
        coords.take(order, axis=1),
        (max_cells > min_cells)[:, order],
    )
    start_keys, end_keys = (
        (_CELL_FACTORS @ min_cells + np.searchsorted(time, time + wait))[order]
        for wait in (min_wait, max_wait + 1)
    )
    for cell_offset in map(np.array, product((False, True), repeat=len(_ENDS))):
        probes = np.flatnonzero(crosses_cell[cell_offset].all(axis=0))
        key_offset = _CELL_FACTORS @ cell_offset
        starts = np.searchsorted(keys, start_keys[probes] + key_offset)
        counts = np.searchsorted(keys, end_keys[probes] + key_offset) - starts
        splits = np.flatnonzero(np.diff(counts.cumsum() // _CANDIDATES_AT_ONCE)) + 1
        for chunk_probes, chunk_starts, chunk_counts in np.hsplit(
            np.array([probes, starts, counts]), splits
        ):
            left = np.repeat(chunk_probes, chunk_counts)
            right = np.repeat(
                chunk_starts + chunk_counts - chunk_counts.cumsum(), chunk_counts
            ) + np.arange(len(left))
            is_close = closeness.holds(
                coords.take(left, axis=1), coords.take(right, axis=1)
            )
            yield order[np.array([left[is_close], right[is_close]])]
