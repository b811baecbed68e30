"""Assigns rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the selected node draws an exponential waiting time from the hash of
the row's key and the child's name, with a rate equal to its weight. The child with the lowest time
is selected (Weil et al., 2006). Selection is therefore proportional to weight, and each draw is
independent of its siblings. When weights change, a row moves only into a subtree that gained
weight or out of one that lost weight.

Implemented entirely with Spark expressions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    get,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from embergrid.llm.frames import skew_safe_join, pack_rows, unpack_rows

# A shard's rows are numbered in this many independent buckets, so no task sorts a whole shard.
BUCKETS_PER_SHARD = 4096

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A shard with its location in the topology and its relative weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Builds equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows from other regions to the existing shards in that region.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Returns the shard number for a key. Null is treated like any other key.

    The order of ``layout`` does not matter, and a shard with weight 0 receives no rows.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Two shards have the same number")
    weights = [shard.weight for shard in layout]
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    node = lit(0)
    for level in _build_topology_tree([shard for shard in layout if shard.weight]):
        children_by_parent = from_json(
            lit(json.dumps(level)),
            "array<array<struct<node:int,name:string,weight:double>>>",
        )
        node = _rendezvous_select(xxhash64(key), get(children_by_parent, node))
    return node


def _build_topology_tree(shards: list[Shard]) -> list[list[list[dict]]]:
    """Returns the nodes of each level, grouped by parent. Leaf node ids are shard numbers."""
    levels, parents = [], [shards]
    for depth in range(1, len(_TOPOLOGY_LEVELS) + 1):
        children_by_parent, nodes = [], []
        for parent_shards in parents:
            shards_by_path: dict[str, list[Shard]] = {}
            for shard in parent_shards:
                path = json.dumps(
                    [getattr(shard, level) for level in _TOPOLOGY_LEVELS[:depth]]
                )
                shards_by_path.setdefault(path, []).append(shard)
            children_by_parent.append([])
            for name, subtree in sorted(shards_by_path.items()):
                node = (
                    subtree[0].number if depth == len(_TOPOLOGY_LEVELS) else len(nodes)
                )
                weight = math.fsum(shard.weight for shard in subtree)
                children_by_parent[-1].append(
                    {"node": node, "name": name, "weight": weight}
                )
                nodes.append(subtree)
        levels.append(children_by_parent)
        parents = nodes
    return levels


def _rendezvous_select(key_hash: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2.0**52
        waiting_time = -log(uniform) / child["weight"]
        return struct(waiting_time.alias("waiting"), child["node"].alias("node"))

    return array_min(transform(children, score_child))["node"]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Adds the ``shard`` for each row's ``key``, and ``slot``, a contiguous 0-based index within it.

    Slots are ordered by the hash of ``id_columns``, so each shard has a deterministic pseudorandom
    order and the numbering of a hot key is spread over many tasks. Rows that tie on those columns,
    such as duplicates, get consecutive slots. ``df`` is read twice and must be deterministic.
    """
    sharded = pack_rows(
        df, shard=shard_for_key(key, layout), draw=xxhash64(lit("slot"), *id_columns)
    )
    sharded = sharded.withColumn("run", pmod("draw", lit(BUCKETS_PER_SHARD)))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    bucket_offsets = (
        sharded.groupBy("shard", "run")
        .count()
        .select("shard", "run", (cumulative_count - col("count")).alias("first_slot"))
    )
    sort_keys = ["draw", *(col("row")[name] for name in id_columns)]
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", "run").orderBy(*sort_keys)) - 1
    )
    with_offsets = skew_safe_join(sharded, bucket_offsets, ["shard", "run"])
    return unpack_rows(
        with_offsets, shard=col("shard"), slot=col("first_slot") + index_in_bucket
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes the result of :func:`assign_shards` as a new Parquet table partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
