"""Detect service districts: communities of cells that exchange more rides than expected by chance.

The Louvain method (Blondel et al., 2008) optimizes the modularity of the flow graph between cells.
The graph is partitioned by cell, with the partition count set by the number of edges. In each
iteration, every task proposes moves for its own cells, and proposals are accepted as long as they
jointly improve modularity. Districts are merged the same way. Edges are partitioned once and
cached, so an iteration shuffles only labels. A graph small enough for one task is optimized locally
in that task.

``links`` is an edge list with ``src``, ``dst`` and ``weight``. Edges are stored in both directions,
and every node has a self-loop, possibly of weight 0. ``labels`` holds each ``node``, its ``degree``
and its community ``label``. In distributed mode it also holds ``readers``, the partitions with an
edge to that node. The ``share`` column is the partition id.
"""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from embergrid.grid import STUDY_PLANE, Grid
from embergrid.operators.joins import lookup_join
from embergrid.sources.scratch import Measured, cached, checkpoint, measured

LINKS_PER_TASK = 500_000

_LABELS = "node long, degree long, label long"
_OFFERS = f"{_LABELS}, readers array<int>, offered long, share int, gain double, score decimal(38)"
# The search runs from two initializations: single cells, and square blocks of this side length.
_BLOCK_SIDE = 10
_LEAST_GAIN = 1e-9
# Proposals conflict if their joint gain is below this fraction of their summed individual gains.
_LEAST_YIELD = 0.25


def detect_flow_districts(rides: DataFrame, grid: Grid = STUDY_PLANE) -> DataFrame:
    """Return each cell's ``trip_ends`` and district, along with the overall ``modularity``.

    A district is identified by its first cell. Each ride goes from grid cell ``x``, ``y`` to
    ``to_x``, ``to_y``. Rides are treated as undirected, and those within one cell are ignored. The
    result is a local optimum: neither moving a cell nor merging two districts improves it.
    """
    plane = grid.with_time(None)
    links = measured(_links(rides, plane))
    if links.rows <= LINKS_PER_TASK:
        labeled_links = links.frame.withColumn("label", _block("dst", plane))
        labels = measured(
            labeled_links.groupBy().applyInArrow(_search_within_task, _LABELS)
        )
    else:
        labels = _search_distributed(links, [col("node"), _block("node", plane)])

    district_ids = labels.derive(
        labels.frame.groupBy("label").agg(F.min("node").alias("first"))
    )
    cell, first_cell = (plane.cell_at(col(id_col)) for id_col in ("node", "first"))
    return lookup_join(labels.frame, district_ids, ["label"]).select(
        *(index.alias(axis) for axis, index in cell.items()),
        col("degree").alias("trip_ends"),
        *(index.alias(f"district_{axis}") for axis, index in first_cell.items()),
        lit(_modularity(links, labels)).alias("modularity"),
    )


def _links(rides: DataFrame, plane: Grid) -> DataFrame:
    flows = (
        rides.filter("x != to_x OR y != to_y")
        .select(plane.cell_number(), "to_x", "to_y")
        .toDF("src", "x", "y")
        .groupBy("src", plane.cell_number().alias("dst"))
        .count()
    )
    edges_expr = (
        "stack(4, src, dst, count, dst, src, count, src, src, 0L, dst, dst, 0L)"
    )
    return _sum_edge_weights(flows.selectExpr(edges_expr))


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    edges_df = links.toDF("src", "dst", "weight")
    return edges_df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _block(node: str, plane: Grid) -> Column:
    x, y = (floor(index / _BLOCK_SIDE) for index in plane.cell_at(col(node)).values())
    return x * plane.y.size + y


def _num_partitions(links: Measured) -> int:
    return math.ceil(links.rows / LINKS_PER_TASK)


def _partition_id(node: str, num_partitions: int) -> Column:
    return pmod(xxhash64(node), lit(num_partitions)).cast("int")


def _start(links: Measured, label: Column) -> Measured:
    nodes = links.frame.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree"),
        collect_set(_partition_id("dst", _num_partitions(links))).alias("readers"),
    )
    return measured(nodes.withColumn("label", label))


def _relabel_edges(links: Measured, labels: Measured) -> DataFrame:
    """Replace each edge endpoint with its community label."""
    edges_df = links.frame
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.frame.select("node", "label").toDF(
            endpoint, f"{endpoint}_label"
        )
        edges_df = lookup_join(edges_df, labels.derive(endpoint_labels), [endpoint])
    return edges_df.select("src_label", "dst_label", "weight").toDF(
        "src", "dst", "weight"
    )


def _modularity(links: Measured, labels: Measured) -> float:
    """Compute modularity using integer sums, so row order cannot affect the search."""
    degree = F.sum("weight").cast("decimal(18, 0)").alias("size")
    internal_weight = F.sum(when(col("src") == col("dst"), col("weight"))).alias(
        "inner"
    )
    stats = _relabel_edges(links, labels).groupBy("src").agg(degree, internal_weight)
    sums = stats.agg(
        F.sum("size"), F.sum("inner"), F.sum(col("size") * col("size"))
    ).first()
    total, total_internal, sum_squares = (int(value or 0) for value in sums)
    return (total_internal * total - sum_squares) / total**2 if total else 0.0


class _AdjacencyLists(NamedTuple):
    """One row per ``src`` with ``dst`` and ``weight`` arrays, split into ``shares`` partitions."""

    frame: DataFrame
    shares: int


class _MoveProposals(NamedTuple):
    """Each node's proposed label (``offered``) and the modularity before any move is applied.

    ``gains`` holds ``(gain, partition id)`` pairs in ascending order. Each gain assumes that no
    other partition applies its moves.
    """

    frame: DataFrame
    gains: list[tuple[float, int]]
    modularity: float


@contextmanager
def _partition_graph(links: Measured) -> Iterator[_AdjacencyLists]:
    num_partitions = _num_partitions(links)
    adjacency_df = (
        links.frame.withColumn("share", _partition_id("src", num_partitions))
        .repartitionById(num_partitions, "share")
        .groupBy("share", "src")
        .agg(collect_list(struct("dst", "weight")).alias("links"))
        .select("share", "src", "links.dst", "links.weight")
    )
    with cached(adjacency_df):
        # Materialize the cache so that Spark knows its partitioning.
        adjacency_df.count()
        yield _AdjacencyLists(adjacency_df, num_partitions)


def _search_distributed(links: Measured, initial_labels: list[Column]) -> Measured:
    """Optimize from each initialization and return the labels with the highest modularity.

    The searches run concurrently, since an iteration may have fewer tasks than cores.
    """

    @inheritable_thread_target(links.frame.sparkSession)
    def search(label: Column) -> tuple[Measured, float]:
        labels = _optimize_distributed(links, adjacency, _start(links, label))
        return labels, _modularity(links, labels)

    with _partition_graph(links) as adjacency, ThreadPoolExecutor(
        len(initial_labels)
    ) as pool:
        return max(pool.map(search, initial_labels), key=lambda result: result[1])[0]


def _optimize_distributed(
    links: Measured, adjacency: _AdjacencyLists, labels: Measured
) -> Measured:
    """Alternate between moving cells and merging districts until modularity stops improving."""
    (total,) = labels.frame.agg(F.sum("degree")).first()
    while True:
        labels = _move_nodes_distributed(adjacency, labels, total)
        district_links = measured(_sum_edge_weights(_relabel_edges(links, labels)))
        singletons = _start(district_links, col("node"))
        with _partition_graph(district_links) as district_adjacency:
            merged = _move_nodes_distributed(district_adjacency, singletons, total)
        if merged is singletons:
            return labels
        label_mapping = merged.derive(
            merged.frame.select("node", "label").toDF("label", "merged")
        )
        joined = lookup_join(labels.frame, label_mapping, ["label"]).drop("label")
        labels = labels.derive(
            _checkpoint_without_stats(joined.withColumnRenamed("merged", "label"))
        )


def _move_nodes_distributed(
    adjacency: _AdjacencyLists, labels: Measured, total: int
) -> Measured:
    """Move nodes until no task proposes a move. Return the same ``labels`` object if none moved."""
    proposals = _propose_moves(adjacency, labels, total)
    while gains := proposals.gains:
        if adjacency.shares == 1:
            return labels.derive(_apply_moves(proposals.frame, [0]))
        # On conflict, retry with the higher-gain half. A single partition always yields its full gain.
        while True:
            labels = labels.derive(
                _apply_moves(proposals.frame, [pid for _, pid in gains])
            )
            next_proposals = _propose_moves(adjacency, labels, total)
            actual_gain = next_proposals.modularity - proposals.modularity
            if len(gains) == 1 or actual_gain >= _LEAST_YIELD * sum(
                gain for gain, _ in gains
            ):
                break
            gains = gains[len(gains) // 2 :]
        proposals = next_proposals
    return labels


def _propose_moves(
    adjacency: _AdjacencyLists, labels: Measured, total: int
) -> _MoveProposals:
    """Shuffle labels to the partitions that need them, then score them and propose moves."""

    def propose(links: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        graph, local = _read_adjacency_lists(links, nodes["node"].to_numpy())
        label_ids, first_idx, current = np.unique(
            nodes["label"], return_index=True, return_inverse=True
        )
        degrees = nodes["degree"].to_numpy()
        volumes = nodes["size"].to_numpy()
        proposed, gain = _move_nodes(graph, current, volumes[first_idx], total)
        # Use integer arithmetic so the partition scores add up to the exact modularity.
        internal = int(graph.weight[current[graph.src] == current[graph.dst]].sum())
        score = internal * total - math.sumprod(
            degrees[local].tolist(), volumes[local].tolist()
        )
        null_padding = [None] * (len(local) - 1)
        return pa.table(
            {
                **{
                    name: nodes[name].take(local)
                    for name in ("node", "degree", "label")
                },
                "readers": nodes["readers"].take(local).cast(pa.list_(pa.int32())),
                "offered": label_ids[proposed[local]],
                "share": links["share"],
                "gain": pa.array([gain, *null_padding], pa.float64()),
                "score": pa.array([score, *null_padding], pa.decimal128(38)),
            }
        )

    volumes = labels.derive(
        labels.frame.groupBy("label").agg(F.sum("degree").alias("size"))
    )
    owner_partition = _partition_id("node", adjacency.shares)
    grouped_labels = (
        lookup_join(labels.frame, volumes, ["label"])
        .withColumn("reader", explode("readers"))
        # Only the partition that owns the node needs to carry its readers list forward.
        .withColumn("readers", when(col("reader") == owner_partition, col("readers")))
        .repartitionById(adjacency.shares, "reader")
        .groupBy("reader")
    )
    proposals = _checkpoint_without_stats(
        adjacency.frame.groupBy("share")
        .cogroup(grouped_labels)
        .applyInArrow(propose, _OFFERS)
    )
    stats = (
        proposals.filter("gain IS NOT NULL").select("gain", "share", "score").collect()
    )
    gains = sorted((row.gain, row.share) for row in stats if row.gain > 0)
    return _MoveProposals(
        proposals, gains, sum(int(row.score) for row in stats) / total**2
    )


def _apply_moves(proposals: DataFrame, partition_ids: list[int]) -> DataFrame:
    is_accepted = col("share").isin(sorted(partition_ids))
    label = when(is_accepted, col("offered")).otherwise(col("label"))
    return proposals.select("node", "degree", "readers", label.alias("label"))


def _checkpoint_without_stats(df: DataFrame) -> DataFrame:
    """Checkpoint and drop Spark's size estimate, whose digit count would multiply each iteration."""
    spark, jdf = df.sparkSession, checkpoint(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


class _Graph(NamedTuple):
    """One task's edge list, sorted by ``src``, with zero-based node indices."""

    src: np.ndarray
    dst: np.ndarray
    weight: np.ndarray

    @property
    def degrees(self) -> np.ndarray:
        return np.bincount(self.src, self.weight, self.dst.max() + 1).astype(np.int64)

    def modularity(self, labels: np.ndarray) -> float:
        weight_fractions = self.weight / self.weight.sum()
        internal_fraction = weight_fractions[labels[self.src] == labels[self.dst]].sum()
        return (
            internal_fraction
            - np.square(np.bincount(labels[self.src], weight_fractions)).sum()
        )

    def between_groups(self, labels: np.ndarray) -> "_Graph":
        count = labels.max() + 1
        pairs, inverse = np.unique(
            labels[self.src] * count + labels[self.dst], return_inverse=True
        )
        return _Graph(pairs // count, pairs % count, np.bincount(inverse, self.weight))


def _read_graph(links: pa.Table) -> tuple[_Graph, pa.Table]:
    """Return the graph and a table with one incoming edge per node."""
    links = links.sort_by([("src", "ascending"), ("dst", "ascending")])
    nodes, first_idx, dst = np.unique(
        links["dst"], return_index=True, return_inverse=True
    )
    weight = links["weight"].to_numpy().astype(float)
    return _Graph(np.searchsorted(nodes, links["src"]), dst, weight), links.take(
        first_idx
    )


def _read_adjacency_lists(
    adjacency: pa.Table, nodes: np.ndarray
) -> tuple[_Graph, np.ndarray]:
    """Return the graph, indexed by the sorted ``nodes``, and the indices of its source nodes."""
    adjacency = adjacency.sort_by("src")
    local_idx = np.searchsorted(nodes, adjacency["src"])
    dst, weight = (
        pc.list_flatten(adjacency[name]).to_numpy() for name in ("dst", "weight")
    )
    src = np.repeat(local_idx, pc.list_value_length(adjacency["dst"]).to_numpy())
    return _Graph(src, np.searchsorted(nodes, dst), weight.astype(float)), local_idx


def _search_within_task(links: pa.Table) -> pa.Table:
    graph, nodes = _read_graph(links)
    block_labels = np.unique(nodes["label"], return_inverse=True)[1]
    candidates = [
        _optimize_local(graph, init) for init in (np.arange(len(nodes)), block_labels)
    ]
    labels = max(candidates, key=graph.modularity)
    return pa.table({"node": nodes["dst"], "degree": graph.degrees, "label": labels})


def _optimize_local(graph: _Graph, labels: np.ndarray) -> np.ndarray:
    """Run the equivalent of :func:`_optimize_distributed` on a graph held by a single task."""

    def reassign(graph: _Graph, labels: np.ndarray) -> np.ndarray:
        volumes = np.bincount(labels, graph.degrees)
        return np.unique(
            _move_nodes(graph, labels, volumes, volumes.sum())[0], return_inverse=True
        )[1]

    while True:
        labels = reassign(graph, labels)
        merged = reassign(graph.between_groups(labels), np.arange(labels.max() + 1))
        if merged.max() == labels.max():
            return labels
        labels = merged[labels]


def _move_nodes(
    graph: _Graph, labels: np.ndarray, volumes: np.ndarray, total: float
) -> tuple[np.ndarray, float]:
    """Greedily move each ``src`` node to its best community until no node moves.

    ``volumes`` holds each community's total degree. Returns the new labels and the modularity gain.
    """
    labels = labels.copy()
    volumes = volumes.astype(float)
    degrees = graph.degrees
    src, dst, weight = (column[graph.src != graph.dst] for column in graph)
    nodes, offsets = np.unique(src, return_index=True)
    adjacency = list(
        zip(nodes, np.split(dst, offsets[1:]), np.split(weight, offsets[1:]))
    )
    weight_to_community = np.zeros(len(volumes))
    total_gain, moved = 0.0, True
    while moved:
        moved = False
        for node, neighbors, weights in adjacency:
            current = labels[node]
            candidates = labels[neighbors]
            degree_frac = degrees[node] / total
            volumes[current] -= degrees[node]
            np.add.at(weight_to_community, candidates, weights)
            gains = weight_to_community[candidates] - volumes[candidates] * degree_frac
            gain = gains.max() - (
                weight_to_community[current] - volumes[current] * degree_frac
            )
            if gain > _LEAST_GAIN * total:
                labels[node] = candidates[gains == gains.max()].min()
                total_gain, moved = total_gain + gain, True
            weight_to_community[candidates] = 0
            volumes[labels[node]] += degrees[node]
    return labels, 2 * total_gain / total
