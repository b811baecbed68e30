"""Connected components for graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020) with one optimisation: in each pass
a task merges all nodes connected within its edge partition, not just direct neighbours. The graph
shrinks by at least a constant factor per pass, and one or two passes are usually enough.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from embergrid.operators.joins import lookup_join
from embergrid.sources.scratch import Measured, checkpoint, measured

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with ``component``, its component's minimum node ID.

    ``edges`` has the long columns ``src`` and ``dst``. Edges are treated as undirected, and
    duplicates and self-loops are allowed.
    """
    remaining_edges = measured(edges.select("src", "dst"))
    contractions = []
    while remaining_edges.rows > EDGES_PER_TASK:
        # Range partitioning on both endpoints co-locates nearby nodes while still splitting
        # the edges of a high-degree node.
        num_partitions = math.ceil(remaining_edges.rows / EDGES_PER_TASK)
        partitioned_edges = remaining_edges.frame.repartitionByRange(
            num_partitions, "src", "dst"
        )
        local_labels = _label_local_components(partitioned_edges, scramble=True)
        contractions.append(
            measured(local_labels.groupBy("node").agg(F.min("label").alias("label")))
        )
        remaining_edges = measured(
            _contract_edges(remaining_edges.frame, contractions[-1])
        )

    labels = _label_local_components(remaining_edges.frame.coalesce(1), scramble=False)
    if not contractions:
        return labels.toDF("node", "component")
    for contraction in reversed(contractions):
        root_lookup = measured(labels.toDF("label", "root"))
        resolved = lookup_join(contraction.frame, root_lookup, ["label"], "left")
        labels = _relabel_by_min_node(
            resolved.withColumn("root", coalesce("root", "label"))
        )
    return labels.toDF("node", "component")


def _contract_edges(edges: DataFrame, labels: Measured) -> DataFrame:
    """Replace edge endpoints with their labels, then drop self-loops and duplicates."""
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.derive(
            labels.frame.toDF(endpoint, f"{endpoint}_label")
        )
        edges = lookup_join(edges, endpoint_labels, [endpoint])
    label_cols = ("src_label", "dst_label")
    normalized = edges.select(
        least(*label_cols).alias("src"), greatest(*label_cols).alias("dst")
    )
    return normalized.filter(col("src") != col("dst")).distinct()


def _relabel_by_min_node(node_roots: DataFrame) -> DataFrame:
    node_roots = checkpoint(node_roots.select("node", "root"))
    root_labels = measured(node_roots.groupBy("root").agg(F.min("node").alias("label")))
    return lookup_join(node_roots, root_labels, ["root"]).select("node", "label")


def _label_local_components(edges: DataFrame, scramble: bool) -> DataFrame:
    """Label each partition's components by minimum node ID, or minimum hash if ``scramble``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["src"], batch["dst"]]) for batch in batches]
        if not endpoints:
            return
        nodes, node_indexes = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = _find_roots(*node_indexes.reshape(2, -1), len(nodes))
        labels = _hash_node_ids(nodes) if scramble else nodes
        min_labels = labels.copy()
        np.minimum.at(min_labels, roots, labels)
        yield pa.record_batch({"node": nodes, "label": min_labels[roots]})

    return edges.mapInArrow(label_partition, "node long, label long")


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorised union-find with path compression, linking larger roots to smaller ones."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _hash_node_ids(nodes: np.ndarray) -> np.ndarray:
    """Hash node IDs bijectively (SplitMix64), as paths in ID order would contract too slowly."""
    bits = nodes.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)
