"""Build polygons for the hotspot regions of each time step and track the regions over time."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from embergrid.functions.statistics import CRITICAL_Z
from embergrid.grid import Grid
from embergrid.operators.clusters import label_connected_cells
from embergrid.operators.components import connected_components
from embergrid.sources.scratch import checkpoint

Corner = tuple[int, int]

# Use 4-connectivity: cells that touch only at a corner would not form a valid polygon.
_EDGE_NEIGHBOR_OFFSETS = [(1, 0), (0, 1), (-1, 0), (0, -1)]
# A cell's corners, counter-clockwise.
_CORNERS = [(0, 0), (1, 0), (1, 1), (0, 1)]


def build_region_outlines(
    scores: DataFrame, grid: Grid, threshold: float = CRITICAL_Z
) -> DataFrame:
    """Return one row per time step ``z`` and connected region with ``g_score >= threshold``.

    * ``region_id``, ``cells``, ``trips`` and ``peak_g`` describe the region.
    * ``outline`` is its polygon as WKT, in degrees, with ``holes`` interior rings.
    * ``predecessors`` and ``successors`` list the regions in the previous and next step that share
      a cell with it, and ``track_id`` is the first region in the connected component they form.
    * ``origin`` is ``appeared``, ``merged``, ``split`` or ``continued``. ``fate`` is ``vanishes``,
      ``splits``, ``merges`` or ``continues``, or ``open`` on the last step of the grid.
    """
    hot_cells = scores.where(col("g_score") >= threshold).select(
        *grid.axes, "trips", "g_score"
    )
    labeled = label_connected_cells(hot_cells, grid, _EDGE_NEIGHBOR_OFFSETS)
    cells = checkpoint(labeled.withColumnRenamed("component", "region_id"))
    regions = cells.groupBy("region_id").agg(
        F.min("z").alias("z"),
        count("*").alias("cells"),
        F.sum("trips").alias("trips"),
        F.max("g_score").alias("peak_g"),
    )
    return _with_lineage(
        regions.join(_build_polygons(cells, grid.step), "region_id"), cells, grid
    )


def _build_polygons(cells: DataFrame, cell_size: float) -> DataFrame:
    """Build polygons from boundary edges. Shared edges occur in both directions and cancel out."""
    cell_edges = []
    for start, end in zip(_CORNERS, _CORNERS[1:] + _CORNERS[:1]):
        coords = (
            col(axis) + d
            for corner in sorted([start, end])
            for axis, d in zip("xy", corner)
        )
        cell_edges.append(struct(*coords, lit(1 if start < end else -1)))
    forward = array("x0", "y0", "x1", "y1")
    backward = array("x1", "y1", "x0", "y0")
    boundaries = (
        cells.select(
            "region_id", inline(array(*cell_edges)).alias("x0", "y0", "x1", "y1", "way")
        )
        .groupBy("region_id", "x0", "y0", "x1", "y1")
        .agg(F.sum("way").alias("way"))
        .where(col("way") != 0)
        .groupBy("region_id")
        .agg(
            collect_list(when(col("way") > 0, forward).otherwise(backward)).alias(
                "border"
            )
        )
    )

    @pandas_udf("holes int, outline string")
    def trace_polygons(edge_lists: pd.Series) -> pd.DataFrame:
        polygons = [
            list(_trace_rings(edge.tolist() for edge in edges)) for edges in edge_lists
        ]
        wkts = [_format_polygon_wkt(rings, cell_size) for rings in polygons]
        return pd.DataFrame(
            {"holes": [len(rings) - 1 for rings in polygons], "outline": wkts}
        )

    return boundaries.withColumn("shape", trace_polygons("border")).select(
        "region_id", "shape.*"
    )


def _trace_rings(edges: Iterable[list[int]]) -> Iterator[list[Corner]]:
    """Trace directed edges into rings, omitting collinear vertices.

    The exterior ring contains the minimum vertex, so it is yielded first. Where two rings touch,
    the vertex has two outgoing edges; turning right keeps the rings separate.
    """
    outgoing: dict[Corner, set[Corner]] = defaultdict(set)
    for x0, y0, x1, y1 in edges:
        outgoing[x0, y0].add((x1 - x0, y1 - y0))
    for start in sorted(outgoing):
        while outgoing[start]:
            ring, vertex, heading = [], start, (0, 0)
            while not ring or vertex != start:
                right_turn = (heading[1], -heading[0])
                direction = (
                    right_turn
                    if right_turn in outgoing[vertex]
                    else min(outgoing[vertex])
                )
                outgoing[vertex].remove(direction)
                if direction != heading:
                    ring.append(vertex)
                vertex = (vertex[0] + direction[0], vertex[1] + direction[1])
                heading = direction
            yield ring


def _format_polygon_wkt(rings: list[list[Corner]], cell_size: float) -> str:
    closed_rings = (
        ", ".join(
            f"{x * cell_size:.12g} {y * cell_size:.12g}" for x, y in ring + ring[:1]
        )
        for ring in rings
    )
    return f"POLYGON ({', '.join(f'({ring})' for ring in closed_rings)})"


def _with_lineage(regions: DataFrame, cells: DataFrame, grid: Grid) -> DataFrame:
    previous = cells.select(
        "x", "y", (col("z") + 1).alias("z"), col("region_id").alias("src")
    )
    current = cells.select("x", "y", "z", col("region_id").alias("dst"))
    links = checkpoint(
        previous.join(current, ["x", "y", "z"])
        .select("src", "dst")
        .distinct()
        .withColumn("is_split", count("*").over(Window.partitionBy("src")) > 1)
        .withColumn("is_merge", count("*").over(Window.partitionBy("dst")) > 1)
    )
    has_split = bool_or("is_split")
    has_merge = bool_or("is_merge")
    predecessors = links.groupBy(col("dst").alias("region_id")).agg(
        sort_array(collect_list("src")).alias("predecessors"),
        when(has_merge, "merged")
        .when(has_split, "split")
        .otherwise("continued")
        .alias("origin"),
    )
    successors = links.groupBy(col("src").alias("region_id")).agg(
        sort_array(collect_list("dst")).alias("successors"),
        when(has_split, "splits")
        .when(has_merge, "merges")
        .otherwise("continues")
        .alias("fate"),
    )
    tracks = connected_components(links).toDF("region_id", "track_id")
    for lineage in (tracks, predecessors, successors):
        regions = regions.join(lineage, "region_id", "left")
    defaults = {
        "track_id": col("region_id"),
        "predecessors": array(),
        "origin": lit("appeared"),
        "successors": array(),
        "fate": when(col("z") == grid.time.span.last, "open").otherwise("vanishes"),
    }
    filled_cols = {name: coalesce(name, value) for name, value in defaults.items()}
    return regions.withColumns(filled_cols)
