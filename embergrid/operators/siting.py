"""Zone selection and generation based on the distribution of pickups."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from embergrid.functions.geometry import BOUNDS, Box
from embergrid.functions.numeric import shift_right, power_of_two
from embergrid.grid import Grid
from embergrid.operators.cells import total_trips
from embergrid.operators.neighborhoods import explode_offsets
from embergrid.operators.range_count import count_points
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.sources.scratch import checkpoint, create_local_dataframe

# Number of top-ranked zones collected to the driver each time marginal gains are recomputed.
_SHORTLIST_SIZE = 100
_QUADRANTS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def select_max_coverage_zones(
    points: DataFrame, zones: RectangleIndex, k: int = 10
) -> DataFrame:
    """Greedily selects up to ``k`` zones, maximizing the newly covered points at each step.

    Ties are broken by rectangle text. Selecting a zone only lowers the marginal gains of zones it
    intersects, so gains are reused until the best remaining zone intersects one selected since
    they were computed.
    """
    uncovered = checkpoint(_merge_equivalent_points(points, zones))
    selected: list[tuple[int, str, int, int]] = []
    covered_count = 0
    while len(selected) < k:
        ranked = _compute_marginal_gains(uncovered, zones).orderBy(
            desc("pickups"), "rectangle"
        )
        batch = _select_unaffected_zones(ranked.take(_SHORTLIST_SIZE))
        if not batch:
            break
        for zone in batch[: k - len(selected)]:
            covered_count += zone.pickups
            selected.append(
                (len(selected) + 1, zone.rectangle, zone.pickups, covered_count)
            )
            box = Box.from_numbers([zone[name] for name in BOUNDS])
            uncovered = uncovered.filter(~box.contains(col("lon"), col("lat")))
    schema = "pick_no int, rectangle string, new_pickups bigint, covered bigint"
    return create_local_dataframe(points.sparkSession, selected, schema)


def _merge_equivalent_points(points: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Merges points that lie in exactly the same zones into one point with a ``weight``."""
    weight = count("*").alias("weight")
    if not zones.is_small:
        return points.groupBy("lon", "lat").agg(weight)
    return (
        zones.with_matches(points.select("lon", "lat"))
        .groupBy(sort_array("matches").alias("matches"))
        .agg(first("lon").alias("lon"), first("lat").alias("lat"), weight)
    )


def _compute_marginal_gains(weighted: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Returns the bounds and ``pickups`` of each zone that contains any of the weighted points."""
    if not zones.is_small:
        return count_points(weighted, zones, col("weight")).filter(col("pickups") > 0)
    per_zone = weighted.select(explode("matches").alias("box_id"), "weight").groupBy(
        "box_id"
    )
    return zones.describe(
        per_zone.agg(F.sum("weight").alias("pickups")), "rectangle", *BOUNDS
    )


def _select_unaffected_zones(ranked: list[Row]) -> list[Row]:
    """Returns the top-ranked zones whose marginal gains are unaffected by earlier selections."""
    selected: list[Row] = []
    for zone in ranked:
        if any(_encloses(selected_zone, zone) for selected_zone in selected):
            continue
        if any(_intersects(selected_zone, zone) for selected_zone in selected):
            break
        selected.append(zone)
    return selected


def _encloses(a: Row, b: Row) -> bool:
    return (
        a.xmin <= b.xmin and b.xmax <= a.xmax and a.ymin <= b.ymin and b.ymax <= a.ymax
    )


def _intersects(a: Row, b: Row) -> bool:
    return (
        a.xmin <= b.xmax and b.xmin <= a.xmax and a.ymin <= b.ymax and b.ymin <= a.ymax
    )


def propose_zones(
    cube: DataFrame, grid: Grid, side: int = 10, k: int = 20
) -> DataFrame:
    """Greedily selects up to ``k`` disjoint squares, ``side`` cells wide, with the most trips.

    ``x`` and ``y`` identify a square's lower-left cell and break ties in ascending order. Each
    selection excludes fewer than ``(2 * side)^2`` positions, so only the top ``k`` times that many
    candidates need to be collected.
    """
    sums = cube
    for offsets in ([(-d, 0) for d in range(side)], [(0, -d) for d in range(side)]):
        sums = (
            explode_offsets(sums, grid, offsets)
            .groupBy("x", "y")
            .agg(F.sum("trips").alias("trips"))
        )
    for axis, span in grid.spans.items():
        sums = sums.filter(col(axis).between(span.first, span.last - side + 1))

    selected: list[tuple[int, int, int, int]] = []
    for x, y, trips in sums.orderBy(desc("trips"), "x", "y").take(
        k * (2 * side - 1) ** 2
    ):
        if all(abs(x - px) >= side or abs(y - py) >= side for _, px, py, _ in selected):
            selected.append((len(selected) + 1, x, y, trips))
            if len(selected) == k:
                break
    return create_local_dataframe(
        cube.sparkSession, selected, "pick_no int, x int, y int, pickups bigint"
    )


def build_balanced_zones(cube: DataFrame, grid: Grid, one_in: int = 200) -> DataFrame:
    """Builds a quadtree whose leaves hold at most ``1 / one_in`` of all trips or are single cells.

    Returns the lower-left cell ``x``, ``y``, the ``side`` and the ``pickups`` of each non-empty
    leaf. If a node exceeds the threshold, so does its parent, so levels can be evaluated
    independently. Coarse levels run first, as fewer than ``one_in`` of their nodes need refining.
    """
    if one_in < 2:
        raise ValueError(f"A square cannot be held to one in {one_in} trips")
    root_level = (max(grid.x.size, grid.y.size, 4) - 1).bit_length()
    mid_level = root_level // 2
    cells = cube.select(
        (col("x") - grid.x.first).alias("x"),
        (col("y") - grid.y.first).alias("y"),
        "trips",
    )
    block_keys = [
        (shift_right(col(axis), mid_level) * 2**mid_level).alias(axis)
        for axis in ("x", "y")
    ]
    blocks = cells.groupBy(*block_keys).agg(F.sum("trips").alias("trips"))
    max_trips = total_trips(blocks) / one_in
    dense_blocks = blocks.filter(col("trips") > max_trips).select(
        struct("x", "y").alias("at")
    )
    keyed_cells = cells.withColumn("at", struct(*block_keys))
    dense_block_cells = keyed_cells.join(broadcast(dense_blocks), "at", "semi")

    coarse_leaves = _find_quadtree_leaves(
        blocks, range(mid_level, root_level), max_trips
    )
    fine_leaves = _find_quadtree_leaves(dense_block_cells, range(mid_level), max_trips)
    grid_coords = {"x": col("x") + grid.x.first, "y": col("y") + grid.y.first}
    return coarse_leaves.union(fine_leaves).withColumns(grid_coords)


def _find_quadtree_leaves(
    counts: DataFrame, levels: range, max_trips: Column
) -> DataFrame:
    """Returns the leaf nodes: unsplit squares of side ``2^level`` whose parents are split."""
    level = col("level")
    x = shift_right(col("x"), level)
    y = shift_right(col("y"), level)
    quadrant = x.bitwiseAND(1) * 2 + y.bitwiseAND(1)
    quadrant_sums = (
        struct(lit(dx), lit(dy), F.sum(when(quadrant == dx * 2 + dy, col("trips"))))
        for dx, dy in _QUADRANTS
    )
    side = power_of_two(level)
    return (
        counts.withColumn("level", explode(lit(list(levels))))
        .groupBy(level, shift_right(x, 1).alias("x"), shift_right(y, 1).alias("y"))
        .agg(F.sum("trips").alias("whole"), array(*quadrant_sums).alias("quarters"))
        .filter(col("whole") > max_trips)
        .select("level", "x", "y", inline("quarters").alias("dx", "dy", "pickups"))
        .filter((col("pickups") > 0) & ((col("pickups") <= max_trips) | (level == 0)))
        .select(
            ((col("x") * 2 + col("dx")) * side).alias("x"),
            ((col("y") * 2 + col("dy")) * side).alias("y"),
            side.alias("side"),
            "pickups",
        )
    )
