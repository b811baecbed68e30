"""Group duplicate and near-duplicate rectangles.

Two rectangles *match*, or are linked, if their intersection over union (IoU) is at least 0.5.
Rectangles whose edges agree to within 1/16 of their size all match, so they share a *bucket* (the
``bundle`` column) and are never compared pairwise, however many there are. Two buckets are compared
by their inner box (the members' intersection) and outer box (the members' bounding box). If that is
inconclusive, both are recursively split into parts that are compared in the same way, until two
parts are small enough to compare their members pairwise.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from embergrid.functions.geometry import BOUNDS, Box
from embergrid.functions.numeric import clamp
from embergrid.operators.components import connected_components
from embergrid.operators.joins import lookup_join, many_to_many_join
from embergrid.operators.neighborhoods import Offset, block_offsets
from embergrid.sources.scratch import Measured, checkpoint, measured

# Matching rectangles differ by at most a factor of 2 in width and in height. A slightly larger
# ratio guarantees that they fall in the same or adjacent size classes.
_CLASS_RATIO = 2.01
_CLASSES = ["width_class", "height_class"]
_STEPS_PER_SIDE = 16
# A tile is as large as the largest rectangle of its class, and a bucket is only slightly larger.
_MAX_TILES_PER_BUNDLE = 9
# For bucketing, sizes and coordinates are clamped to this range, where doubles are precise enough.
_SMALLEST, _LARGEST = 1e-9, 1e3

# If an uncertain pair has more member pairs than this, each part is split into at most _BRANCHES.
MAX_MEMBER_PAIRS = 1024
_BRANCHES = 16


def group_near_duplicates(rectangles: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``group_id``, ``group_size`` and ``links`` for rectangles with positive area.

    A group is a connected component of matching rectangles, identified by its minimum ``key``,
    which must be a unique long. ``links`` counts the other rectangles that match this one directly.
    """
    valid = rectangles.filter(Box.from_columns().has_area).select(
        col(key).alias("id"), *BOUNDS
    )
    members = checkpoint(_with_bucket(valid))
    buckets = measured(
        _summarize_buckets(members.withColumn("count", lit(1)), "bundle")
    )
    pairs = checkpoint(_find_candidate_pairs(buckets))
    confirmed_pairs = pairs.filter("is_sure")
    uncertain_pairs = measured(pairs.filter("NOT is_sure"))

    edges = confirmed_pairs.select("src", "dst")
    members = members.withColumn("own_links", lit(0))
    if uncertain_pairs.rows:
        member_links = checkpoint(
            reduce(DataFrame.union, _resolve_uncertain_pairs(uncertain_pairs, members))
        )
        edges = edges.union(member_links.select("src", "dst"))
        link_counts = measured(
            member_links.groupBy(*BOUNDS).agg(F.sum("linked").alias("own_links"))
        )
        members = lookup_join(members.drop("own_links"), link_counts, BOUNDS, "left")

    components = connected_components(edges.filter("src < dst"))
    linked_buckets = measured(
        _get_linked_buckets(buckets.frame, confirmed_pairs, components)
    )
    total_links = coalesce("shared_links", lit(0)) + coalesce("own_links", lit(0))
    return lookup_join(members, linked_buckets, ["bundle"], "left").select(
        col("id").alias(key),
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        total_links.alias("links"),
    )


def _linked(a: Box, b: Box, area_sum: Column) -> Column:
    intersection = a.intersection(b)
    return intersection.has_area & (3 * intersection.area >= area_sum)


def _any_pair_may_match() -> Column:
    """Return whether any member of summary ``a`` could match a member of summary ``b``."""
    a = Box.from_struct(col("a.outer"))
    b = Box.from_struct(col("b.outer"))
    return _linked(a, b, col("a.least_area") + col("b.least_area"))


def _all_pairs_match() -> Column:
    """Return whether every member of ``a`` is guaranteed to match every member of ``b``."""
    a = Box.from_struct(col("a.inner"))
    b = Box.from_struct(col("b.inner"))
    return _linked(a, b, col("a.most_area") + col("b.most_area"))


def _member_pair_count() -> Column:
    return (col("a.rows").cast("double") * col("b.rows")).alias("member_pairs")


def _with_bucket(rectangles: DataFrame) -> DataFrame:
    """Add the bucket key struct ``bundle``. Out-of-range rectangles are keyed by exact bounds."""
    box = Box.from_columns()
    classified = rectangles.withColumns(
        {
            name: floor(log(_CLASS_RATIO, clamp(side, _SMALLEST, _LARGEST))).cast("int")
            for name, side in zip(_CLASSES, (box.width, box.height))
        }
    )
    in_range = least(box.width, box.height) >= _SMALLEST
    in_range &= greatest(*map(F.abs, box)) <= _LARGEST
    steps = [F.pow(_CLASS_RATIO, name) / _STEPS_PER_SIDE for name in _CLASSES] * 2
    snapped_bounds = (
        when(in_range, floor(bound / step)).otherwise(bound).alias(name)
        for name, bound, step in zip(BOUNDS, box, steps)
    )
    bucket_key = struct(*_CLASSES, in_range.alias("ordinary"), *snapped_bounds)
    return classified.select(*rectangles.columns, bucket_key.alias("bundle"))


def _summarize_buckets(members: DataFrame, by: str) -> DataFrame:
    """Aggregate min ID, row count, size, min/max area and inner/outer box per bucket or part."""

    def aggregate_box(
        lower_agg: Callable[[str], Column], upper_agg: Callable[[str], Column]
    ) -> Column:
        bound_aggs = zip((lower_agg, lower_agg, upper_agg, upper_agg), BOUNDS)
        return struct(*(agg_fn(name).alias(name) for agg_fn, name in bound_aggs))

    area = Box.from_columns().area
    return members.groupBy(by).agg(
        F.min("id").alias("id"),
        count("*").alias("rows"),
        F.sum("count").alias("size"),
        F.min(area).alias("least_area"),
        F.max(area).alias("most_area"),
        aggregate_box(F.max, F.min).alias("inner"),
        aggregate_box(F.min, F.max).alias("outer"),
    )


def _find_candidate_pairs(buckets: Measured) -> DataFrame:
    """Return ordered bucket pairs that may contain a match, with ``is_sure`` if all members match.

    Matching rectangles contain each other's centre, so each bucket is indexed by the tiles it
    covers in its own size class and probes the index with the tiles of its members' centres.
    A pair that shares several tiles is deduplicated by keeping only the first shared tile.
    """
    join_keys = [*_CLASSES, "column", "row"]
    bucket_struct = struct(*buckets.frame.columns, "columns_before", "rows_before")
    forward_offsets = [offset for offset in block_offsets(2) if offset >= (0, 0)]
    probe_tiles = _explode_to_tiles(
        buckets.frame, _member_center_bounds(), forward_offsets
    )
    index_tiles = _explode_to_tiles(
        buckets.frame, Box.from_struct(col("outer")), [(0, 0)]
    )
    candidates = many_to_many_join(
        probe_tiles.select(*join_keys, "own_class", bucket_struct.alias("a")),
        index_tiles.select(*join_keys, bucket_struct.alias("b")),
        join_keys,
        partner_bytes=_MAX_TILES_PER_BUNDLE * buckets.bytes,
    )
    a = col("a")
    b = col("b")
    is_uncertain = ~col("is_sure")

    def build_edge(src: Column, dst: Column) -> Column:
        return struct(
            src["id"].alias("src"),
            dst["id"].alias("dst"),
            dst["size"].alias("dst_size"),
            when(is_uncertain, src["bundle"]).alias("bundle"),
            _member_pair_count(),
        )

    return (
        candidates.filter("NOT own_class OR a.id < b.id")
        .filter(
            "a.columns_before * b.columns_before = 0 AND a.rows_before * b.rows_before = 0"
        )
        .filter(_any_pair_may_match())
        .withColumn("is_sure", _all_pairs_match())
        .select("is_sure", inline(array(build_edge(a, b), build_edge(b, a))))
    )


def _member_center_bounds() -> Box:
    """Return the bounding box of a bucket's member centres, padded for floating-point error."""
    inner = Box.from_struct(col("inner"))
    outer = Box.from_struct(col("outer"))
    padding_x = least(outer.width, lit(_LARGEST)) / 1024
    padding_y = least(outer.height, lit(_LARGEST)) / 1024
    return Box(
        outer.xmin / 2 + inner.xmax / 2 - padding_x,
        outer.ymin / 2 + inner.ymax / 2 - padding_y,
        inner.xmin / 2 + outer.xmax / 2 + padding_x,
        inner.ymin / 2 + outer.ymax / 2 + padding_y,
    )


def _explode_to_tiles(
    buckets: DataFrame, box: Box, class_offsets: Sequence[Offset]
) -> DataFrame:
    """Emit one row per bucket and tile that ``box`` intersects, for each size class offset."""
    size_classes = (
        struct(
            *(
                expr(f"bundle.{name} + {step} AS {name}")
                for name, step in zip(_CLASSES, offset)
            ),
            lit(offset == (0, 0)).alias("own_class"),
        )
        for offset in class_offsets
    )

    def explode_axis(low: Column, high: Column, size_class: str) -> Column:
        tile_size = F.pow(_CLASS_RATIO, col(size_class) + 1)
        tile_range = (
            floor(clamp(end, -_LARGEST, _LARGEST) / tile_size) for end in (low, high)
        )
        return posexplode(sequence(*tile_range))

    return (
        buckets.select("*", inline(array(*size_classes)))
        .select(
            "*",
            explode_axis(box.xmin, box.xmax, "width_class").alias(
                "columns_before", "column"
            ),
        )
        .select(
            "*",
            explode_axis(box.ymin, box.ymax, "height_class").alias(
                "rows_before", "row"
            ),
        )
    )


def _resolve_uncertain_pairs(
    uncertain_pairs: Measured, members: DataFrame
) -> Iterator[DataFrame]:
    """Yield match counts (``linked``) against bucket ``dst`` for the distinct bounds in ``src``.

    A ``part`` is identified by its bucket ID followed by its branch path. Only pairs of parts near
    the IoU threshold stay uncertain, so their number grows far slower than the total pair count.
    """
    root_parts = uncertain_pairs.frame.select(
        "bundle", array("src").alias("part")
    ).distinct()
    shapes = measured(
        lookup_join(members, uncertain_pairs.derive(root_parts), ["bundle"])
        .groupBy("part", *BOUNDS)
        .agg(F.min("id").alias("id"), count("*").alias("count"))
    )
    pairs = uncertain_pairs.frame.filter("src < dst").select(
        array("src").alias("part"), array("dst").alias("other"), "member_pairs"
    )
    is_small = col("member_pairs") <= MAX_MEMBER_PAIRS
    while True:
        yield _compare_members(pairs.filter(is_small), shapes)
        large_pairs = pairs.filter(~is_small)
        if large_pairs.isEmpty():
            return
        shapes = measured(_split(shapes.frame, large_pairs))
        branch_pairs = checkpoint(_compare_branches(large_pairs, shapes.frame))
        yield _count_member_links(branch_pairs.filter("is_sure"), shapes.frame)
        pairs = branch_pairs.filter("NOT is_sure")


def _join_pair_entries(
    pairs: DataFrame, entries: Measured, parent: Column
) -> DataFrame:
    """For each pair, cross join the entries of ``part`` (as ``a``) and ``other`` (as ``b``)."""
    # Each pair produces a bounded number of rows, so distributing pairs evenly balances the load.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = pairs.select("part", "other").repartition(num_partitions, "part", "other")
    for key, side in (("part", "a"), ("other", "b")):
        keyed = entries.frame.select(parent.alias(key), struct("*").alias(side))
        joined = lookup_join(joined, entries.derive(keyed), [key])
    return joined.select("a", "b")


def _compare_members(pairs: DataFrame, shapes: Measured) -> DataFrame:
    a = Box.from_struct(col("a"))
    b = Box.from_struct(col("b"))

    def build_link(src: Column, dst: Column) -> Column:
        bounds = (src[name].alias(name) for name in BOUNDS)
        bucket_ids = src["part"][0].alias("src"), dst["part"][0].alias("dst")
        return struct(*bucket_ids, *bounds, dst["count"].alias("linked"))

    return (
        _join_pair_entries(pairs, shapes, col("part"))
        .filter(_linked(a, b, a.area + b.area))
        .select(
            inline(
                array(build_link(col("a"), col("b")), build_link(col("b"), col("a")))
            )
        )
        .groupBy("src", "dst", *BOUNDS)
        .agg(F.sum("linked").alias("linked"))
    )


def _split(shapes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign the shapes of each part in ``pairs`` to branches by the bound that varies most."""
    parts = measured(
        pairs.select(explode(array("part", "other")).alias("part")).distinct()
    )
    # Halve before subtracting so that the range of extreme values does not overflow to infinity.
    ranges = (
        struct(
            (F.max(name) / 2 - F.min(name) / 2).alias("reach"),
            lit(bound_idx).alias("edge"),
            F.min(name).alias("low"),
            F.max(name).alias("high"),
        )
        for bound_idx, name in enumerate(BOUNDS)
    )
    nonzero_ranges = F.filter(
        array(*ranges), lambda extent: extent["low"] < extent["high"]
    )
    widest_ranges = (
        lookup_join(shapes, parts, ["part"], "left_semi")
        .groupBy("part")
        .agg(array_max(nonzero_ranges).alias("widest"))
        .select("part", "widest.*")
    )
    value = get(array(*BOUNDS), "edge")
    normalized = try_divide(value / 2 - col("low") / 2, col("reach"))
    bin_idx = least(
        floor(coalesce(normalized, lit(0.0)) * _BRANCHES), lit(_BRANCHES - 1)
    )
    branch = when(value == col("high"), _BRANCHES - 1).otherwise(bin_idx)
    return (
        lookup_join(shapes, measured(widest_ranges), ["part"])
        .withColumn("part", array_append("part", branch))
        .select(shapes.columns)
    )


def _compare_branches(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the branch pairs that may contain a match, with their sizes and ``is_sure`` flag."""
    branches = measured(_summarize_buckets(shapes, "part"))
    return (
        _join_pair_entries(pairs, branches, F.slice("part", 1, size("part") - 1))
        .filter(_any_pair_may_match())
        .select(
            col("a.part").alias("part"),
            col("b.part").alias("other"),
            col("a.size").alias("size"),
            col("b.size").alias("other_size"),
            _member_pair_count(),
            _all_pairs_match().alias("is_sure"),
        )
    )


def _count_member_links(confirmed_pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    forward_pairs = confirmed_pairs.select("part", "other", "other_size")
    symmetric_pairs = forward_pairs.union(
        confirmed_pairs.select("other", "part", "size")
    )
    link_counts = symmetric_pairs.groupBy("part", col("other")[0].alias("dst")).agg(
        F.sum("other_size").alias("linked")
    )
    shape_links = lookup_join(shapes, measured(link_counts), ["part"])
    return shape_links.select(col("part")[0].alias("src"), "dst", *BOUNDS, "linked")


def _get_linked_buckets(
    buckets: DataFrame, confirmed_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each bucket's group and shared link count, excluding unmatched singleton buckets."""
    external_links = confirmed_pairs.groupBy(col("src").alias("id")).agg(
        F.sum("dst_size").alias("outside")
    )
    grouped = checkpoint(
        buckets.join(components.toDF("id", "component"), "id", "left")
        .filter("size > 1 OR component IS NOT NULL")
        .join(external_links, "id", "left")
        .select(
            "bundle",
            "size",
            coalesce("component", "id").alias("group_id"),
            (col("size") - 1 + coalesce("outside", lit(0))).alias("shared_links"),
        )
    )
    group_sizes = measured(
        grouped.groupBy("group_id").agg(F.sum("size").alias("group_size"))
    )
    return lookup_join(grouped, group_sizes, ["group_id"])
