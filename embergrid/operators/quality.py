"""Data quality reports for trip and zone data. Review them before relying on hot spot results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring, when

from embergrid.functions.formats import quoted
from embergrid.functions.geometry import BOUNDS, Box
from embergrid.grid import STUDY_PLANE, Grid
from embergrid.operators.cells import assign_cells
from embergrid.operators.joins import lookup_join
from embergrid.operators.parsing import parse_events, parse_zones
from embergrid.operators.projection import evaluate_once
from embergrid.sources.scratch import checkpoint, measured


def event_status() -> Column:
    """Label events parsed with ``on_error="null"``: ``bad_point``, else ``bad_time`` or ``ok``."""
    return (
        when(col("lon").isNull(), "bad_point")
        .when(col("ts").isNull(), "bad_time")
        .otherwise("ok")
    )


def summarize_trip_quality(trips: DataFrame, grid: Grid = STUDY_PLANE) -> DataFrame:
    """Count usable records, and unusable records by reason, for each ``source_file``.

    ``bad_point``, ``bad_time``, ``outside_grid`` and ``usable`` sum to ``records``. Independently
    of those categories, ``at_origin`` counts pickups at (0, 0), ``other_month`` counts pickups
    whose month is not in the file name, and ``repeated`` counts duplicates of an earlier record,
    ignoring ``trip_id``.
    """
    status = event_status()
    category = (
        when(status != "ok", status)
        .when(grid.contains(), "usable")
        .otherwise("outside_grid")
    )
    month = substring(col("ts").cast("date").cast("string"), 1, len("yyyy-mm"))
    dedup_cols = [quoted(name) for name in trips.columns if name != "trip_id"]
    deduplicated = trips.groupBy(*dedup_cols).agg(count("*").alias("copies"))
    classified = evaluate_once(
        assign_cells(parse_events(deduplicated, on_error="null"), grid),
        {
            "fate": category,
            "at_origin": (col("lon") == 0) & (col("lat") == 0),
            "other_month": ~col("source_file").contains(month),
        },
    )

    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    categories = ("bad_point", "bad_time", "outside_grid", "usable")
    return classified.groupBy("source_file").agg(
        F.sum("copies").alias("records"),
        *(count_records(col("fate") == name).alias(name) for name in categories),
        *(
            count_records(col(name)).alias(name)
            for name in ("at_origin", "other_month")
        ),
        F.sum(col("copies") - 1).alias("repeated"),
    )


def validate_rectangles(raw_rectangles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct ``rectangle`` string, with its bounds and validation status.

    ``status`` is ``malformed``, ``inverted``, ``no_area`` or ``ok``. ``times_listed`` counts the
    rows with that string, treating null as empty. ``spellings`` counts the distinct strings that
    parse to the same bounds.
    """
    rectangle_text = coalesce("rectangle", lit("")).alias("rectangle")
    deduplicated = raw_rectangles.groupBy(*by, rectangle_text).agg(
        count("*").alias("times_listed")
    )
    parsed = checkpoint(parse_zones(deduplicated, on_error="null"))

    box = Box.from_columns()
    is_well_formed = box.xmin.isNotNull()
    counts_by_bounds = parsed.filter(is_well_formed).groupBy(*by, *BOUNDS).count()
    duplicate_bounds = measured(counts_by_bounds.filter(col("count") > 1))
    status = (
        when(~is_well_formed, "malformed")
        .when(box.is_inverted, "inverted")
        .when(~box.has_area, "no_area")
        .otherwise("ok")
    )
    return lookup_join(parsed, duplicate_bounds, [*by, *BOUNDS], "left").select(
        *parsed.columns,
        status.alias("status"),
        when(is_well_formed, coalesce("count", lit(1))).alias("spellings"),
    )
