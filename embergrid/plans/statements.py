"""Spark SQL analyses over the raw tables, using the library's SQL functions."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.sql import register_functions
from embergrid.grid import STUDY_GRID
from embergrid.operators.joins import fits_broadcast
from embergrid.plans import inputs
from embergrid.sources.scratch import measured
from embergrid.sources.tables import read_table

# Salt buckets per cell, to reduce join skew when the zones are too large to broadcast.
SALTS = 32

# Each `inline(array(...))` stops Catalyst from duplicating an expression in downstream filters.
# The cell index is monotonic in its coordinate, so a zone's cell range covers all of its points.
_ZONES_BY_CELL = """
WITH boxes AS (
  SELECT rectangle, box
  FROM (SELECT rectangle, parse_rectangle(rectangle) AS bounds
        FROM (SELECT DISTINCT rectangle FROM {zones}))
    LATERAL VIEW inline(array(struct(bounds))) AS box
), ranges AS (
  SELECT *,
         greatest(cell_index(box.xmin), {x_first}) AS west,
         least(cell_index(box.xmax), {x_last}) AS east,
         greatest(cell_index(box.ymin), {y_first}) AS south,
         least(cell_index(box.ymax), {y_last}) AS north
  FROM boxes
  WHERE box IS NOT NULL
)
SELECT rectangle, box, x, y
FROM (SELECT * FROM ranges WHERE west <= east AND south <= north)
  LATERAL VIEW explode(sequence(west, east)) AS x
  LATERAL VIEW explode(sequence(south, north)) AS y
"""

# Each pickup enters the left join twice: once to match zones, once unmatched for the cube counts.
_ZONE_CELL_SCORES = """
WITH points AS (
  SELECT trip_id, lon, lat, pickup_time
  FROM (SELECT trip_id, parse_point(pickup_point) AS point, pickup_time FROM {trips})
    LATERAL VIEW inline(array(point)) AS lon, lat
), pickups AS (
  SELECT lon, lat, x, y, z, if({salts} = 1, 0, pmod(hash(trip_id), {salts})) AS salt, for_zones
  FROM (SELECT *, cell_index(lon) AS i, cell_index(lat) AS j, cell_z(pickup_time) AS k FROM points)
    LATERAL VIEW inline(array(struct(i, j, k))) AS x, y, z
    LATERAL VIEW explode(array(true, false)) AS for_zones
  WHERE x BETWEEN {x_first} AND {x_last} AND y BETWEEN {y_first} AND {y_last} AND z IS NOT NULL
), zone_cells AS (
  SELECT /*+ %(strategy)s(b) */ rectangle, p.x, p.y, p.z, count(*) AS pickups
  FROM pickups AS p
  LEFT JOIN (SELECT *, explode(sequence(0, {salts} - 1)) AS salt FROM {zones_by_cell}) AS b
    ON p.x = b.x AND p.y = b.y AND p.salt = b.salt
      AND for_zones AND box_contains(box, struct(lon, lat))
  WHERE rectangle IS NOT NULL OR NOT for_zones
  GROUP BY rectangle, p.x, p.y, p.z
), cube AS (
  SELECT x, y, z, double(sum(if(rectangle IS NULL, pickups, 0))) AS trips
  FROM zone_cells
  GROUP BY x, y, z
), stats AS (
  SELECT sum(trips) / {cells} AS mean,
         sqrt(greatest(sum(trips * trips) / {cells} - pow(sum(trips) / {cells}, 2), 0)) AS std
  FROM cube
), blocks AS (
  SELECT x + dx AS x, y + dy AS y, z + dz AS z, sum(trips) AS local_sum, count(*) AS neighbors
  FROM cube
    LATERAL VIEW explode(array(-1, 0, 1)) AS dx
    LATERAL VIEW explode(array(-1, 0, 1)) AS dy
    LATERAL VIEW explode(array(-1, 0, 1)) AS dz
  GROUP BY 1, 2, 3
), scores AS (
  SELECT x, y, z, gi_star(local_sum, neighbors, {cells}, stat.mean, stat.std) AS g
  FROM (SELECT *, (SELECT struct(mean, std) FROM stats) AS stat FROM blocks)
)
SELECT rectangle, sum(pickups) AS pickups, max(g) AS max_g
FROM zone_cells JOIN scores USING (x, y, z)
GROUP BY rectangle
HAVING count(rectangle) > 0
"""

_TAGGED_TRIPS = """
SELECT trip_id,
       point_text(pickup_point) AS point,
       cell_x(pickup_point) AS x,
       cell_y(pickup_point) AS y,
       cell_z(pickup_time) AS z,
       rect_contains({rectangle}, pickup_point) AS in_rectangle
FROM {trips}
"""


def sql_zone_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pickup count in the study grid and the top Gi* of those pickups' cells.

    Zones are exploded to one row per grid cell. That table is broadcast if its measured size
    allows; otherwise a salted sort-merge join is used.
    """
    register_functions(spark, STUDY_GRID.step)
    x, y = STUDY_GRID.x, STUDY_GRID.y
    grid_bounds = {
        "x_first": x.first,
        "x_last": x.last,
        "y_first": y.first,
        "y_last": y.last,
    }
    zones_by_cell = measured(
        spark.sql(
            _ZONES_BY_CELL, zones=read_table(spark, data_dir, "zones"), **grid_bounds
        )
    )
    join_hint, num_salts = (
        ("BROADCAST", 1) if fits_broadcast(zones_by_cell.bytes) else ("MERGE", SALTS)
    )
    return spark.sql(
        _ZONE_CELL_SCORES % {"strategy": join_hint},
        trips=inputs.trips(spark, data_dir),
        zones_by_cell=zones_by_cell.frame,
        salts=num_salts,
        cells=STUDY_GRID.cells,
        **grid_bounds,
    )


def sql_functions(
    spark: SparkSession, data_dir: str, rectangle: str = "-74.10,40.68,-74.07,40.71"
) -> DataFrame:
    """Return each trip's cleaned pickup point, its cell, and whether it is in ``rectangle``."""
    register_functions(spark)
    return spark.sql(
        _TAGGED_TRIPS, trips=inputs.trips(spark, data_dir), rectangle=rectangle
    )
