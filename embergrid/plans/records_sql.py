"""DuckDB reference queries for :mod:`embergrid.plans.records`."""

from embergrid.plans.inputs_sql import VALID_PICKUPS, POINTS, cell, with_bounds

_CELL = f"{cell('lon')} AS x, {cell('lat')} AS y"
_IN_GRID = "x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090"

CLEAN_POINTS = "SELECT trip_id, translate(pickup_point, '()', '') AS point FROM trips"

PARSE_POINTS = f"WITH {POINTS} SELECT trip_id, lon, lat FROM parsed"

PARSE_TIMES = f"WITH {POINTS} SELECT trip_id, ts AS pickup_ts FROM parsed"

PARSE_ZONES = f"SELECT * FROM {with_bounds('zones')}"

BIN_SPACE = f"WITH {POINTS} SELECT trip_id, {_CELL} FROM points"

BIN_DAY_OF_MONTH = f"""
WITH {POINTS} SELECT trip_id, day(ts)::INT AS z FROM parsed WHERE ts IS NOT NULL
"""

BIN_DAY_OF_YEAR = f"""
WITH {POINTS} SELECT trip_id, dayofyear(ts)::INT AS z FROM parsed WHERE ts IS NOT NULL
"""

ASSIGN_CELLS = f"""
WITH {POINTS}
SELECT trip_id, {_CELL}, day(ts)::INT AS z, dayofyear(ts)::INT AS day_of_year,
       coalesce(z IS NOT NULL AND {_IN_GRID}, false) AS in_grid
FROM parsed
"""

CLIP_TO_GRID = f"WITH {VALID_PICKUPS} SELECT trip_id, x, y, day(ts)::INT AS z FROM kept"

POINTS_IN_RECTANGLE = f"""
WITH {POINTS}
SELECT trip_id, translate(pickup_point, '()', '') AS point, lon, lat
FROM points WHERE lon BETWEEN -74.10e0 AND -74.07e0 AND lat BETWEEN 40.68e0 AND 40.71e0
"""

TRIP_QUALITY_REPORT = f"""
WITH {POINTS},
judged AS (
  SELECT *, {_CELL},
         CASE WHEN lon IS NULL THEN 'bad_point' WHEN ts IS NULL THEN 'bad_time'
              WHEN {_IN_GRID} THEN 'usable' ELSE 'outside_grid' END AS fate
  FROM parsed),
different AS (
  SELECT source_file, count(*) AS kinds
  FROM (SELECT DISTINCT * EXCLUDE (trip_id) FROM trips) GROUP BY ALL)
SELECT source_file, count(*) AS records,
       count(*) FILTER (fate = 'bad_point') AS bad_point,
       count(*) FILTER (fate = 'bad_time') AS bad_time,
       count(*) FILTER (fate = 'outside_grid') AS outside_grid,
       count(*) FILTER (fate = 'usable') AS usable,
       count(*) FILTER (lon = 0 AND lat = 0) AS at_origin,
       count(*) FILTER (NOT contains(source_file, strftime(ts, '%Y-%m'))) AS other_month,
       count(*) - min(kinds) AS repeated
FROM judged JOIN different USING (source_file) GROUP BY source_file
"""

VALIDATE_ZONES = f"""
WITH texts AS (
  SELECT source, coalesce(rectangle, '') AS rectangle, count(*) AS times_listed
  FROM (SELECT 'zones' AS source, rectangle FROM zones
        UNION ALL SELECT 'geofences', rectangle FROM geofences)
  GROUP BY ALL)
SELECT *,
       CASE WHEN xmin IS NULL THEN 'malformed' WHEN xmin > xmax OR ymin > ymax THEN 'inverted'
            WHEN xmin = xmax OR ymin = ymax THEN 'no_area' ELSE 'ok' END AS status,
       CASE WHEN xmin IS NOT NULL
            THEN count(*) OVER (PARTITION BY source, xmin, ymin, xmax, ymax) END AS spellings
FROM {with_bounds("texts")}
"""
