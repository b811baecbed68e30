"""DuckDB reference queries for :mod:`embergrid.plans.stores`."""

from embergrid.plans.inputs_sql import (
    BOXES,
    CONTAINS_POINT,
    VALID_PICKUPS,
    POINTS,
    with_point,
)

_CORRECTED = """
winners AS (
  SELECT * FROM trip_fixes WHERE trip_id IS NOT NULL AND action IN ('upsert', 'delete')
  QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY issued_at DESC NULLS LAST, fix_id DESC) = 1),
corrected AS (
  SELECT trip_id, pickup_time, pickup_point, NULL::BIGINT AS fix_id
  FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM winners)
  UNION ALL
  SELECT trip_id, pickup_time, pickup_point, fix_id FROM winners WHERE action = 'upsert')"""

MERGE_TRIP_FIXES = f"WITH {_CORRECTED} SELECT * FROM corrected"

REFRESH_ZONE_COUNTS = f"""
WITH {_CORRECTED}, {BOXES},
versions AS (
  SELECT pickup_point, false AS is_after FROM trips
  UNION ALL
  SELECT pickup_point, true FROM corrected)
SELECT rectangle, sum(if(is_after, 0, listed))::BIGINT AS hotness_before,
       sum(if(is_after, listed, 0))::BIGINT AS hotness_after
FROM boxes JOIN {with_point("versions", "pickup_point")} ON {CONTAINS_POINT} GROUP BY ALL
"""

SPATIAL_TRIP_STORE = f"""
WITH {POINTS},
queries(query_no, xmin, ymin, xmax, ymax, first_day, last_day) AS (VALUES
  (1, -74.09e0, 40.68e0, -74.08e0, 40.69e0, DATE '2011-12-24', DATE '2012-01-01'),
  (2, -73.86e0, 40.56e0, -73.83e0, 40.58e0, DATE '2012-02-01', DATE '2012-02-29'),
  (3, -74.5e0, 40.5e0, -74.3e0, 40.9e0, NULL, NULL))
SELECT query_no, trip_id, ts AS pickup_ts, lon, lat FROM queries JOIN points ON {CONTAINS_POINT}
WHERE ts IS NOT NULL AND (first_day IS NULL OR ts::DATE BETWEEN first_day AND last_day)
"""

REJECTED_FIXES = """
SELECT DISTINCT *, if(trip_id IS NULL, 'no_trip_id', 'bad_action') AS reason FROM trip_fixes
WHERE trip_id IS NULL OR action IS NULL OR action NOT IN ('upsert', 'delete')
"""

# Expected contents of a cube store after all source files are loaded.
DAILY_CELL_COUNTS = f"""
WITH {VALID_PICKUPS}
SELECT x, y, ts::DATE AS day, count(*) AS trips, count(DISTINCT source_file)::INT AS files
FROM kept GROUP BY ALL
"""
