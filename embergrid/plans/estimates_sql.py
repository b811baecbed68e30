"""DuckDB reference queries for the exact values :mod:`embergrid.plans.estimates` approximates."""

from embergrid.plans.inputs_sql import (
    BOXES,
    CONTAINS_POINT,
    POINTS,
    number,
    with_bounds,
)
from embergrid.plans.streams_sql import MESSAGES

# Lower and upper pickup count bounds, from shrinking and expanding each geofence by the tolerance.
GEOFENCE_COUNT_RANGES = f"""
WITH {POINTS},
moved AS (
  SELECT fence_id, margin, f.xmin - margin AS xmin, f.ymin - margin AS ymin,
         f.xmax + margin AS xmax, f.ymax + margin AS ymax
  FROM {with_bounds("geofences")} f, (VALUES (-2e-4), (2e-4)) AS margins(margin)
  WHERE f.xmin <= f.xmax AND f.ymin <= f.ymax)
SELECT fence_id, count(lon) FILTER (margin < 0) AS least, count(lon) FILTER (margin > 0) AS most
FROM moved LEFT JOIN points ON {CONTAINS_POINT} GROUP BY ALL
"""

PICKUPS_PER_POSITION = f"""
WITH {POINTS}
SELECT lon + 0 AS lon, lat + 0 AS lat, count(*) AS pickups FROM points GROUP BY ALL
"""

CABS_PER_ZONE = f"""
WITH {MESSAGES}, {BOXES}
SELECT rectangle, coalesce(ts::DATE::VARCHAR, 'all') AS period, count(DISTINCT cab_id) AS cabs
FROM boxes JOIN messages ON {CONTAINS_POINT} WHERE ts IS NOT NULL AND cab_id IS NOT NULL
GROUP BY rectangle, ROLLUP (ts::DATE)
"""

FARES_PER_ZONE = f"""
WITH {POINTS}, {BOXES}, priced AS (SELECT lon, lat, {number("fare")} AS amount FROM points)
SELECT rectangle, list(amount) AS fares
FROM boxes JOIN priced ON {CONTAINS_POINT} WHERE amount > 0 GROUP BY ALL
"""
