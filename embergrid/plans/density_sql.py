"""DuckDB reference queries for the exact results of :mod:`embergrid.plans.density`."""

from embergrid.plans.inputs_sql import VALID_PICKUPS, POINTS, in_study_area

_SQUARES = f"""{POINTS},
squares AS (
  SELECT x, y, count(*) AS pickups FROM {in_study_area("points", "0.001")} GROUP BY ALL)"""

KERNEL_DENSITY = f"""
WITH {POINTS},
around AS (
  SELECT lon, lat, floor(lon / 0.002e0) + di AS i, floor(lat / 0.002e0) + dj AS j,
         sqrt((i * 0.002e0 - lon) ** 2 + (j * 0.002e0 - lat) ** 2) AS d
  FROM (SELECT * FROM points WHERE abs(lon) < 180 AND abs(lat) < 90),
       range(-3, 5) AS a(di), range(-3, 5) AS b(dj))
SELECT i::INT AS i, j::INT AS j, sum((1 - (d / 0.005e0) ** 2) ** 2) AS heat
FROM around WHERE d < 0.005e0 AND i BETWEEN -37250 AND -36850 AND j BETWEEN 20250 AND 20450
GROUP BY around.i, around.j HAVING heat >= 0.1
"""

HEATMAP_PYRAMID = f"""
WITH {POINTS},
tiles AS (
  SELECT zoom::INT AS level, floor(floor(lon / 0.001e0) / 2 ** zoom)::INT AS x,
         floor(floor(lat / 0.001e0) / 2 ** zoom)::INT AS y, count(*) AS pickups
  FROM points, range(8) AS levels(zoom) WHERE abs(lon) <= 180 AND abs(lat) <= 90 GROUP BY ALL)
SELECT *, pickups / max(pickups) OVER (PARTITION BY level) AS intensity FROM tiles
"""

NEARBY_PICKUP_COUNTS = f"""
WITH {VALID_PICKUPS}
SELECT a.trip_id, count(*) - 1 AS nearby
FROM kept a JOIN kept b ON b.ts BETWEEN a.ts - INTERVAL 300 SECOND AND a.ts + INTERVAL 300 SECOND
WHERE (a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat) <= 4e-6
GROUP BY ALL
"""

PICKUP_DENSITY_CLUSTERS = f"""
WITH RECURSIVE {_SQUARES},
nodes AS (SELECT *, row_number() OVER (ORDER BY x, y) AS node FROM squares),
near AS (
  SELECT a.node, b.node AS other, b.pickups
  FROM (SELECT * FROM nodes, range(-3, 4) AS i(dx), range(-3, 4) AS j(dy)
        WHERE dx * dx + dy * dy <= 9) a
  JOIN nodes b ON b.x = a.x + dx AND b.y = a.y + dy),
cores AS (
  SELECT node FROM near GROUP BY node
  HAVING sum(pickups) >= greatest(5, (SELECT sum(pickups) FROM squares) / 2000)),
edges AS (SELECT node, other FROM near WHERE node IN (FROM cores) AND other IN (FROM cores)),
reachable(node, origin) AS (
  SELECT node, node FROM edges GROUP BY node HAVING min(other) = node
  UNION
  SELECT other, origin FROM reachable JOIN edges USING (node) WHERE origin < other),
claims AS (
  SELECT near.node, min(origin) AS cluster FROM near JOIN reachable ON near.other = reachable.node
  GROUP BY ALL)
SELECT a.x, a.y, a.pickups,
       CASE WHEN a.node IN (FROM cores) THEN 'core'
            WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role,
       b.x AS cluster_x, b.y AS cluster_y
FROM nodes a LEFT JOIN claims ON a.node = claims.node LEFT JOIN nodes b ON b.node = cluster
"""

DENSITY_PEAK_BASINS = f"""
WITH RECURSIVE {_SQUARES},
around AS (
  SELECT a.x, a.y, a.pickups, b.x AS bx, b.y AS "by", b.pickups AS there
  FROM (SELECT * FROM squares, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy)) a
  JOIN squares b ON b.x = a.x + dx AND b.y = a.y + dy),
heights AS (SELECT x, y, pickups, sum(there)::BIGINT AS height FROM around GROUP BY ALL),
pointers AS (
  SELECT a.x, a.y, h.x AS to_x, h.y AS to_y FROM around a JOIN heights h ON h.x = bx AND h.y = "by"
  QUALIFY row_number() OVER (PARTITION BY a.x, a.y ORDER BY height DESC, h.x, h.y) = 1),
descent(x, y, peak_x, peak_y, hops) AS (
  SELECT x, y, x, y, 0 FROM pointers WHERE x = to_x AND y = to_y
  UNION ALL
  SELECT p.x, p.y, peak_x, peak_y, hops + 1
  FROM descent d JOIN pointers p ON to_x = d.x AND to_y = d.y
  WHERE p.x <> to_x OR p.y <> to_y)
SELECT * FROM heights JOIN descent USING (x, y)
"""

PROPOSE_HOT_ZONES = f"""
WITH RECURSIVE {_SQUARES},
candidates AS (
  SELECT (x - dx)::INT AS cx, (y - dy)::INT AS cy, sum(pickups)::BIGINT AS caught
  FROM squares, range(10) AS i(dx), range(10) AS j(dy)
  WHERE cx BETWEEN -74500 AND -73709 AND cy BETWEEN 40500 AND 40891 GROUP BY ALL),
free(pick_no, cx, cy, caught, place) AS (
  SELECT 1, *, row_number() OVER (ORDER BY caught DESC, cx, cy) FROM candidates
  UNION ALL
  SELECT pick_no + 1, cx, cy, caught, place FROM free WHERE pick_no < 20
  QUALIFY abs(cx - arg_min(cx, place) OVER ()) > 9 OR abs(cy - arg_min(cy, place) OVER ()) > 9)
SELECT pick_no, arg_min(cx, place) AS x, arg_min(cy, place) AS y, max(caught) AS pickups
FROM free GROUP BY pick_no
"""

BALANCED_ZONES = f"""
WITH RECURSIVE {POINTS},
units AS (
  SELECT x AS ux, y AS uy, count(*) AS trips
  FROM {in_study_area("points", "0.0001")} GROUP BY ALL),
bar AS (SELECT sum(trips) / 200 AS most FROM units),
placed(ux, uy, trips, x, y, side) AS (
  SELECT *, -745000, 405000, 8192 FROM units
  UNION ALL
  SELECT ux, uy, trips, if(ux < x + side // 2, x, x + side // 2),
         if(uy < y + side // 2, y, y + side // 2), side // 2
  FROM placed, bar WHERE side > 1 QUALIFY sum(trips) OVER (PARTITION BY x, y) > most)
SELECT x, y, side, sum(trips)::BIGINT AS pickups FROM placed, bar
GROUP BY x, y, side, most HAVING pickups <= most OR side = 1
"""

# Training data for the cluster centres and the mixture model.
POSITIONS_IN_GRID = f"WITH {POINTS} SELECT lon, lat FROM {in_study_area('points')}"
