"""DuckDB reference queries for the exact results of :mod:`embergrid.plans.history`."""

from embergrid.plans.inputs_sql import VALID_PICKUPS, gi_star

_START = "DATE '2011-10-01'"

_DAILY_CUBE = f"""{VALID_PICKUPS},
cube AS (
  SELECT x, y, (ts::DATE - {_START})::INT AS z, count(*) AS trips
  FROM kept WHERE z BETWEEN 0 AND 182 GROUP BY ALL)"""

_HOT_DAILY_CELLS = f"""{_DAILY_CUBE}, {gi_star("607743")},
hot AS (SELECT x, y, z, trips, g_score FROM scores WHERE g_score >= 1.96)"""

CELL_TRENDS = f"""
WITH {_DAILY_CUBE},
series AS (
  SELECT x, y, z, coalesce(trips, 0) AS v
  FROM (SELECT * FROM (SELECT DISTINCT x, y FROM cube), range(183) AS days(z))
  LEFT JOIN cube USING (x, y, z)),
signs AS (
  SELECT x, y, sum(sign(b.v - a.v))::INT AS kendall_s
  FROM series a JOIN series b USING (x, y) WHERE a.z < b.z GROUP BY ALL),
spreads AS (
  SELECT x, y, sum(v * t)::BIGINT AS trips,
         (183 * 182 * 371 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
  FROM (SELECT x, y, v, count(*) AS t FROM series GROUP BY ALL) GROUP BY ALL)
SELECT x, y, trips, kendall_s,
       CASE WHEN kendall_s = 0 THEN 0
            ELSE (kendall_s - sign(kendall_s)) / sqrt(variance) END AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'rising' WHEN z_score <= -1.96 THEN 'falling'
            ELSE 'none' END AS trend
FROM signs JOIN spreads USING (x, y)
"""

HOT_STREAKS = f"""
WITH {_HOT_DAILY_CELLS},
starts AS (SELECT * FROM hot a ANTI JOIN hot b ON a.x = b.x AND a.y = b.y AND a.z = b.z + 1),
marked AS (
  SELECT hot.*, max(starts.z) AS first_z FROM hot JOIN starts USING (x, y)
  WHERE starts.z <= hot.z GROUP BY ALL)
SELECT x, y, {_START} + first_z AS first_day, {_START} + max(z) AS last_day, count(*)::INT AS days,
       sum(trips)::BIGINT AS trips, max(g_score) AS peak_g
FROM marked GROUP BY x, y, first_z
"""

SPACE_TIME_SCAN = f"""
WITH {_DAILY_CUBE},
squares AS (
  SELECT c.x, c.y, radius, z, sum(trips) AS trips
  FROM (SELECT * FROM (SELECT DISTINCT x, y FROM cube),
                      range(3) AS r(radius), range(-2, 3) AS i(dx), range(-2, 3) AS j(dy)
        WHERE abs(dx) <= radius AND abs(dy) <= radius) c
  JOIN cube ON cube.x = c.x + dx AND cube.y = c.y + dy GROUP BY ALL),
periods AS (
  SELECT first_z, days, unnest(range(first_z, first_z + days)) AS z
  FROM range(183) AS f(first_z), range(1, 4) AS d(days) WHERE first_z + days <= 183),
windows AS (
  SELECT x, y, radius, first_z, days, sum(trips)::BIGINT AS observed
  FROM squares JOIN periods USING (z) GROUP BY ALL),
judged AS (
  SELECT *, (a * b)::DOUBLE / n AS expected
  FROM (SELECT *, (SELECT sum(trips)::DOUBLE FROM cube) AS n FROM windows)
  JOIN (SELECT x, y, radius, sum(trips) AS a FROM squares GROUP BY ALL) USING (x, y, radius)
  JOIN (SELECT first_z, days, sum(trips) AS b FROM cube JOIN periods USING (z) GROUP BY ALL)
    USING (first_z, days))
SELECT x, y, radius::INT AS radius, {_START} + first_z::INT AS first_day, days::INT AS days,
       observed, expected,
       observed * ln(observed / expected)
       + (n - observed) * ln((n - observed) / (n - expected)) AS score
FROM judged WHERE observed > expected
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY score DESC, radius, days, first_z) = 1
"""

HOT_REGIONS = f"""
WITH RECURSIVE {_HOT_DAILY_CELLS},
nodes AS (SELECT *, row_number() OVER (ORDER BY z, x, y) AS node FROM hot),
edges AS (
  SELECT a.node, b.node AS other FROM nodes a JOIN nodes b
    ON b.z BETWEEN a.z - 1 AND a.z + 1 AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
reachable(node, origin) AS (
  SELECT node, node FROM edges GROUP BY node HAVING min(other) = node
  UNION
  SELECT other, origin FROM reachable JOIN edges USING (node) WHERE origin < other)
SELECT {_START} + min(z) AS first_day, arg_min(x, node) AS x, arg_min(y, node) AS y,
       {_START} + max(z) AS last_day, count(*) AS cells, sum(trips)::BIGINT AS trips,
       max(g_score) AS peak_g
FROM nodes JOIN (SELECT node, min(origin) AS region FROM reachable GROUP BY ALL) USING (node)
GROUP BY region
"""

_TEST_DAYS = f"""(
  SELECT *, {_START} + z::INT AS day
  FROM (SELECT DISTINCT x, y FROM cube WHERE z < 152), range(152, 183) AS march(z))"""

# Expected rows and model-independent columns for the two forecasts.
DEMAND_ON_TEST_DAYS = f"""
WITH {_DAILY_CUBE}
SELECT t.x, t.y, day, coalesce(now.trips, 0) AS actual, coalesce(before.trips, 0) AS baseline
FROM {_TEST_DAYS} t
LEFT JOIN cube now ON (now.x, now.y, now.z) = (t.x, t.y, t.z)
LEFT JOIN cube before ON (before.x, before.y, before.z + 7) = (t.x, t.y, t.z)
"""

HOT_ON_TEST_DAYS = f"""
WITH {_DAILY_CUBE}, {gi_star("3321", group="z")},
spots AS (SELECT [x, y, z] FROM scores WHERE g_score >= 1.96)
SELECT x, y, day, [x, y, z] IN (FROM spots) AS hot, [x, y, z - 1] IN (FROM spots) AS hot_before
FROM {_TEST_DAYS}
"""

# Reconciliation totals for the hot spot classes and the hot region outlines.
TRIPS_PER_PLACE = (
    f"WITH {_DAILY_CUBE} SELECT x, y, sum(trips) AS trips FROM cube GROUP BY ALL"
)
HOT_CELL_TOTALS = (
    f"WITH {_HOT_DAILY_CELLS} SELECT count(*) AS cells, sum(trips) AS trips FROM hot"
)
