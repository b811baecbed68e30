"""DuckDB reference queries for :mod:`embergrid.plans.zones`."""

from embergrid.plans.inputs_sql import (
    BOXES,
    CONTAINS_POINT,
    POINTS,
    time,
    with_bounds,
    with_point,
)

_COUNTS = f"""{POINTS}, {BOXES},
held AS (SELECT rectangle, count(*) AS pickups FROM boxes JOIN points ON {CONTAINS_POINT} GROUP BY ALL),
counts AS (
  SELECT boxes.*, coalesce(held.pickups, 0) AS pickups
  FROM boxes LEFT JOIN held USING (rectangle))"""

_EVENTS = f"""{POINTS}, {BOXES},
zone_events AS (
  SELECT rectangle, listed, ts FROM boxes JOIN points ON {CONTAINS_POINT} WHERE ts IS NOT NULL)"""

_WIDTH = "(least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin))"
_HEIGHT = "(least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin))"

_STAND_DISTANCES = f"""{POINTS},
ranks AS (SELECT * FROM {with_point("stands", "stand_point", "sx", "sy")} WHERE sx IS NOT NULL),
gaps AS (
  SELECT trip_id, stand_id, (lon - sx) * (lon - sx) + (lat - sy) * (lat - sy) AS gap
  FROM points, ranks)"""

ZONE_JOIN = f"""
WITH {POINTS}
SELECT rectangle, trip_id, translate(pickup_point, '()', '') AS point
FROM {with_bounds("zones")} JOIN points ON {CONTAINS_POINT}
"""

ZONE_COUNTS = f"""
WITH {_COUNTS} SELECT rectangle, pickups * listed AS hotness FROM counts WHERE pickups > 0
"""

HOT_ZONES_ALL = f"""
WITH {_COUNTS}
SELECT row_number() OVER (ORDER BY rectangle) AS line_no, rectangle, pickups * listed AS hotness
FROM counts
"""

SORT_ZONES = f"{HOT_ZONES_ALL} WHERE pickups > 0"

ZONE_DENSITY_RANKING = f"""
WITH {_COUNTS},
sized AS (
  SELECT *, (xmax - xmin) * (ymax - ymin) AS area FROM counts WHERE xmin < xmax AND ymin < ymax)
SELECT rectangle, pickups, area, pickups / area AS density,
       (row_number() OVER (ORDER BY pickups / area DESC, rectangle))::INT AS rank
FROM sized WHERE area > 0 AND isfinite(area)
"""

SMALLEST_ZONE_PER_TRIP = f"""
WITH {POINTS}, {BOXES},
found AS (
  SELECT trip_id, count(*) AS zone_count,
         first(rectangle ORDER BY (xmax - xmin) * (ymax - ymin), rectangle) AS rectangle
  FROM points JOIN boxes ON {CONTAINS_POINT} GROUP BY trip_id)
SELECT trip_id, rectangle, coalesce(zone_count, 0)::INT AS zone_count
FROM points LEFT JOIN found USING (trip_id)
"""

UNCOVERED_PICKUPS = f"""
WITH {POINTS}, {BOXES},
judged AS (
  SELECT floor(lon / 0.01e0) AS i, floor(lat / 0.01e0) AS j,
         trip_id IN (SELECT trip_id FROM points JOIN boxes ON {CONTAINS_POINT}) AS covered
  FROM points)
SELECT i::INT AS x, j::INT AS y, count(*) AS pickups, count(*) FILTER (NOT covered) AS uncovered,
       uncovered / pickups AS uncovered_share
FROM judged WHERE i BETWEEN -7450 AND -7370 AND j BETWEEN 4050 AND 4090
GROUP BY i, j HAVING uncovered > 0
"""

ZONE_OVERLAPS = f"""
WITH {POINTS}, {BOXES},
members AS (SELECT rectangle, trip_id FROM boxes JOIN points ON {CONTAINS_POINT}),
shared AS (
  SELECT a.rectangle AS rectangle_a, b.rectangle AS rectangle_b, count(*) AS pickups
  FROM members a JOIN members b USING (trip_id) GROUP BY ALL),
pairs AS (
  SELECT a.rectangle AS rectangle_a, b.rectangle AS rectangle_b,
         if(least({_WIDTH}, {_HEIGHT}) = 0, 0, {_WIDTH} * {_HEIGHT}) AS overlap_area
  FROM boxes a JOIN boxes b ON a.rectangle < b.rectangle AND {_WIDTH} >= 0 AND {_HEIGHT} >= 0)
SELECT pairs.*, coalesce(pickups, 0) AS shared_pickups
FROM pairs LEFT JOIN shared USING (rectangle_a, rectangle_b)
"""

ZONE_GI_STAR = f"""
WITH {_COUNTS},
usable AS (SELECT * FROM counts WHERE xmin <= xmax AND ymin <= ymax),
stats AS (SELECT count(*)::DOUBLE AS n, avg(pickups) AS m, stddev_pop(pickups) AS s FROM usable),
sums AS (
  SELECT a.rectangle, a.pickups, sum(b.pickups)::BIGINT AS neighbor_pickups, count(*) AS neighbors
  FROM usable a JOIN usable b ON {_WIDTH} >= 0 AND {_HEIGHT} >= 0 GROUP BY ALL)
SELECT sums.*,
       CASE WHEN s > 0 AND neighbors < n THEN (neighbor_pickups - m * neighbors)
            / (s * sqrt((n * neighbors - neighbors * neighbors) / (n - 1))) END AS g_score
FROM sums, stats
"""

BEST_ZONE_COVER = f"""
WITH RECURSIVE {POINTS}, {BOXES},
members AS (
  SELECT trip_id, list(rectangle) AS holders FROM boxes JOIN points ON {CONTAINS_POINT} GROUP BY ALL),
picks(pick_no, rectangle, new_pickups, covered, chosen) AS (
  SELECT 0, '', 0::BIGINT, 0::BIGINT, []::VARCHAR[]
  UNION ALL
  SELECT pick_no + 1, zone, gain, covered + gain, list_append(chosen, zone) FROM (
    SELECT pick_no, covered, chosen, zone, count(*) AS gain
    FROM (SELECT pick_no, covered, chosen, unnest(holders) AS zone FROM picks, members
          WHERE pick_no < 10 AND NOT list_has_any(chosen, holders))
    GROUP BY ALL)
  QUALIFY row_number() OVER (ORDER BY gain DESC, zone) = 1)
SELECT pick_no, rectangle, new_pickups, covered FROM picks WHERE pick_no > 0
"""

ZONE_FLOWS = f"""
WITH {POINTS}, {BOXES},
origins AS (SELECT trip_id, rectangle AS origin, ts FROM boxes JOIN points ON {CONTAINS_POINT}),
destinations AS (
  SELECT trip_id, rectangle AS destination, {time("dropoff_time")} AS arrival
  FROM boxes JOIN {with_point("trips", "dropoff_point")} ON {CONTAINS_POINT})
SELECT origin, destination, count(*) AS trips,
       avg(date_diff('second', ts, arrival)) FILTER (arrival > ts) AS mean_seconds
FROM origins JOIN destinations USING (trip_id) GROUP BY ALL
"""

ZONE_WEEKLY_PROFILE = f"""
WITH {POINTS}, {BOXES},
moves AS (
  SELECT lon, lat, ts, true AS is_pickup FROM points
  UNION ALL
  SELECT lon, lat, {time("dropoff_time")}, false FROM {with_point("trips", "dropoff_point")})
SELECT rectangle, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       dropoffs - pickups AS net_inflow
FROM boxes JOIN moves ON {CONTAINS_POINT} WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_ZONES_PER_DAY = f"""
WITH {_EVENTS},
daily AS (
  SELECT ts::DATE AS day, rectangle, sum(listed)::BIGINT AS hotness FROM zone_events GROUP BY ALL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY hotness DESC, rectangle))::INT AS rank,
       rectangle, hotness
FROM daily QUALIFY rank <= 5
"""

ZONE_MONTH_CHANGE = f"""
WITH {_EVENTS},
monthly AS (
  SELECT rectangle, date_trunc('month', ts)::DATE AS month, sum(listed)::BIGINT AS hotness
  FROM zone_events GROUP BY ALL)
SELECT a.*, coalesce(b.hotness, 0) AS previous_hotness,
       (a.hotness - b.hotness) / b.hotness AS growth
FROM monthly a LEFT JOIN monthly b
  ON a.rectangle = b.rectangle AND a.month = b.month + INTERVAL 1 MONTH
"""

ZONE_PEAK_HOUR = f"""
WITH {_EVENTS},
windows AS (
  SELECT rectangle, ts, count(*) OVER (
    PARTITION BY rectangle ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING
  ) AS inside
  FROM zone_events)
SELECT rectangle, first(ts ORDER BY inside DESC, ts) AS peak_start, max(inside) AS peak_pickups,
       count(*) AS pickups
FROM windows GROUP BY rectangle
"""

ZONE_DAILY_ANOMALIES = f"""
WITH {_EVENTS},
calendar AS (SELECT rectangle, DATE '2011-10-01' + i::INT AS day FROM boxes, range(183) AS days(i)),
daily AS (
  SELECT c.rectangle, day, count(ts) AS pickups
  FROM calendar c LEFT JOIN zone_events e ON c.rectangle = e.rectangle AND ts::DATE = day
  GROUP BY ALL),
centered AS (
  SELECT *, median(pickups) OVER (PARTITION BY rectangle, isodow(day)) AS usual FROM daily)
SELECT *, median(abs(pickups - usual)) OVER (PARTITION BY rectangle, isodow(day)) AS spread,
       CASE WHEN pickups > usual THEN 'high' ELSE 'low' END AS direction
FROM centered QUALIFY abs(pickups - usual) > 4 * greatest(spread, 1)
"""

HOT_GEOFENCES = f"""
WITH {POINTS},
fences AS {with_bounds("geofences")},
held AS (SELECT fence_id, count(*) AS inside FROM fences JOIN points ON {CONTAINS_POINT} GROUP BY ALL)
SELECT fence_id, CASE WHEN xmin IS NOT NULL THEN coalesce(inside, 0) END AS pickups
FROM fences LEFT JOIN held USING (fence_id)
"""

GEOFENCE_OVERLAP_GROUPS = f"""
WITH RECURSIVE fences AS (
  SELECT *, (xmax - xmin) * (ymax - ymin) AS area FROM {with_bounds("geofences")}
  WHERE xmin < xmax AND ymin < ymax),
linked AS (
  SELECT a.fence_id, b.fence_id AS other
  FROM fences a JOIN fences b
    ON a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
  WHERE 3 * ({_WIDTH} * {_HEIGHT}) >= a.area + b.area),
reachable(fence_id, origin) AS (
  SELECT fence_id, fence_id FROM fences
  UNION
  SELECT other, origin FROM reachable JOIN linked USING (fence_id) WHERE origin < other)
SELECT fence_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT fence_id, min(origin) AS group_id FROM reachable GROUP BY ALL)
JOIN (SELECT fence_id, count(*) - 1 AS links FROM linked GROUP BY ALL) USING (fence_id)
"""

STAND_CATCHMENTS = f"""
WITH {_STAND_DISTANCES}
SELECT stand_id, count(gap) AS pickups, avg(sqrt(gap)) AS mean_distance
FROM ranks LEFT JOIN (SELECT * FROM gaps WHERE gap <= 2.5e-5) USING (stand_id) GROUP BY ALL
"""

NEAREST_STAND = f"""
WITH {_STAND_DISTANCES},
nearest AS (
  SELECT trip_id, first(stand_id ORDER BY gap, stand_id) AS stand_id, sqrt(min(gap)) AS distance
  FROM gaps WHERE gap <= 4e-4 GROUP BY trip_id)
SELECT trip_id, stand_id, nearest.distance FROM points LEFT JOIN nearest USING (trip_id)
"""
