"""DuckDB batch reference queries for the final results of :mod:`embergrid.plans.streams`."""

from embergrid.plans.files_sql import VALID_LINES
from embergrid.plans.inputs_sql import (
    BOXES,
    CONTAINS_POINT,
    MONTH_CUBE,
    gi_star,
    in_study_area,
)

MESSAGES = """
messages AS (
  SELECT DISTINCT *, pickup_ts AS ts FROM pickup_feed WHERE isfinite(lon) AND isfinite(lat)),
on_time AS (
  SELECT * FROM messages
  WHERE ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR)"""

STREAM_TRIP_FILES = f"WITH {VALID_LINES}, {MONTH_CUBE} SELECT * FROM cube"

STREAM_HOT_ZONES = f"""
WITH {MESSAGES}, {BOXES}
SELECT rectangle, sum(listed)::BIGINT AS hotness FROM boxes JOIN messages ON {CONTAINS_POINT} GROUP BY ALL
"""

STREAM_HOT_CELLS = f"""
WITH {MESSAGES},
kept AS (SELECT * FROM {in_study_area("messages")} WHERE ts IS NOT NULL),
{MONTH_CUBE}, {gi_star("102951")}
SELECT rank, x, y, z, g_score FROM ranked WHERE rank <= 50
"""

STREAM_ZONE_WINDOWS = f"""
WITH {MESSAGES}, {BOXES}
SELECT rectangle, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * back) AS window_start,
       count(*) AS pickups
FROM (SELECT * FROM boxes JOIN on_time ON {CONTAINS_POINT}), range(4) AS quarters(back) GROUP BY ALL
"""

STREAM_CELL_BURSTS = f"""
WITH {MESSAGES},
moments AS (SELECT x, y, ts, count(*) AS pickups FROM {in_study_area("on_time")} GROUP BY ALL),
gaps AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY x, y ORDER BY ts) + INTERVAL 600 SECOND AS is_start
  FROM moments),
numbered AS (
  SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY x, y ORDER BY ts) AS burst FROM gaps)
SELECT x, y, min(ts) AS first_ts, max(ts) AS last_ts, sum(pickups)::BIGINT AS pickups
FROM numbered GROUP BY x, y, burst
"""

STREAM_SURGE_ALERTS = f"""
WITH {MESSAGES},
hours AS (
  SELECT x, y, date_trunc('hour', ts) AS hour_start, count(*) AS pickups
  FROM {in_study_area("on_time")} GROUP BY ALL)
SELECT *, coalesce(sum(pickups) OVER (
  PARTITION BY x, y ORDER BY hour_start
  RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
), 0)::BIGINT AS previous_pickups
FROM hours QUALIFY pickups >= 3 AND 6 * pickups > previous_pickups
"""
