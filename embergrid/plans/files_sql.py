"""DuckDB reference queries for :mod:`embergrid.plans.files`."""

from embergrid.plans.cells_sql import SCORES_PER_FILE
from embergrid.plans.inputs_sql import (
    CONTAINS_POINT,
    LINE_RECORDS,
    MONTH_CUBE,
    gi_star,
    in_study_area,
    parsed,
    with_bounds,
)
from embergrid.plans.zones_sql import SORT_ZONES

VALID_LINES = f"""{parsed(LINE_RECORDS)},
kept AS (SELECT * FROM {in_study_area("points")} WHERE ts IS NOT NULL)"""

_ZONE_LINES = """(
  SELECT source, split_part(text, chr(9), 1) AS rectangle
  FROM (SELECT 'zones' AS source, rectangle AS text FROM zones
        UNION ALL SELECT 'geofences', rectangle FROM geofences)
  WHERE trim(text, ' ') <> '')"""

READ_TRIPS = f"SELECT pickup_time, pickup_point FROM {LINE_RECORDS}"

READ_ZONES = f"SELECT rectangle FROM {_ZONE_LINES}"

WRITE_RESULT = SORT_ZONES

HOT_ZONES = f"""
WITH {VALID_LINES}
SELECT row_number() OVER (ORDER BY rectangle) AS line_no, rectangle, count(*) AS hotness
FROM {with_bounds(_ZONE_LINES)} JOIN points ON {CONTAINS_POINT} WHERE source = 'zones' GROUP BY rectangle
"""

HOT_CELLS = f"""
WITH {VALID_LINES}, {MONTH_CUBE}, {gi_star("102951")}
SELECT rank, x, y, z FROM ranked WHERE rank <= 50
"""

INGEST_TRIP_FILES = f"""
WITH {VALID_LINES}
SELECT file_name,
       CASE WHEN lon IS NULL THEN 'bad_point' WHEN ts IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status,
       ts AS pickup_ts, lon, lat
FROM parsed
"""

MONTHLY_HOT_CELLS_BACKFILL = f"""
WITH {SCORES_PER_FILE}
SELECT grp AS source_file, rank, x, y, z, g_score FROM ranked WHERE rank <= 50
"""

RUN_TASK_LIST = f"""
WITH {VALID_LINES},
checked AS (
  SELECT *, lower(task_name) = 'hotzoneanalysis' AS for_zones,
         CASE WHEN lower(task_name) NOT IN ('hotzoneanalysis', 'hotcellanalysis') THEN 'bad_name'
              WHEN len(params) <> if(for_zones, 2, 1) THEN 'bad_arity'
              WHEN params[1] IN (SELECT file_name FROM trip_lines)
                   AND (NOT for_zones OR params[2] IN ('zones', 'geofences')) THEN 'ok'
              ELSE 'missing_input' END AS alone
  FROM run_tasks),
tasks AS (
  SELECT run_id, for_zones, params, (count(*) OVER earlier)::INT AS task_no,
         CASE WHEN bool_or(alone <> 'ok') OVER earlier THEN 'skipped' ELSE alone END AS status
  FROM checked
  WINDOW earlier AS (
    PARTITION BY run_id ORDER BY task_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
outputs AS (
  SELECT [file_name, source] AS params, count(DISTINCT rectangle) AS lines, count(*) AS hotness
  FROM {with_bounds(_ZONE_LINES)} JOIN points ON {CONTAINS_POINT} GROUP BY ALL
  UNION ALL
  SELECT [file_name], least(count(DISTINCT (x, y, day(ts))), 50), NULL FROM kept GROUP BY file_name)
SELECT run_id, task_no, status,
       CASE WHEN status = 'ok' THEN coalesce(lines, 0) END AS lines_written,
       CASE WHEN status = 'ok' AND for_zones THEN coalesce(hotness, 0) END AS total_hotness
FROM tasks LEFT JOIN outputs USING (params)
"""
