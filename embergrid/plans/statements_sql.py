"""DuckDB reference queries for :mod:`embergrid.plans.statements`."""

from embergrid.plans.inputs_sql import BOXES, CONTAINS_POINT, POINTS, SCORES, cell

SQL_ZONE_CELL_SCORES = f"""
WITH {SCORES}, {BOXES}
SELECT rectangle, count(*) AS pickups, max(g_score) AS max_g
FROM (SELECT *, day(ts) AS z FROM kept) JOIN scores USING (x, y, z) JOIN boxes ON {CONTAINS_POINT}
GROUP BY ALL
"""

SQL_FUNCTIONS = f"""
WITH {POINTS}
SELECT trip_id, translate(pickup_point, '()', '') AS point,
       {cell("lon")} AS x, {cell("lat")} AS y, day(ts)::INT AS z,
       lon BETWEEN -74.10e0 AND -74.07e0 AND lat BETWEEN 40.68e0 AND 40.71e0 AS in_rectangle
FROM parsed
"""
