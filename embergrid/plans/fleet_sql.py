"""DuckDB reference query for the input to :mod:`embergrid.plans.fleet`."""

from embergrid.plans.inputs_sql import POINTS, in_study_area, with_point

_DROPOFFS = in_study_area(
    with_point("(SELECT trip_id, dropoff_point FROM trips)", "dropoff_point")
)

RIDES = f"""
WITH {POINTS}
SELECT trip_id, ts, a.lon, a.lat, b.lon, b.lat, a.x, a.y, b.x, b.y
FROM {in_study_area("points")} a JOIN {_DROPOFFS} b USING (trip_id)
"""
