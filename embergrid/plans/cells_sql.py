"""DuckDB reference queries for :mod:`embergrid.plans.cells`."""

from embergrid.plans.inputs_sql import (
    VALID_PICKUPS,
    MONTH_CUBE,
    POINTS,
    SCORES,
    gi_star,
    in_study_area,
    number,
    time,
    with_point,
)

_TOP_50 = "SELECT rank, x, y, z, g_score FROM ranked WHERE rank <= 50"
_SELECT_SCORES_WITH_SUMS = (
    "SELECT x, y, z, trips, neighbor_trips, neighbors, g_score FROM scores"
)

_FULL_BLOCKS = f"""{SCORES},
dense AS (
  SELECT x::INT AS x, y::INT AS y, z::INT AS z, coalesce(trips, 0) AS trips
  FROM (SELECT * FROM range(-7450, -7369) AS i(x), range(4050, 4091) AS j(y), range(1, 32) AS k(z))
  LEFT JOIN cube USING (x, y, z)),
full_blocks AS (
  SELECT a.x, a.y, a.z, a.trips, sum(b.trips)::BIGINT AS neighbor_trips, count(*) AS neighbors
  FROM (SELECT * FROM dense, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy), range(-1, 2) AS k(dz)) a
  JOIN dense b ON b.x = a.x + dx AND b.y = a.y + dy AND b.z = a.z + dz GROUP BY ALL)"""

CELL_COUNTS = f"WITH {VALID_PICKUPS}, {MONTH_CUBE} SELECT * FROM cube"

GRID_STATS = f"""
WITH {VALID_PICKUPS}, {MONTH_CUBE}
SELECT 102951::BIGINT AS cells, count(*) AS occupied, coalesce(sum(trips), 0)::BIGINT AS total,
       coalesce(sum(trips::HUGEINT * trips), 0)::DECIMAL(38, 0) AS sum_squares,
       total / cells AS mean, sqrt(greatest(sum_squares::DOUBLE / cells - mean * mean, 0)) AS std
FROM cube
"""

NEIGHBOR_PAIRS = f"""
WITH {VALID_PICKUPS}, {MONTH_CUBE}
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, b.trips AS neighbor_trips
FROM cube a JOIN cube b
  ON b.x BETWEEN a.x - 1 AND a.x + 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
"""

NEIGHBORHOOD_SUMS = (
    f"WITH {SCORES} SELECT x, y, z, trips, neighbor_trips, neighbors FROM blocks"
)

TOP_NEIGHBORHOODS = f"""
WITH {SCORES}
SELECT (row_number() OVER (ORDER BY neighbor_trips DESC, x, y, z))::INT AS rank,
       x, y, z, neighbor_trips, neighbors
FROM blocks QUALIFY rank <= 20
"""

GI_STAR = f"WITH {SCORES} SELECT x, y, z, g_score FROM scores"

GI_STAR_SCORES = f"WITH {SCORES} {_SELECT_SCORES_WITH_SUMS}"

TOP_CELLS = f"WITH {SCORES} {_TOP_50}"

HOT_CELL_TRIPS = f"""
WITH {SCORES}
SELECT trip_id, rank, x, y, z, lon, lat
FROM (SELECT *, day(ts)::INT AS z FROM kept) JOIN ranked USING (x, y, z) WHERE rank <= 50
"""

HOT_CELLS_DAY_OF_YEAR = f"""
WITH {VALID_PICKUPS},
cube AS (SELECT x, y, dayofyear(ts)::INT AS z, count(*) AS trips FROM kept GROUP BY ALL),
{gi_star("1215486")}
{_TOP_50}
"""

HOT_CELLS_HOUR_OF_WEEK = f"""
WITH {VALID_PICKUPS},
cube AS (
  SELECT x, y, ((isodow(ts) - 1) * 24 + hour(ts))::INT AS z, count(*) AS trips
  FROM kept GROUP BY ALL),
{gi_star("557928", z_apart="167")}
SELECT z, (row_number() OVER (PARTITION BY z ORDER BY g_score DESC NULLS LAST, x, y))::INT AS rank,
       x, y, g_score
FROM scores QUALIFY rank <= 5
"""

HOT_CELLS_BY_RESOLUTION = f"""
WITH {POINTS},
stepped AS (SELECT *, unnest([2, 5, 10, 20]) AS milli FROM points WHERE ts IS NOT NULL),
cube AS (
  SELECT milli, x, y, day(ts)::INT AS z, count(*) AS trips
  FROM {in_study_area("stepped", "(milli / 1000)")} GROUP BY ALL),
{gi_star("(800 / milli + 1) * (400 / milli + 1) * 31", group="milli")}
SELECT grp AS step_milli, rank, x, y, z, g_score FROM ranked WHERE rank <= 50
"""

HOT_DROPOFF_CELLS = f"""
WITH dropoffs AS (
  SELECT lon, lat, {time("dropoff_time")} AS ts, {number("passengers")} AS persons
  FROM {with_point("trips", "dropoff_point")}),
cube AS (
  SELECT x, y, day(ts)::INT AS z, sum(persons)::BIGINT AS trips FROM {in_study_area("dropoffs")}
  WHERE ts IS NOT NULL AND persons IN (1, 2, 3, 4, 5, 6, 7, 8, 9) GROUP BY ALL),
{gi_star("102951")}
SELECT rank, x, y, z, trips AS passengers, g_score FROM ranked WHERE rank <= 50
"""

SCORES_PER_FILE = f"""{VALID_PICKUPS},
cube AS (SELECT source_file, x, y, day(ts)::INT AS z, count(*) AS trips FROM kept GROUP BY ALL),
{gi_star("102951", group="source_file")}"""

MONTHLY_TOP_OVERLAP = f"""
WITH {SCORES_PER_FILE},
tops AS (
  SELECT grp, list(concat_ws(' ', x, y, z)) AS cells FROM ranked WHERE rank <= 50 GROUP BY grp)
SELECT a.grp AS file_a, b.grp AS file_b, len(list_intersect(a.cells, b.cells))::INT AS shared_cells,
       shared_cells / len(list_distinct(a.cells || b.cells)) AS jaccard
FROM tops a JOIN tops b ON a.grp < b.grp
"""

GI_STAR_FULL_NEIGHBORHOOD = f"""
WITH {_FULL_BLOCKS}
SELECT full_blocks.*, (neighbor_trips - m * neighbors)
       / nullif(s * sqrt((n * neighbors - neighbors * neighbors) / (n - 1)), 0) AS g_score
FROM full_blocks LEFT JOIN stats ON true
"""

GI_STAR_FINE_GRID = f"""
WITH {POINTS},
cube AS (
  SELECT x, y, floor(date_diff('second', TIMESTAMP '2011-10-01', ts) / 3600)::INT AS z,
         count(*) AS trips
  FROM {in_study_area("points", "0.001")} WHERE z BETWEEN 0 AND 4391 GROUP BY ALL),
{gi_star("1410714792")}
{_SELECT_SCORES_WITH_SUMS}
"""

GI_STAR_DISTANCE_WEIGHTED = f"""
WITH {SCORES},
weighted AS (
  SELECT a.x, a.y, a.z, b.trips,
         1 / (1 + sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2)) AS w
  FROM cube a JOIN cube b
    ON b.x BETWEEN a.x - 2 AND a.x + 2 AND abs(a.y - b.y) <= 2 AND abs(a.z - b.z) <= 2),
sums AS (
  SELECT x, y, z, sum(w * trips) AS weighted_trips, sum(w) AS weight_sum, sum(w * w) AS q
  FROM weighted GROUP BY ALL)
SELECT x, y, z, weighted_trips, weight_sum, (weighted_trips - m * weight_sum)
       / nullif(s * sqrt((n * q - weight_sum * weight_sum) / (n - 1)), 0) AS g_score
FROM sums, stats
"""

LOCAL_MORAN_CLUSTERS = f"""
WITH {_FULL_BLOCKS}
SELECT x, y, z, trips, (neighbor_trips - trips) / (neighbors - 1) AS neighbor_mean,
       (trips - m) * (neighbor_mean - m) / nullif(s * s, 0) AS moran_i,
       if(trips > m, 'H', 'L') || if(neighbor_mean > m, 'H', 'L') AS quadrant
FROM full_blocks, stats WHERE trips > 0
"""

DAILY_GLOBAL_MORAN = f"""
WITH {VALID_PICKUPS},
cube AS (SELECT ts::DATE AS day, x, y, count(*) AS trips FROM kept GROUP BY ALL),
dense AS (
  SELECT day, x, y, coalesce(trips, 0) AS v, v - avg(v) OVER (PARTITION BY day) AS excess
  FROM (SELECT * FROM (SELECT DISTINCT day FROM cube),
                      range(-7450, -7369) AS i(x), range(4050, 4091) AS j(y))
  LEFT JOIN cube USING (day, x, y)),
over_pairs AS (
  SELECT a.day, count(*) AS pairs, sum(a.excess * b.excess) AS covariation,
         sum(a.v * b.v) AS products
  FROM (SELECT * FROM dense, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy)
        WHERE dx <> 0 OR dy <> 0) a
  JOIN dense b ON a.day = b.day AND b.x = a.x + dx AND b.y = a.y + dy GROUP BY ALL),
over_cells AS (
  SELECT day, sum(v)::BIGINT AS trips, sum(v * v) AS squares, sum(excess * excess) AS variation
  FROM dense GROUP BY ALL)
SELECT day, trips, 3321 / pairs * covariation / nullif(variation, 0) AS moran_i,
       products / nullif(trips * trips - squares, 0) AS general_g
FROM over_cells JOIN over_pairs USING (day)
"""
