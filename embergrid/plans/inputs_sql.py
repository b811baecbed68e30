"""DuckDB common table expressions (CTEs) and SQL builders for the other ``*_sql`` modules.

They share no code or constants with the Spark implementation, so they can verify it independently.
"""

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, or null if invalid."""
    trimmed = f"trim({expr}, {_WHITESPACE_CHARS})"
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({trimmed}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def time(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp truncated to seconds, or null if invalid."""
    pattern = r"^(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(\.\d+)?$"
    whole_seconds = f"regexp_extract(trim({expr}, {_WHITESPACE_CHARS}), '{pattern}', 1)"
    return f"try_strptime({whole_seconds}, '%Y-%m-%d %H:%M:%S')"


def with_numbers(source: str, expr: str, *names: str) -> str:
    """Build a subquery that adds the leading comma-separated fields of ``expr`` to ``source``.

    All added columns are null if any of those fields is not a valid number.
    """
    fields = ", ".join(
        number(f"split_part({expr}, ',', {i + 1})") for i in range(len(names))
    )
    columns = ", ".join(
        f"CASE WHEN list_count(fields) = {len(names)} THEN fields[{i + 1}] END AS {name}"
        for i, name in enumerate(names)
    )
    fields_query = f"SELECT *, [{fields}] AS fields FROM {source}"
    return f"(SELECT * EXCLUDE (fields), {columns} FROM ({fields_query}))"


def with_point(source: str, column: str, lon: str = "lon", lat: str = "lat") -> str:
    return with_numbers(source, f"translate({column}, '()', '')", lon, lat)


def with_bounds(source: str) -> str:
    return with_numbers(source, "rectangle", "xmin", "ymin", "xmax", "ymax")


def cell(coordinate: str, step: str = "0.01") -> str:
    """Build SQL for the cell index of a coordinate, clamped to the 32-bit integer range."""
    index = f"least(greatest(floor({coordinate} / {step}::DOUBLE), -2147483648), 2147483647)"
    return f"CASE WHEN {coordinate} IS NOT NULL THEN {index}::INT END"


def parsed(source: str = "trips") -> str:
    """Build the ``parsed`` and ``points`` CTEs.

    ``parsed`` adds ``lon``, ``lat`` and ``ts`` to every record. ``points`` keeps only the records
    with valid coordinates.
    """
    return f"""
parsed AS (SELECT *, {time("pickup_time")} AS ts FROM {with_point(source, "pickup_point")}),
points AS (SELECT * FROM parsed WHERE lon IS NOT NULL)"""


def in_study_area(source: str, step: str = "0.01") -> str:
    """Build a subquery that adds cell indices ``x`` and ``y`` and filters to the study area."""
    return f"""(
  SELECT * FROM (SELECT *, {cell("lon", step)} AS x, {cell("lat", step)} AS y FROM {source})
  WHERE x BETWEEN round(-74.5 / {step}) AND round(-73.7 / {step})
    AND y BETWEEN round(40.5 / {step}) AND round(40.9 / {step}))"""


def gi_star(num_cells: str, z_apart: str = "0", group: str = "0") -> str:
    """Build the Getis-Ord Gi* CTEs ``scores`` and ``ranked`` from ``cube``, per ``group``.

    ``num_cells`` is the total number of grid cells. Time steps exactly ``z_apart`` apart also
    count as neighbours, to support a cyclic time axis.
    """
    return f"""
grouped AS (SELECT *, {group} AS grp, ({num_cells})::DOUBLE AS n FROM cube),
stats AS (
  SELECT grp, n, sum(trips) / n AS m,
         sqrt(greatest(sum(trips::HUGEINT * trips) / n - m * m, 0)) AS s
  FROM grouped GROUP BY grp, n),
blocks AS (
  SELECT a.grp, a.x, a.y, a.z, a.trips, sum(b.trips)::BIGINT AS neighbor_trips,
         count(*) AS neighbors
  FROM (SELECT * FROM grouped, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy)) a
  JOIN grouped b ON a.grp = b.grp AND b.x = a.x + a.dx AND b.y = a.y + a.dy
  WHERE abs(a.z - b.z) IN (0, 1, {z_apart})
  GROUP BY ALL),
scores AS (
  SELECT *, (neighbor_trips - m * neighbors)
            / nullif(s * sqrt((n * neighbors - neighbors * neighbors) / (n - 1)), 0) AS g_score
  FROM blocks JOIN stats USING (grp)),
ranked AS (
  SELECT *, (row_number() OVER best_first)::INT AS rank FROM scores
  WINDOW best_first AS (PARTITION BY grp ORDER BY g_score DESC NULLS LAST, x, y, z))"""


def line_field(position: int) -> str:
    """Build SQL that extracts and unquotes field ``position`` (zero-based) of a trip ``line``."""
    field = f"""regexp_extract(line, '^(?:(?:"[^"]*"|[^;]*);){{{position}}}("[^"]*"|[^;]*)', 1)"""
    return f"""nullif(regexp_replace({field}, '^"(.*)"$', '\\1'), '')"""


LINE_RECORDS = f"""(
  SELECT file_name, {line_field(1)} AS pickup_time, {line_field(5)} AS pickup_point
  FROM trip_lines WHERE trim(line, ' ') <> '')"""

POINTS = parsed()
VALID_PICKUPS = (
    f"{POINTS}, kept AS (SELECT * FROM {in_study_area('points')} WHERE ts IS NOT NULL)"
)
MONTH_CUBE = (
    "cube AS (SELECT x, y, day(ts)::INT AS z, count(*) AS trips FROM kept GROUP BY ALL)"
)
SCORES = f"{VALID_PICKUPS}, {MONTH_CUBE}, {gi_star('102951')}"

BOXES = f"""
boxes AS (
  SELECT * FROM {with_bounds("(SELECT rectangle, count(*) AS listed FROM zones GROUP BY ALL)")}
  WHERE xmin IS NOT NULL)"""
CONTAINS_POINT = "xmin <= lon AND lon <= xmax AND ymin <= lat AND lat <= ymax"
