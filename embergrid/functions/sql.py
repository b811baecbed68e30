"""SQL UDFs for parsing, binning, containment checks and the Gi* score.

They are defined in SQL, so Catalyst inlines them and no Python runs per row. Malformed input
returns null. None of them shadows a built-in function.

On raw strings:
    ``point_text(point)``, ``rect_contains(rectangle, point)``, ``cell_x(point)``,
    ``cell_y(point)``, ``cell_z(time)``
For parsing once and working on typed values:
    ``parse_point(point)``, ``parse_rectangle(rectangle)``, ``parse_time(time)``,
    ``make_point(lon, lat)``, ``make_rectangle(xmin, ymin, xmax, ymax)``,
    ``cell_index(coordinate)``, ``box_contains(box, point)``
For scoring:
    ``gi_star(local_sum, neighbors, cells, mean, std)``

Spark does not allow a SQL UDF directly in ``ORDER BY`` or in a generator; select it under an
alias first.
"""

from pyspark.sql import SparkSession

from embergrid.functions import binning, formats
from embergrid.functions.geometry import BOUNDS
from embergrid.grid import CELL_STEP


def register_functions(spark: SparkSession, step: float = CELL_STEP) -> list[str]:
    """Register the temporary UDFs and return their names. ``step`` is the cell size in degrees."""
    definitions = {**_parser_functions(), **_cell_functions(step), **_range_functions()}
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return [signature.partition("(")[0] for signature in definitions]


def _parser_functions() -> dict[str, str]:
    """Define each parser as a chain of UDFs, because a UDF argument is evaluated only once."""
    definitions = {
        "point_text(point STRING)": formats.point_text("point"),
        "parse_time(text STRING)": formats.to_timestamp_ntz("text"),
    }
    shapes = {
        "point": ("point_text(text)", ("lon", "lat")),
        "rectangle": ("text", BOUNDS),
    }
    for shape, (text, names) in shapes.items():
        parameters = ", ".join(f"{name} DOUBLE" for name in names)
        struct = f"named_struct({', '.join(f'{name!r}, {name}' for name in names)})"
        coordinates = ", ".join(
            formats.to_double(f"get(fields, {i})") for i in range(len(names))
        )
        fields = formats.leading_fields(text, len(names))
        definitions |= {
            f"make_{shape}({parameters})": f"if({formats.all_finite(*names)}, {struct}, NULL)",
            f"{shape}_from_fields(fields ARRAY<STRING>)": f"make_{shape}({coordinates})",
            f"parse_{shape}(text STRING)": f"{shape}_from_fields({fields})",
        }
    return definitions


def _cell_functions(step: float) -> dict[str, str]:
    return {
        "cell_index(coordinate DOUBLE)": binning.cell_index("coordinate", step),
        "cell_x(point STRING)": "cell_index(parse_point(point).lon)",
        "cell_y(point STRING)": "cell_index(parse_point(point).lat)",
        "cell_z(text STRING)": "dayofmonth(parse_time(text))",
        "gi_star(s DOUBLE, w DOUBLE, n DOUBLE, mean DOUBLE, std DOUBLE)": (
            "try_divide(s - mean * w, std * sqrt(try_divide(n * w - w * w, n - 1)))"
        ),
    }


def _range_functions() -> dict[str, str]:
    box_param = f"box STRUCT<{', '.join(f'{name}: DOUBLE' for name in BOUNDS)}>"
    return {
        f"box_contains({box_param}, p STRUCT<lon: DOUBLE, lat: DOUBLE>)": (
            "box.xmin <= p.lon AND p.lon <= box.xmax AND box.ymin <= p.lat AND p.lat <= box.ymax"
        ),
        "rect_contains(rectangle STRING, point STRING)": (
            "box_contains(parse_rectangle(rectangle), parse_point(point))"
        ),
    }
