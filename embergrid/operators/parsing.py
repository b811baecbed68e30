"""Parse point, timestamp and rectangle strings into typed columns.

Every parser takes ``on_error``, which controls how null or malformed input is handled:

* ``"fail"`` fails the job and includes the input value in the error message;
* ``"drop"`` drops the row;
* ``"null"`` keeps the row and sets the parsed columns to null.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from embergrid.functions import formats
from embergrid.functions.formats import quoted
from embergrid.functions.geometry import BOUNDS
from embergrid.operators.projection import evaluate_once

OnError = Literal["fail", "drop", "null"]


def clean_points(
    frame: DataFrame, column: str = "pickup_point", into: str = "point"
) -> DataFrame:
    """Add a column containing the point string with its brackets stripped."""
    return frame.withColumn(into, expr(formats.point_text(quoted(column))))


def parse_points(
    frame: DataFrame,
    column: str = "pickup_point",
    on_error: OnError = "fail",
    into: Sequence[str] = ("lon", "lat"),
) -> DataFrame:
    """Adds the two numbers of a text like ``(-73.985,40.755)``. Further fields are ignored."""
    parsed, is_valid = _parse_numeric_fields(
        frame, formats.point_text(quoted(column)), into
    )
    return _apply_error_policy(
        parsed, into, is_valid, on_error, _build_error_message("point", column)
    )


def parse_zones(
    frame: DataFrame, column: str = "rectangle", on_error: OnError = "fail"
) -> DataFrame:
    """Adds the bounds of a text ``xmin,ymin,xmax,ymax``. Corners are never reordered."""
    parsed, is_valid = _parse_numeric_fields(frame, quoted(column), BOUNDS)
    return _apply_error_policy(
        parsed, BOUNDS, is_valid, on_error, _build_error_message("rectangle", column)
    )


def parse_times(
    frame: DataFrame,
    column: str = "pickup_time",
    on_error: OnError = "fail",
    into: str = "ts",
) -> DataFrame:
    """Adds the zoneless time, in whole seconds, of a text like ``2012-01-05 13:05:09``."""
    parsed = evaluate_once(
        frame, {into: expr(formats.to_timestamp_ntz(quoted(column)))}
    )
    is_valid = col(into).isNotNull()
    return _apply_error_policy(
        parsed, [into], is_valid, on_error, _build_error_message("time", column)
    )


def parse_number(
    frame: DataFrame, column: str, into: str, on_error: OnError = "fail"
) -> DataFrame:
    """Parse a string column into a finite double."""
    parsed = evaluate_once(frame, {into: expr(formats.to_double(quoted(column)))})
    is_valid = expr(formats.all_finite(quoted(into)))
    return _apply_error_policy(
        parsed, [into], is_valid, on_error, _build_error_message("number", column)
    )


def parse_events(
    frame: DataFrame,
    point_col: str = "pickup_point",
    time_col: str = "pickup_time",
    on_error: OnError = "fail",
) -> DataFrame:
    """Parse the point and time columns into ``lon``, ``lat`` and ``ts``."""
    if on_error != "fail":
        return parse_times(parse_points(frame, point_col, on_error), time_col, on_error)
    # Validate both at once, or a downstream location filter would run first and hide a bad time.
    parsed = parse_events(frame, point_col, time_col, "null")
    has_point = col("lon").isNotNull()
    error_message = when(has_point, _build_error_message("time", time_col)).otherwise(
        _build_error_message("point", point_col)
    )
    is_valid = has_point & col("ts").isNotNull()
    return _apply_error_policy(
        parsed, ["lon", "lat", "ts"], is_valid, on_error, error_message
    )


def _parse_numeric_fields(
    frame: DataFrame, text_expr: str, output_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Parse the leading fields as doubles, returning the frame and an all-finite predicate."""
    split = frame.withColumn(
        "_fields", expr(formats.leading_fields(text_expr, len(output_cols)))
    )
    numbers = (
        expr(formats.to_double(f"get(_fields, {index})"))
        for index in range(len(output_cols))
    )
    parsed = evaluate_once(split, dict(zip(output_cols, numbers))).drop("_fields")
    return parsed, expr(formats.all_finite(*map(quoted, output_cols)))


def _build_error_message(kind: str, column: str) -> Column:
    raw_value = coalesce(quoted(column), lit("null"))
    return concat(lit(f"Malformed {kind} in {column}: "), raw_value)


def _apply_error_policy(
    parsed: DataFrame,
    output_cols: Sequence[str],
    is_valid: Column,
    on_error: OnError,
    error_message: Column,
) -> DataFrame:
    if on_error == "drop":
        return parsed.filter(is_valid)
    if on_error == "null":
        return parsed.withColumns(
            {name: when(is_valid, col(name)) for name in output_cols}
        )
    if on_error == "fail":
        validated = when(is_valid, struct(*output_cols)).otherwise(
            raise_error(error_message)
        )
        passthrough_cols = [
            quoted(name) for name in parsed.columns if name not in output_cols
        ]
        return parsed.select(*passthrough_cols, inline(array(validated)))
    raise ValueError(f"on_error must be 'fail', 'drop' or 'null', not {on_error!r}")
