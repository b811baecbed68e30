"""Add computed columns without Catalyst duplicating their expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from embergrid.functions.formats import quoted


def evaluate_once(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown copies a projected expression into every filter condition, which would parse
    a string once per comparison. Catalyst does not push filters on a generator's output below it,
    and a single-row generator stays within whole-stage code generation.
    """
    passthrough_cols = [quoted(name) for name in frame.columns if name not in columns]
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return frame.select(*passthrough_cols, inline(array(computed)))
