"""Global ranks and running aggregates that avoid moving a large table to a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from embergrid.sources.scratch import checkpoint

# A table known to have at most this many rows is sorted in a single partition.
ONE_TASK_ROWS = 200_000


def get_top_k_rows(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per ``by`` group, with a 1-based ``rank``.

    In both cases Spark keeps only ``k`` rows per task and group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if by:
        return df.withColumn("rank", rank).filter(col("rank") <= k)
    return df.orderBy(*order).limit(k).withColumn("rank", rank)


def with_position(
    df: DataFrame, order: Sequence[Column], into: str, max_rows: int | None = None
) -> DataFrame:
    """Add the running row count, including the current row and its ties.

    Without ties this is the 1-based row number. ``max_rows`` is an optional upper bound on the
    row count of ``df``. Tied rows land in the same partition, so aggregate them first if ties
    are common.
    """
    return with_running_sum(df, order, lit(1), into, max_rows)


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: Column,
    into: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value``, including the current row and its ties."""

    def combine(preceding_sum: Column, local_sum: Column) -> Column:
        return coalesce(preceding_sum, lit(0)) + local_sum

    return _with_running_aggregate(df, order, into, value, F.sum, combine, max_rows)


def with_running_min(
    df: DataFrame,
    order: Sequence[Column],
    value: Column,
    into: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the running minimum of ``value``, including the current row and its ties."""
    return _with_running_aggregate(df, order, into, value, F.min, least, max_rows)


def _with_running_aggregate(
    df: DataFrame,
    order: Sequence[Column],
    into: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    max_rows: int | None,
) -> DataFrame:
    """Compute a running aggregate per range partition, then combine with preceding partitions."""
    if max_rows is not None and max_rows <= ONE_TASK_ROWS:
        return df.withColumn(into, aggregate(value).over(Window.orderBy(*order)))
    # Range boundaries are sampled, so checkpoint to give both plan branches the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = (
        partitioned.groupBy("_range")
        .agg(aggregate(value).alias("_whole"))
        .select(
            "_range", aggregate(col("_whole")).over(preceding_window).alias("_before")
        )
    )
    local_aggregate = aggregate(value).over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return (
        partitioned.join(broadcast(prefix_aggregates), "_range")
        .withColumn(into, combine(col("_before"), local_aggregate))
        .drop("_range", "_before")
    )
