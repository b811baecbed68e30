"""Statistical tests as column expressions."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expm1,
    greatest,
    lit,
    pandas_udf,
    sqrt,
    try_divide,
    when,
)

# Critical z-score for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96


def gi_star_score(
    local_sum: Column,
    weight_sum: Column,
    count: Column,
    mean: Column,
    std: Column,
    squared_weight_sum: Column | None = None,
) -> Column:
    """Compute the Gi* z-score of Ord and Getis (1995), or null where it is undefined.

    ``local_sum`` is the weighted sum over a neighbourhood, and ``count``, ``mean`` and ``std``
    describe the whole population. If ``squared_weight_sum`` is omitted, unit weights are assumed.
    """
    n = count.cast("double")
    w = weight_sum.cast("double")
    q = w if squared_weight_sum is None else squared_weight_sum
    variance_factor = greatest(try_divide(n * q - w * w, n - 1), lit(0.0))
    return try_divide(local_sum - mean * w, std * sqrt(variance_factor))


def two_sided_normal_tail(z: Column) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution.

    Spark has no ``erfc``, so this uses the trapezoid rule of Chiarella and Reichel (1968), with a
    Taylor series near 0 to avoid catastrophic cancellation. The relative error is below 1e-12.
    """
    x = F.abs(z) / math.sqrt(2)
    x_squared = x * x
    step = 0.5
    nodes = [(k * step) ** 2 for k in range(1, 13)]
    series = sum(
        (math.exp(-node) / (x_squared + node) for node in nodes), 0.5 / x_squared
    )
    pole_term = when(x < math.pi / step, 2 / expm1(x * (2 * math.pi / step))).otherwise(
        0.0
    )
    trapezoid = x * exp(-x_squared) * series * (2 * step / math.pi) - pole_term
    taylor = 1 - x * (1 - x_squared / 3) * (2 / math.sqrt(math.pi))
    return when(x < 1e-3, taylor).otherwise(trapezoid)


def _mann_kendall_batch(series: pd.Series) -> pd.DataFrame:
    values = np.stack(series.to_numpy())
    length = values.shape[1]
    score = np.zeros(len(values), dtype=np.int64)
    tie_counts = np.ones(values.shape, dtype=np.int64)
    for lag in range(1, length):
        later, earlier = values[:, lag:], values[:, :-lag]
        score += (later > earlier).sum(axis=1) - (later < earlier).sum(axis=1)
        is_tied = later == earlier
        tie_counts[:, lag:] += is_tied
        tie_counts[:, :-lag] += is_tied
    # Each of t tied values contributes 1/t of the group's correction, t * (t - 1) * (2t + 5).
    tie_correction = ((tie_counts - 1) * (2 * tie_counts + 5)).sum(axis=1)
    variance = (length * (length - 1) * (2 * length + 5) - tie_correction) / 18
    z_score = (score - np.sign(score)) / np.sqrt(np.where(score == 0, 1, variance))
    return pd.DataFrame({"kendall_s": score.astype(np.int32), "z_score": z_score})


def mann_kendall(series: Column) -> Column:
    """Run the tie-corrected Mann-Kendall trend test, returning ``struct<kendall_s, z_score>``.

    ``series`` must be a time-ordered numeric array with no nulls and the same length in every row.
    """
    return pandas_udf(_mann_kendall_batch, "kendall_s int, z_score double")(series)
