"""Next-day forecasts of pickup count and hot spot probability for each cell.

Both models take a cube with a daily time axis. They train on the days before ``first_test_day`` and
predict from that day onward. All features use windows ending on the previous day, which prevents
leakage from the forecast day or later.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lag,
    least,
    lit,
    percentile,
    pmod,
    when,
)

from embergrid.functions.numeric import clamp
from embergrid.functions.statistics import CRITICAL_Z
from embergrid.grid import Grid
from embergrid.operators.getis_ord import gi_star
from embergrid.operators.history import fill_empty_steps
from embergrid.sources.scratch import checkpoint

WEEK = 7
# The first days have too little history to use for training.
_WARM_UP_DAYS = 4 * WEEK
# Counts this low are noisy. Used to smooth weekday factors and as the minimum outlier cap.
_LOW_TRIP_COUNT = 10
# Cap daily trips in features and labels at this multiple of the cell's busy-day count.
_OUTLIER_CAP_FACTOR = 3


def forecast_demand(cube: DataFrame, grid: Grid, first_test_day: int) -> DataFrame:
    """Return ``actual`` and ``predicted`` trips, with trips a week earlier as the ``baseline``.

    The forecast combines a cell's trailing means over several windows, each scaled by the cell's
    day-of-week seasonality factor.
    """
    panel = _build_daily_panel(checkpoint(cube), grid, first_test_day).withColumns(
        {
            "baseline": lag("trips", WEEK, 0).over(_cell_history_window()),
            "ordinary": _cap_outliers(first_test_day),
        }
    )
    capped_trips = col("ordinary")
    weeks = floor((col("z") - grid.time.span.first) / WEEK)
    weekday_mean = _trailing_mean(capped_trips, same_weekday=True)
    overall_mean = _trailing_mean(capped_trips)
    seasonality = (weekday_mean * weeks + _LOW_TRIP_COUNT) / (
        overall_mean * weeks + _LOW_TRIP_COUNT
    )
    features = {
        "week": _trailing_mean(capped_trips, WEEK) * seasonality,
        "four_weeks": _trailing_mean(capped_trips, 4 * WEEK) * seasonality,
        "history": overall_mean * seasonality,
    }
    return _fit_and_predict(panel, features, capped_trips, grid, first_test_day).select(
        *grid.axes,
        col("trips").alias("actual"),
        "baseline",
        greatest("prediction", lit(0.0)).alias("predicted"),
    )


def predict_hot_cells(cube: DataFrame, grid: Grid, first_test_day: int) -> DataFrame:
    """Return each cell's ``hot`` flag, its previous-day flag and the predicted ``probability``.

    Each day is scored independently using spatial Gi*. The probability combines the cell's hot spot
    frequency over several windows, with weights that minimise the squared error (Brier score).
    """
    scores = checkpoint(gi_star(cube, grid.with_time(None), by=["z"]))
    panel = (
        _build_daily_panel(scores, grid, first_test_day)
        .withColumn("hot", coalesce(col("g_score") >= CRITICAL_Z, lit(False)))
        .withColumn("hot_before", lag("hot", 1, False).over(_cell_history_window()))
        .select(*grid.axes, "hot", "hot_before")
    )
    is_hot = col("hot").cast("long")
    features = {
        "yesterday": col("hot_before").cast("double"),
        "week": _trailing_mean(is_hot, WEEK),
        "four_weeks": _trailing_mean(is_hot, 4 * WEEK),
        "history": _trailing_mean(is_hot),
        "recent_weekdays": _trailing_mean(is_hot, 4, same_weekday=True),
        "all_weekdays": _trailing_mean(is_hot, same_weekday=True),
    }
    probability = clamp(col("prediction"), 0.0, 1.0).alias("probability")
    predictions = _fit_and_predict(panel, features, is_hot, grid, first_test_day)
    return predictions.select(*grid.axes, "hot", "hot_before", probability)


def _cell_history_window(*extra_keys: Column) -> WindowSpec:
    return Window.partitionBy("x", "y", *extra_keys).orderBy("z")


def _build_daily_panel(cube: DataFrame, grid: Grid, first_test_day: int) -> DataFrame:
    """Return one row per day for each cell with a trip before the test period."""
    train_df = cube.filter(col("z") < first_test_day)
    return fill_empty_steps(cube, grid, places=train_df)


def _cap_outliers(first_test_day: int) -> Column:
    """Cap ``trips`` so that one outlier day, e.g. from a stuck clock, does not skew the means.

    The cap is based on the larger of the cell's 90th percentile before the test period and its
    minimum over the previous week, so it adapts to sustained level shifts.
    """
    train_trips = when(col("z") < first_test_day, col("trips"))
    train_p90 = percentile(train_trips, 0.9).over(Window.partitionBy("x", "y"))
    week_min = F.min("trips").over(_cell_history_window().rowsBetween(-WEEK, -1))
    return least(
        "trips", greatest(train_p90, week_min) * _OUTLIER_CAP_FACTOR + _LOW_TRIP_COUNT
    )


def _trailing_mean(
    value: Column, days: int | None = None, same_weekday: bool = False
) -> Column:
    """Average ``value`` over a cell's previous ``days`` days (default: all); 0 if there are none."""
    window = (
        _cell_history_window(pmod("z", lit(WEEK)))
        if same_weekday
        else _cell_history_window()
    )
    trailing_window = window.rowsBetween(
        Window.unboundedPreceding if days is None else -days, -1
    )
    return coalesce(avg(value).over(trailing_window), lit(0.0))


def _fit_and_predict(
    panel: DataFrame,
    features: dict[str, Column],
    label: Column,
    grid: Grid,
    first_test_day: int,
) -> DataFrame:
    """Fit a linear regression on the training days and return test rows with a ``prediction``."""
    dataset = checkpoint(panel.withColumns({**features, "label": label.cast("double")}))
    first_day = grid.time.span.first
    warm_up_days = min(_WARM_UP_DAYS, (first_test_day - first_day) // 2)
    train_df = dataset.filter(
        col("z").between(first_day + warm_up_days, first_test_day - 1)
    )

    prediction = lit(0.0)
    if not train_df.isEmpty():
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = LinearRegression(solver="normal", regParam=1e-4).fit(
            assembler.transform(train_df)
        )
        # Round coefficients to six decimals to remove floating-point noise from summation order.
        terms = (
            col(name) * round(float(c), 6)
            for name, c in zip(features, model.coefficients)
        )
        prediction = sum(terms, lit(round(model.intercept, 6)))
    return dataset.filter(col("z") >= first_test_day).withColumn(
        "prediction", prediction
    )
