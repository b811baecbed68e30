"""Daily hot spot trends over the study period, and next-day forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embergrid.models import forecast
from embergrid.operators import clusters, history, outlines, scan
from embergrid.operators.getis_ord import gi_star
from embergrid.plans.inputs import DAILY_GRID, STUDY_PERIOD, pickup_cube

# Train/test split: forecasts are trained on earlier days and evaluated from this day onwards.
FIRST_TEST_DAY = (date(2012, 3, 1) - STUDY_PERIOD.first_day).days


def cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Kendall trend test on each cell's daily pickup counts."""
    return history.compute_cell_trends(_daily_cube(spark, data_dir), DAILY_GRID)


def hot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hot days for each cell."""
    return _convert_steps_to_dates(
        history.find_hot_streaks(_daily_scores(spark, data_dir))
    )


def emerging_hot_spot_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell a hot spot class, such as new or historical, from its daily scores."""
    classes_df = history.find_emerging_hot_spots(
        _daily_cube(spark, data_dir), DAILY_GRID
    )
    return classes_df.withColumnsRenamed(
        {"hot_steps": "hot_days", "cold_steps": "cold_days"}
    )


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the short space-time window with the highest scan statistic around each cell."""
    return _convert_steps_to_dates(
        scan.space_time_scan(_daily_cube(spark, data_dir), DAILY_GRID)
    )


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hot cells into connected regions, each with its size and date range."""
    return _convert_steps_to_dates(
        clusters.find_hot_regions(_daily_scores(spark, data_dir), DAILY_GRID)
    )


def hot_region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily hot region polygons and track how they appear, split, merge and disappear."""
    return _convert_steps_to_dates(
        outlines.build_region_outlines(_daily_scores(spark, data_dir), DAILY_GRID)
    )


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day pickup forecasts and actual counts per cell for the final month."""
    cube_df = _daily_cube(spark, data_dir)
    return _convert_steps_to_dates(
        forecast.forecast_demand(cube_df, DAILY_GRID, FIRST_TEST_DAY)
    )


def hot_cell_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day hot spot probabilities and actual labels per cell for the final month."""
    cube_df = _daily_cube(spark, data_dir)
    return _convert_steps_to_dates(
        forecast.predict_hot_cells(cube_df, DAILY_GRID, FIRST_TEST_DAY)
    )


def _daily_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_cube(spark, data_dir, DAILY_GRID)


def _daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return gi_star(_daily_cube(spark, data_dir), DAILY_GRID)


def _convert_steps_to_dates(rows: DataFrame) -> DataFrame:
    """Convert time step columns to dates and rename them accordingly."""
    rename_map = {"z": "day", "first_z": "first_day", "last_z": "last_day"}
    date_cols = {
        c: STUDY_PERIOD.date_of(col(c)) for c in rename_map if c in rows.columns
    }
    return rows.withColumns(date_cols).withColumnsRenamed(
        {**rename_map, "steps": "days"}
    )
