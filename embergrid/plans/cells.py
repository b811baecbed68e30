"""The space-time cube, its Gi* scores and their variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from embergrid.grid import (
    DAY_OF_MONTH,
    DAY_OF_YEAR,
    HOUR_OF_WEEK,
    STUDY_AREA,
    STUDY_GRID,
    STUDY_PLANE,
    Grid,
)
from embergrid.operators import (
    autocorrelation,
    cells,
    getis_ord,
    neighborhoods,
    significance,
)
from embergrid.operators.parsing import parse_number
from embergrid.plans import inputs
from embergrid.plans.inputs import (
    STREET_PLANE,
    STUDY_PERIOD,
    pickup_cube,
    pickup_events,
)

# Valid range for the passenger count of one trip.
MIN_PASSENGERS, MAX_PASSENGERS = 1, 9


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the pickups in each non-empty cell of the study grid."""
    return cells.cell_counts(pickup_events(spark, data_dir))


def grid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the mean and standard deviation of pickups per cell, including empty cells."""
    return cells.grid_stats(pickup_cube(spark, data_dir), STUDY_GRID.cells)


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the adjacency list of the cube."""
    pairs = neighborhoods.find_neighbor_pairs(pickup_cube(spark, data_dir))
    return pairs.select("x", "y", "z", "nx", "ny", "nz", "neighbor_trips")


def neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the trips and non-empty cells in each non-empty cell's neighbourhood."""
    return neighborhoods.compute_neighborhood_sums(pickup_cube(spark, data_dir))


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the top 20 cells by neighbourhood pickup count."""
    ranked = neighborhoods.get_top_neighborhoods(pickup_cube(spark, data_dir))
    return ranked.select("rank", "x", "y", "z", "neighbor_trips", "neighbors")


def gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the Gi* score of each non-empty cell."""
    return gi_star_scores(spark, data_dir).select("x", "y", "z", "g_score")


def gi_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the Gi* score of each non-empty cell, including the intermediate sums."""
    return getis_ord.gi_star(pickup_cube(spark, data_dir))


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the 50 hottest cells with their Gi* scores."""
    return getis_ord.hot_cells(pickup_events(spark, data_dir))


def hot_cell_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the trips in the 50 hottest cells."""
    trips = getis_ord.filter_hot_cell_events(pickup_events(spark, data_dir))
    return trips.select("trip_id", "rank", "x", "y", "z", "lon", "lat")


def hot_cells_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the 50 hottest cells, binned by day of year instead of day of month."""
    return getis_ord.hot_cells(
        pickup_events(spark, data_dir), STUDY_PLANE.with_time(DAY_OF_YEAR)
    )


def hot_cells_hour_of_week(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Returns the hottest cells per hour of the week, wrapping around from Sunday to Monday."""
    grid = STUDY_PLANE.with_time(HOUR_OF_WEEK)
    scores = getis_ord.gi_star(pickup_cube(spark, data_dir, grid), grid)
    return getis_ord.top_cells(scores, k, by=["z"]).select(
        "z", "rank", "x", "y", "g_score"
    )


def hot_cells_by_resolution(
    spark: SparkSession, data_dir: str, steps_milli: tuple[int, ...] = (2, 5, 10, 20)
) -> DataFrame:
    """Returns the 50 hottest cells for each cell size, given in thousandths of a degree."""
    grids = {
        step_milli: Grid.over(STUDY_AREA, step_milli / 1000, DAY_OF_MONTH)
        for step_milli in steps_milli
    }
    return getis_ord.rank_hot_cells_by_grid(
        pickup_events(spark, data_dir), grids, "step_milli"
    )


def hot_dropoff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the 50 hottest dropoff cells, weighted by passenger count."""
    passengers = col("persons")
    dropoffs = parse_number(
        inputs.dropoff_events(spark, data_dir), "passengers", "persons", "drop"
    )
    is_valid = passengers.between(MIN_PASSENGERS, MAX_PASSENGERS) & (
        passengers == rint(passengers)
    )
    cube = cells.cell_counts(dropoffs.filter(is_valid), weight=passengers.cast("long"))
    ranked = getis_ord.top_cells(getis_ord.gi_star(cube))
    return ranked.select(
        "rank", "x", "y", "z", col("trips").alias("passengers"), "g_score"
    )


def monthly_top_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts how many of their 50 hottest cells each pair of source files has in common."""
    ranked = getis_ord.hot_cells(pickup_events(spark, data_dir), by=["source_file"])
    overlap = getis_ord.compute_top_cell_overlap(ranked, "source_file")
    return overlap.withColumnsRenamed({"group_a": "file_a", "group_b": "file_b"})


def gi_star_full_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the standard Gi* score of every grid cell, including empty cells."""
    return getis_ord.gi_star_full(pickup_cube(spark, data_dir))


def gi_star_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes hourly, street-level Gi* scores on a sparse grid of over a billion cells."""
    grid = STREET_PLANE.with_time(STUDY_PERIOD.hourly)
    return getis_ord.gi_star(pickup_cube(spark, data_dir, grid), grid)


def gi_star_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes Gi* over a wider neighbourhood with distance-decay weights."""
    return getis_ord.gi_star_distance_weighted(pickup_cube(spark, data_dir))


def significant_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests Gi* scores for significance at a false discovery rate of 5%."""
    return significance.control_false_discoveries(gi_star(spark, data_dir))


def simulated_cell_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates a Monte Carlo p-value for each cell's neighbourhood, without assuming normality."""
    return significance.monte_carlo_p_values(pickup_cube(spark, data_dir))


def local_moran_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguishes spatial clusters from outliers using local Moran's I."""
    return autocorrelation.local_moran(pickup_cube(spark, data_dir))


def daily_global_moran(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures the global spatial autocorrelation of each day's pickups."""
    events = pickup_events(spark, data_dir).withColumn("day", col("ts").cast("date"))
    cube = cells.cell_counts(events, STUDY_PLANE, by=["day"])
    return autocorrelation.global_clustering(cube, STUDY_PLANE, by=["day"])
