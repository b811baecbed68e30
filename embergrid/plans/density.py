"""Street-level pickup density plans: heatmaps, clustering, zone design and model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embergrid.grid import STUDY_AREA, STUDY_PLANE, Grid
from embergrid.jobs.heatmap import write_heatmap
from embergrid.models.centers import fit_centers
from embergrid.models.mixture import fit_mixture
from embergrid.operators import clusters, siting, surfaces
from embergrid.operators.cells import events_in_grid
from embergrid.operators.nearby import count_nearby_events
from embergrid.operators.ripley import ripley_k
from embergrid.plans.inputs import (
    STREET_PLANE,
    pickup_cube,
    pickup_events,
    pickup_points,
)
from embergrid.sources.scratch import create_scratch_folder


def kernel_density(
    spark: SparkSession, data_dir: str, bandwidth: float = 0.005, min_heat: float = 0.1
) -> DataFrame:
    """Estimate pickup kernel density at grid nodes ``(i, j)`` spaced 0.002 degrees apart."""
    node_grid = Grid.over(STUDY_AREA, 0.002)
    density_df = surfaces.kernel_density(
        pickup_points(spark, data_dir), node_grid, bandwidth
    )
    return density_df.filter(col("heat") >= min_heat).toDF("i", "j", "heat")


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pickup counts at eight zoom levels, partitioned by level, and return the table."""
    output_path = f"{create_scratch_folder(spark, 'heatmap')}/tiles"
    return write_heatmap(pickup_points(spark, data_dir), output_path)


def nearby_pickup_counts(
    spark: SparkSession, data_dir: str, radius: float = 0.002, seconds: int = 300
) -> DataFrame:
    """For each pickup in the study area, count the others within ``radius`` and ``seconds``."""
    events_df = events_in_grid(pickup_events(spark, data_dir), STUDY_PLANE)
    return count_nearby_events(events_df, "trip_id", radius, seconds)


def clustering_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pickup clustering with Ripley's K at several radii to help choose a cell size."""
    estimates_df = ripley_k(
        pickup_points(spark, data_dir), (1, 2, 5, 10, 20, 50), unit=0.001
    )
    return estimates_df.withColumnRenamed("radius", "radius_milli")


def pickup_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells by pickup density, labelling each as core, border or noise."""
    cells_df = clusters.find_density_clusters(
        pickup_cube(spark, data_dir, STREET_PLANE), STREET_PLANE
    )
    return cells_df.withColumnRenamed("trips", "pickups")


def density_peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each occupied cell to the basin of a local pickup density peak."""
    cells_df = clusters.assign_peak_basins(
        pickup_cube(spark, data_dir, STREET_PLANE), STREET_PLANE
    )
    return cells_df.withColumnRenamed("trips", "pickups")


def propose_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 non-overlapping square zones with the most pickups."""
    return siting.propose_zones(
        pickup_cube(spark, data_dir, STREET_PLANE), STREET_PLANE
    )


def balanced_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the study area into quadtree zones with bounded pickup counts, down to about 10 m."""
    unit_grid = Grid.over(STUDY_AREA, 0.0001)
    return siting.build_balanced_zones(
        pickup_cube(spark, data_dir, unit_grid), unit_grid
    )


def pickup_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 pickup cluster centres as candidate waiting locations for cabs."""
    return fit_centers(pickup_points(spark, data_dir))


def pickup_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model with eight elliptical components, each with its share of pickups."""
    return fit_mixture(pickup_points(spark, data_dir))
