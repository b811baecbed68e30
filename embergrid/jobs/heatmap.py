"""Build and write the tile pyramid for a heat map."""

from pyspark.sql import DataFrame

from embergrid.operators.surfaces import build_tile_pyramid
from embergrid.sources.tables import overwrite_table


def write_heatmap(
    points: DataFrame, output: str, step: float = 0.001, levels: int = 8
) -> DataFrame:
    """Overwrite ``output`` with tiles partitioned by zoom level and return the written table."""
    tiles = build_tile_pyramid(points, step, levels)
    overwrite_table(tiles, output, ["level"])
    return (
        points.sparkSession.read.schema(tiles.schema)
        .parquet(output)
        .select(*tiles.columns)
    )
