"""Jobs that find islands (connected components) in grids of land and water cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.grids import connected_regions, region_counts
from tallyhouse.sources.catalog import load_input

LAND = "1"


def grid_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each land cell with the first cell of its island."""
    land_cells = load_input(spark, data_dir, "grid_cells").filter(col("cell") == LAND)
    return connected_regions(land_cells, "grid_id", "row_no", "col_no")


def grid_island_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the island count, land area and largest island size for each grid."""
    grids = load_input(spark, data_dir, "grid_cells").select("grid_id").distinct()
    counts = region_counts(grid_region_labels(spark, data_dir), "grid_id")
    grid_stats = grids.join(counts, "grid_id", "left").fillna(0)
    return grid_stats.toDF("grid_id", "island_count", "land_cells", "largest_island")
