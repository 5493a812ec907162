"""Connected-component labelling of occupied cells across many grids of any size.

Grids are partitioned into square tiles. Components within a tile (fragments) are labelled in one
vectorised pass. Only fragments that are adjacent across a tile boundary go through the distributed
connected-components step.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    collect_set,
    count,
    floor,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
)

from tallyhouse.columns import ColumnNames, as_list, to_column, columns
from tallyhouse.operators.components import connected_components
from tallyhouse.plans.scratch import materialize

TILE_SIZE = 512


def connected_regions(
    cells: DataFrame, keys: ColumnNames, row: str, col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label each distinct cell with its region's first cell, as `region_row` and `region_col`.

    `keys` identify the grid. Regions use 4-connectivity (no diagonals). A region's first cell is
    the leftmost cell in its top row.
    """
    keys = as_list(keys)
    fragments = materialize(
        _tile_fragments(cells, keys, row, col, tile_size), "fragments"
    )
    fragments = fragments.withColumn(
        "node", struct(*columns(keys), "_first_row", "_first_col")
    )
    edges = _adjacent_fragments(fragments, keys, "_row", "_col", tile_size).union(
        _adjacent_fragments(fragments, keys, "_col", "_row", tile_size)
    )
    # A fragment is never larger than one tile, so this join has no hot keys.
    labelled = fragments.join(
        connected_components(edges, "node", "neighbour"), "node", "left"
    )
    region = coalesce("component", "node")
    row_type = cells.schema[row].dataType
    col_type = cells.schema[col].dataType
    return labelled.select(
        *columns(keys),
        F.col("_row").cast(row_type).alias(row),
        F.col("_col").cast(col_type).alias(col),
        region["_first_row"].cast(row_type).alias("region_row"),
        region["_first_col"].cast(col_type).alias("region_col"),
    )


def region_counts(regions: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return `region_count`, `cell_count` and `largest_region` for each grid.

    Expects the output of `connected_regions`.
    """
    region_sizes = regions.groupBy(*columns(keys), "region_row", "region_col").count()
    return region_sizes.groupBy(*columns(keys)).agg(
        count("*").alias("region_count"),
        F.sum("count").alias("cell_count"),
        F.max("count").alias("largest_region"),
    )


def _tile_fragments(
    cells: DataFrame, keys: list[str], row: str, col: str, tile_size: int
) -> DataFrame:
    """Label each distinct cell with the first cell of its fragment."""
    # Index cells in row-major order within each tile. A padding column prevents the end of one
    # row from being adjacent to the start of the next.
    stride = tile_size + 1
    y = to_column(row).cast("bigint")
    x = to_column(col).cast("bigint")
    dy = pmod(y, lit(tile_size))
    dx = pmod(x, lit(tile_size))
    tiles = cells.groupBy(
        *columns(keys), (y - dy).alias("_top"), (x - dx).alias("_left")
    ).agg(sort_array(collect_set((dy * stride + dx).cast("int"))).alias("_cell"))
    labelled = tiles.withColumn("_first", _fragment_labeller(stride)("_cell")).select(
        *columns(keys), "_top", "_left", inline(arrays_zip("_cell", "_first"))
    )
    return labelled.select(
        *columns(keys),
        (F.col("_top") + floor(F.col("_cell") / stride)).alias("_row"),
        (F.col("_left") + F.col("_cell") % stride).alias("_col"),
        (F.col("_top") + floor(F.col("_first") / stride)).alias("_first_row"),
        (F.col("_left") + F.col("_first") % stride).alias("_first_col"),
    )


def _fragment_labeller(stride: int) -> Callable[[str], Column]:
    """Build a UDF mapping a tile's sorted cell indices to the smallest index in their fragment.

    The UDF labels a whole batch of tiles at once, avoiding a Python loop over what may be
    millions of small grids.
    """

    @arrow_udf("array<int>")
    def label_fragments(tiles: pa.Array) -> pa.Array:
        sizes = tiles.value_lengths().to_numpy()
        local_ids = tiles.flatten().to_numpy()
        cell_ids = (
            np.repeat(np.arange(len(sizes), dtype=np.int64), sizes) * stride**2
            + local_ids
        )

        is_run_start = np.diff(cell_ids, prepend=-2) != 1
        run_ids = np.cumsum(is_run_start) - 1
        below_idx = np.minimum(
            np.searchsorted(cell_ids, cell_ids + stride), len(cell_ids) - 1
        )
        has_cell_below = cell_ids[below_idx] == cell_ids + stride
        upper = run_ids[has_cell_below]
        lower = run_ids[below_idx[has_cell_below]]

        parent = np.arange(np.count_nonzero(is_run_start))
        while len(upper):
            np.minimum.at(parent, np.maximum(upper, lower), np.minimum(upper, lower))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[upper] != parent[lower]
            upper = parent[upper[roots_differ]]
            lower = parent[lower[roots_differ]]

        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, local_ids[is_run_start][parent[run_ids]]
        )

    return label_fragments


def _adjacent_fragments(
    fragments: DataFrame, keys: list[str], axis: str, other_axis: str, tile_size: int
) -> DataFrame:
    """Return (`node`, `neighbour`) edges between fragments adjacent across a tile boundary."""
    offset = pmod(axis, lit(tile_size))

    def join_key(step: int) -> Column:
        return struct(
            *columns(keys), (F.col(axis) + step).alias(axis), other_axis
        ).alias("_spot")

    tile_ends = fragments.filter(offset == tile_size - 1).select(join_key(1), "node")
    tile_starts = fragments.filter(offset == 0).select(
        join_key(0), F.col("node").alias("neighbour")
    )
    return tile_ends.join(tile_starts, "_spot").select("node", "neighbour")
