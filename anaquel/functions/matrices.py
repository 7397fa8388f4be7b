"""Distributed inversion of a square matrix of any size, stored in a DataFrame as dense tiles."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, col, explode, floor, lit, sequence, when

from anaquel.functions.relational import alias_columns
from anaquel.session import scratch_tables, write_out

# Rows and columns per tile (2 MB per tile).
TILE_SIZE = 512
_TILE_SCHEMA = "tile_row long, tile_column long, cells binary"
_TILE_KEYS = ("tile_row", "tile_column")


def compute_inverse_entries(
    entries: DataFrame, size: int, coordinates: DataFrame
) -> DataFrame:
    """Return the inverse's ``value`` at each zero-based ``(row, column)`` in ``coordinates``.

    ``entries`` holds the non-zero ``(row, column, value)`` entries; duplicates are summed. Block
    Gauss-Jordan elimination takes one shuffle per row of tiles, and a task holds at most four
    tiles. There is no row pivoting, so every leading block must be invertible. This holds for
    ``I - Q``, where ``Q`` is the transient transition matrix of an absorbing Markov chain.
    """
    tile_size = TILE_SIZE
    side = math.ceil(size / tile_size)

    def get_tile_length(tile_index: int) -> int:
        return min(tile_size, size - tile_index * tile_size)

    def group_by_tile(df: DataFrame) -> GroupedData:
        row, column = (floor(col(name) / tile_size) for name in ("row", "column"))
        return df.withColumns({"tile_row": row, "tile_column": column}).groupBy(
            *_TILE_KEYS
        )

    def build_tile(key: tuple, tile_entries: pa.Table) -> pa.Table:
        row, column = (part.as_py() for part in key)
        cells = np.zeros((get_tile_length(row), get_tile_length(column)))
        indices = tuple(
            tile_entries[name].to_numpy() % tile_size for name in ("row", "column")
        )
        np.add.at(cells, indices, tile_entries["value"].to_numpy())
        return pa.table(
            {"tile_row": [row], "tile_column": [column], "cells": [cells.tobytes()]}
        )

    def extract_entries(requested: pa.Table, tile: pa.Table) -> pa.Table:
        (record,) = tile.to_pylist()
        cells = np.frombuffer(record["cells"]).reshape(
            get_tile_length(record["tile_row"]), -1
        )
        indices = tuple(
            requested[name].to_numpy() % tile_size for name in ("row", "column")
        )
        return requested.select(["row", "column"]).append_column(
            "value", [cells[indices]]
        )

    tile_id = col("id")
    tile_origins = entries.sparkSession.range(side * side).select(
        *alias_columns(
            row=floor(tile_id / side) * tile_size, column=tile_id % side * tile_size
        ),
        lit(0.0).alias("value"),
    )
    with scratch_tables(entries.sparkSession) as write_scratch:
        tiles = group_by_tile(tile_origins.unionByName(entries)).applyInArrow(
            build_tile, _TILE_SCHEMA
        )
        for pivot in range(side):
            tiles = write_scratch(
                _eliminate_pivot(tiles, pivot, get_tile_length(pivot), side)
            )
        cogrouped = group_by_tile(coordinates).cogroup(tiles.groupBy(*_TILE_KEYS))
        return write_out(
            cogrouped.applyInArrow(
                extract_entries, "row long, column long, value double"
            )
        )


def _eliminate_pivot(
    tiles: DataFrame, pivot: int, pivot_size: int, side: int
) -> DataFrame:
    """Run one elimination step, updating each tile from the matching pivot row and column tiles."""

    def explode_targets(name: str) -> Column:
        all_indices = sequence(lit(0), lit(side - 1))
        return explode(when(col(name) == pivot, all_indices).otherwise(array(name)))

    def update_tile(key: tuple, input_tiles: pa.Table) -> pa.Table:
        row, column = (part.as_py() for part in key)
        flat_tiles = {
            (tile["tile_row"], tile["tile_column"]): np.frombuffer(tile["cells"])
            for tile in input_tiles.to_pylist()
        }
        cells = np.linalg.inv(flat_tiles[pivot, pivot].reshape(pivot_size, -1))
        if column != pivot:
            cells = cells @ flat_tiles[pivot, column].reshape(pivot_size, -1)
        if row != pivot:
            cells = -flat_tiles[row, pivot].reshape(-1, pivot_size) @ cells
        if pivot not in (row, column):
            cells += flat_tiles[row, column].reshape(cells.shape)
        return pa.table(
            {"tile_row": [row], "tile_column": [column], "cells": [cells.tobytes()]}
        )

    return (
        tiles.withColumn("to_row", explode_targets("tile_row"))
        .withColumn("to_column", explode_targets("tile_column"))
        .groupBy("to_row", "to_column")
        .applyInArrow(update_tile, _TILE_SCHEMA)
    )
