"""Latitude/longitude grids and Web Mercator tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName, to_column
from odograph.functions.geo import Position

CELLS_PER_DEGREE = 128
CELL = ("cell_y", "cell_x")


def cell(
    pos: Position, cells_per_degree: int = CELLS_PER_DEGREE, name: str = "cell"
) -> dict[str, Column]:
    """Return the ``<name>_y`` and ``<name>_x`` columns of the grid cell that contains a position."""
    return {
        f"{name}_y": F.floor(pos.latitude * cells_per_degree).cast("int"),
        f"{name}_x": F.floor(pos.longitude * cells_per_degree).cast("int"),
    }


def cell_name(pos: Position) -> Column:
    """Format a position's grid cell as ``y:x``."""
    return F.concat_ws(":", *cell(pos).values())


def cell_id(pos: Position, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Return the packed id of a position's grid cell; see ``pack_cell``."""
    return pack_cell(*cell(pos, cells_per_degree).values())


def pack_cell(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Pack cell indices into one bigint that preserves (y, x) sort order."""
    return to_column(y).cast("long") * 2**32 + to_column(x)


def unpack_cell(packed_id: ColumnOrName) -> dict[str, Column]:
    """Unpack a cell id into the ``CELL`` columns."""
    y = F.shiftright(to_column(packed_id) + 2**31, 32)
    return {
        "cell_y": y.cast("int"),
        "cell_x": (to_column(packed_id) - y * 2**32).cast("int"),
    }


def block_id(packed_id: ColumnOrName, block_size: int) -> Column:
    """Return the id of the block of ``block_size`` by ``block_size`` cells that contains a packed cell.

    One block is centred on the origin to avoid splitting towns on the equator or the prime meridian.
    """
    return pack_cell(
        *(
            F.floor(index / block_size + 0.5)
            for index in unpack_cell(packed_id).values()
        )
    )


def mercator_tile(pos: Position, zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile. Longitude 180 maps to the last tile column."""
    tiles_per_axis = 2**zoom
    northing = F.asinh(F.tan(F.radians(pos.latitude))) / math.pi
    return {
        "tile_x": F.least(
            F.floor(tiles_per_axis * (pos.longitude + 180) / 360),
            F.lit(tiles_per_axis - 1),
        ).cast("int"),
        "tile_y": F.floor(tiles_per_axis * (1 - northing) / 2).cast("int"),
    }
