"""Grid cell expressions for tables with `lat` and `lon` columns in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_COLS = ["lat", "lon"]
CELL_COLS = ["cell_lat", "cell_lon"]


def has_position() -> Column:
    """Return whether both coordinates are non-null."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def grid_cell(cell_degrees: int) -> list[Column]:
    """Return the south-west corner of the position's grid cell as `cell_lat` and `cell_lon`."""
    return [
        (F.floor(F.col(coord_col) / cell_degrees) * cell_degrees)
        .cast("int")
        .alias(cell_col)
        for coord_col, cell_col in zip(POSITION_COLS, CELL_COLS)
    ]
