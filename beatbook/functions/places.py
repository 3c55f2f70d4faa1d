"""Column expressions for addresses and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, floor, split, transform, trim

CELLS_PER_DEGREE = 500


def has_finite_point() -> Column:
    """Check that ``x`` and ``y`` are both finite. Sentinel values such as -999 pass this check."""
    return (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))


def has_valid_coordinates() -> Column:
    """Check that ``x`` and ``y`` are within the valid longitude and latitude ranges."""
    return col("x").between(-180, 180) & col("y").between(-90, 90)


def grid_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return the grid cell indices ``cell_x`` and ``cell_y`` for an incident with coordinates."""
    return [
        floor(col(axis) * cells_per_degree).alias(f"cell_{axis}") for axis in ("x", "y")
    ]


def extract_streets(address: Column) -> Column:
    """Extract the first two streets of an intersection "A / B", dropping empty ones. Other addresses are not split."""
    streets = F.slice(split(address, "/"), 1, 2)
    return array_remove(transform(streets, lambda street: trim(street)), "")
