"""A spatial grid whose cell keys turn proximity joins into equi-joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.functions.columns import ColumnOrName, as_column
from geoseason.functions.distance import METRES_PER_DEGREE, Point

# Pads a search radius, or shrinks a cell, enough to absorb floating-point error.
SAFETY_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Grid:
    """A grid of cells at most `size_m` tall and wide. Rows have fewer cells towards the poles."""

    size_m: float

    @property
    def height(self) -> float:
        """The height of a row in degrees."""
        return self.size_m / METRES_PER_DEGREE

    @property
    def row_length(self) -> int:
        """The number of cell keys reserved for each row."""
        return math.ceil(360 / self.height) + 1

    @property
    def key_span(self) -> int:
        """A strict upper bound on the difference between any two cell keys."""
        return (math.ceil(180 / self.height) + 2) * self.row_length

    def cell(self, point: Point) -> Column:
        """Return the cell key for a (latitude, longitude). Keys increase northwards."""
        latitude, longitude = point
        row = self._row(latitude)
        return self._key(row, longitude)

    def cover(
        self,
        df: DataFrame,
        south_west: Point,
        north_east: Point,
        radius_m: float,
        key_col: str,
    ) -> DataFrame:
        """Explode each row into one row per cell that may be within `radius_m` of its bounding box.

        The cell key is added as column `key_col`. For a single point, pass it as both corners.
        """
        south, west, north, east = map(as_column, (*south_west, *north_east))
        lat_radius = radius_m / METRES_PER_DEGREE * SAFETY_FACTOR
        max_abs_lat = F.least(
            F.greatest(F.abs(south), F.abs(north)) + lat_radius / 2, F.lit(90.0)
        )
        lon_radius = lat_radius / F.cos(F.radians(max_abs_lat))
        grid_rows = F.sequence(
            self._row(F.greatest(south - lat_radius, F.lit(-90.0))),
            self._row(F.least(north + lat_radius, F.lit(90.0))),
        )
        cell_keys = F.sequence(
            self._key(F.col("grid_row"), F.greatest(west - lon_radius, F.lit(-180.0))),
            self._key(F.col("grid_row"), F.least(east + lon_radius, F.lit(180.0))),
        )
        return (
            df.withColumn("grid_row", F.explode(grid_rows))
            .withColumn(key_col, F.explode(cell_keys))
            .drop("grid_row")
        )

    def _row(self, latitude: ColumnOrName) -> Column:
        return F.floor(as_column(latitude) / self.height)

    def _key(self, row: Column, longitude: ColumnOrName) -> Column:
        widest_latitude = F.greatest(row, -row - 1) * self.height
        cells_per_degree = F.abs(F.cos(F.radians(widest_latitude))) / self.height
        return row * self.row_length + F.floor(
            (as_column(longitude) + 180) * cells_per_degree
        )
