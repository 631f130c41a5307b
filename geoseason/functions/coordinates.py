"""Predicates for validating coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATE_COLUMNS = ("latitude", "longitude")
CENTRE_COORDINATE_COLUMNS = ("centre_latitude", "centre_longitude")


def has_in_range_coordinates() -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. NaN is out of range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def has_finite_coordinates() -> Column:
    """Check that both coordinates are finite, whether or not they are in range."""
    infinity = float("inf")
    return (F.abs("latitude") < infinity) & (F.abs("longitude") < infinity)


def has_non_zero_coordinates() -> Column:
    """Check that neither coordinate is zero, which exporters write when there is no GPS fix."""
    return (F.col("latitude") != 0) & (F.col("longitude") != 0)


def has_valid_coordinates() -> Column:
    """Check that coordinates are in range and non-zero. Fully supports Parquet filter pushdown."""
    return has_in_range_coordinates() & has_non_zero_coordinates()
