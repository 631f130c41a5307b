"""Deterministic pseudo-random numbers derived by hashing column values.

Unlike `rand()`, they do not depend on row order or partitioning, so results are reproducible
across task retries and reruns on a rewritten table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoseason.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def uniform(seed: int, *cols: ColumnOrName) -> Column:
    """Return a uniform sample in the open interval (0, 1), determined by `seed` and `cols`."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *cols), 12)
    return (bits + 0.5) / 2.0**52


def exponential(seed: int, *cols: ColumnOrName) -> Column:
    """Return an exponential sample with mean 1, determined by `seed` and `cols`."""
    return -F.log(uniform(seed, *cols))
