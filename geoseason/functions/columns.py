"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers exactly, even where a double would lose precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def format_double_literals(values: Iterable[float]) -> str:
    """Format numbers as comma-separated SQL double literals at full precision."""
    return ", ".join(f"{float(value)!r}D" for value in values)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName = "n") -> Column:
    """Aggregate `value` into a weighted mean; null if the total weight is zero or null."""
    return F.try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))
