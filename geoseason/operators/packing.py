"""Attach the parameters of a small model to every row as a single struct column.

Literals in an expression are inlined into the generated code, so an iterative algorithm would pay
for compilation and JIT warm-up on every iteration. Passing the parameters as column data lets all
iterations reuse the same generated code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geoseason.functions.columns import format_double_literals


@dataclass(frozen=True)
class PackedStructLayout:
    """The layout of struct column `name`: `slots` records of `width` doubles each."""

    name: str
    slots: int
    width: int

    @property
    def fields(self) -> list[str]:
        """The struct's field names, matching the defaults assigned by SQL's `struct(...)`."""
        return [f"col{i}" for i in range(1, self.slots * self.width + 1)]

    @property
    def ddl(self) -> str:
        """The column definition as a DDL string."""
        fields = ", ".join(f"{field} double not null" for field in self.fields)
        return f"{self.name} struct<{fields}> not null"

    def records(self) -> list[list[str]]:
        """Return the SQL reference to each field, grouped by slot."""
        field_refs = [f"{self.name}.{field}" for field in self.fields]
        return [
            field_refs[slot * self.width : (slot + 1) * self.width]
            for slot in range(self.slots)
        ]

    def values(self, records: Sequence[Sequence[float]]) -> tuple[float, ...]:
        """Flatten the records into struct values, padding unused slots with the first record."""
        padded = [*records, *[records[0]] * (self.slots - len(records))]
        return tuple(value for record in padded for value in record)

    def attach(self, df: DataFrame, *models: Sequence[Sequence[float]]) -> DataFrame:
        """Explode each row once per model, adding the struct and the model index `<name>_no`."""
        structs = ", ".join(
            f"struct({format_double_literals(self.values(model))})" for model in models
        )
        explode_expr = f"posexplode(array({structs})) AS ({self.name}_no, {self.name})"
        return df.selectExpr("*", explode_expr)
