"""Range specifications: which sheet, rows and columns go to which table.

A spec names a sheet (exact, case-sensitive), the 0-based header row (blank
rows count), the 0-based sheet columns of the range in order, the positions
within the range that must become integers, and the target table.  Specs are
configuration: a handful of rows that are read once on the driver and then
travel inside query plans as literals, so ranges are cut from the grid without
a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LoadSpec:
    spec_id: int
    sheet: str
    header_row: int
    usecols: tuple[int, ...]
    int_cols: tuple[int, ...] = ()
    target: str = ""
    read_order: int = 0
    write_order: int = 0

    def __post_init__(self):
        if self.header_row < 0:
            raise ValueError(f"spec {self.spec_id}: header_row must be >= 0")
        if not self.usecols or min(self.usecols) < 0:
            raise ValueError(f"spec {self.spec_id}: usecols must be non-empty, 0-based positions")
        if any(k < 0 or k >= len(self.usecols) for k in self.int_cols):
            raise ValueError(f"spec {self.spec_id}: int_cols must be positions within usecols")

    @property
    def width(self) -> int:
        return len(self.usecols)


def read_specs(specs: DataFrame) -> list[LoadSpec]:
    """Specs of a load_specs-shaped table, in write order."""
    rows = specs.collect()
    out = [
        LoadSpec(
            spec_id=int(r["spec_id"]),
            sheet=r["sheet"],
            header_row=int(r["header_row"]),
            usecols=tuple(int(c) for c in r["usecols"]),
            int_cols=tuple(int(c) for c in (r["int_cols"] or ())),
            target=r["target"],
            read_order=int(r["read_order"]),
            write_order=int(r["write_order"]),
        )
        for r in rows
    ]
    return sorted(out, key=lambda s: (s.write_order, s.spec_id))


def spec_by_sheet(specs: list[LoadSpec], sheet: str) -> LoadSpec:
    for s in specs:
        if s.sheet == sheet:
            return s
    raise KeyError(f"no load spec for sheet {sheet!r}")


def _int_array(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values]).cast("array<int>")


def spec_struct(spec: LoadSpec) -> Column:
    return F.struct(
        F.lit(spec.spec_id).cast("bigint").alias("spec_id"),
        F.lit(spec.sheet).alias("sheet"),
        F.lit(spec.header_row).cast("int").alias("header_row"),
        _int_array(spec.usecols).alias("usecols"),
        _int_array(spec.int_cols).alias("int_cols"),
        F.lit(spec.target).alias("target"),
        F.lit(spec.read_order).cast("int").alias("read_order"),
        F.lit(spec.write_order).cast("int").alias("write_order"),
    )


def specs_array(specs: list[LoadSpec]) -> Column:
    """All specs as one literal array of structs."""
    return F.array(*[spec_struct(s) for s in specs])


def spec_of_id(specs: list[LoadSpec], spec_id: Column) -> Column:
    """The spec with an id, as a struct."""
    return F.coalesce(*(F.when(spec_id == s.spec_id, spec_struct(s)) for s in specs))
