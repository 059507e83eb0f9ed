"""Read workbook ranges as typed columns, with found or declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetloom.functions import cells as C
from sheetloom.operators import profiling as P
from sheetloom.operators import ranges as R
from sheetloom.operators.specs import LoadSpec
from sheetloom.plans.context import Workbooks
from sheetloom.plans.loads import LoadError
from sheetloom.sources.tables import stored
from sheetloom.sources.xlsx import column_letters


def _utc(cell: Column) -> Column:
    """A date cell's time, taken as UTC whatever the session's time zone."""
    return F.to_timestamp(F.concat(F.date_format(C.typed_timestamp(cell), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")))


#: For each type the column of its values, and the value of a cell that fits.
TYPES = {
    "bigint": ("long_value", lambda cell: F.when(C.is_whole_number(cell), C.int_value(cell))),
    "double": ("double_value", lambda cell: F.when(C.is_decimal_number(cell), C.typed_rate(cell))),
    "boolean": ("boolean_value", C.typed_bool),
    "timestamp": ("time_value", _utc),
    "string": ("text_value", C.typed_code),
}


def typed_cells(ranges: DataFrame, types: DataFrame) -> DataFrame:
    """Every range cell with its value in the column of its type, the others null.

    ``types`` has ``spec_id``, ``spark_type`` (an array, in the order of the
    range) and, where types differ between drops, ``drop_id``.
    """
    keys = [key for key in ("drop_id", "spec_id") if key in types.columns]
    rows = ranges.where("in_bounds").select("drop_id", "spec.spec_id", "spec.sheet", "spec.usecols", "row_idx", "vals").join(types, keys)
    cells = rows.select("drop_id", "sheet", "row_idx", F.inline(F.arrays_zip(F.col("usecols").alias("col_idx"), "spark_type", F.col("vals").alias("cell"))))
    there = ~C.is_missing(F.col("cell"))
    values = [F.when(there & (F.col("spark_type") == name), value(F.col("cell"))).alias(column) for name, (column, value) in TYPES.items()]
    return cells.select("drop_id", "sheet", "row_idx", "col_idx", "spark_type", *values, F.when(there, F.col("cell.text")).alias("text"))


def found_types(ranges: DataFrame) -> DataFrame:
    """The types of each drop's range columns by the rules of ``profiling.infer_types``."""
    cells = P.range_cells(ranges).withColumn("cell", F.when(~C.is_missing(F.col("cell")), F.col("cell")))
    columns = cells.groupBy("drop_id", "spec.spec_id", "k").agg(P.common_type(F.col("cell")).alias("spark_type"))
    placed = F.array_sort(F.collect_list(F.struct("k", "spark_type")))
    return columns.groupBy("drop_id", "spec_id").agg(placed["spark_type"].alias("spark_type"))


def _declared_types(wb: Workbooks, declared: dict[str, list[str]]) -> DataFrame:
    rows = []
    for spec in wb.specs:
        types = declared[spec.sheet]
        if len(types) != spec.width or not TYPES.keys() >= {*types}:
            raise ValueError(f"sheet {spec.sheet} needs {spec.width} types out of {', '.join(TYPES)}")
        rows.append((spec.spec_id, types))
    return wb.spark.createDataFrame(rows, "spec_id long, spark_type array<string>")


def typed_ranges(wb: Workbooks, declared: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each cell of all readable ranges, typed.

    Without ``declared`` types, each column of a drop gets the narrowest type
    that all its values have.  ``declared`` names the types of each sheet's
    range; a value that does not fit raises ``LoadError`` with its path, sheet
    and cell.  Ranges are decoded once and stored.
    """
    ranges = stored(wb.ranges, "ranges")
    types = found_types(ranges) if declared is None else _declared_types(wb, declared)
    cells = typed_cells(ranges, types)
    if declared is not None:
        fits = F.coalesce(*(F.col(column).cast("string") for column, _ in TYPES.values())).isNotNull()
        wrong = cells.where(F.col("text").isNotNull() & ~fits).orderBy("drop_id", "sheet", "row_idx", "col_idx").first()
        if wrong is not None:
            path = wb.meta.where(F.col("drop_id") == wrong["drop_id"]).first()["path"]
            cell = f"{column_letters(wrong['col_idx'])}{wrong['row_idx'] + 1}"
            raise LoadError(f"{path}: sheet {wrong['sheet']}, cell {cell}: {wrong['text']!r} is no {wrong['spark_type']}")
    return cells.drop("text")


def read_range(wb: Workbooks, spec: LoadSpec, columns: dict[str, str]) -> DataFrame:
    """A range of all drops as a table with the given columns and types.

    ``columns`` names each column in the order of the range, with one of
    ``TYPES``.  Values that do not fit their type are null; ``typed_ranges``
    reports them.  ``drop_id`` and ``row_idx`` come first.
    """
    if len(columns) != spec.width:
        raise ValueError(f"the range of sheet {spec.sheet} has {spec.width} columns, not {len(columns)}")
    value = lambda k, kind: F.when(~C.is_missing(F.col(f"v{k}")), TYPES[kind][1](F.col(f"v{k}")))
    rows = R.spec_range(wb.ranges, spec)
    return rows.select("drop_id", "row_idx", *(value(k, kind).alias(name) for k, (name, kind) in enumerate(columns.items())))
