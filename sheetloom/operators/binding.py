"""Bind range columns to a target's columns by position.

The k-th range column goes to the k-th target column whatever the header
labels say, converted to that column's type: integer positions of the spec by
truncating integer conversion, text columns by ``typed_code``, floating
columns by ``typed_rate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetloom.functions import cells as C
from sheetloom.operators.specs import LoadSpec
from sheetloom.sources.targets import TargetError


def check_arity(spec: LoadSpec, fields: list[T.StructField], target_name: str) -> None:
    """Fail unless the range has exactly as many columns as the target."""
    if len(fields) != spec.width:
        raise TargetError(
            f"range of sheet {spec.sheet!r} has {spec.width} columns but target {target_name} has {len(fields)}"
        )


def convert_cell(cell: Column, data_type: T.DataType, integer: bool) -> Column:
    """Value of one cell for a target column of ``data_type``."""
    if integer or isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = C.int_value(cell)
    elif isinstance(data_type, T.DecimalType):
        value = C.typed_rate(cell, data_type)  # a double would lose digits
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        value = C.typed_rate(cell)
    elif isinstance(data_type, T.BooleanType):
        value = C.typed_bool(cell)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        value = C.typed_timestamp(cell)
    elif isinstance(data_type, T.DateType):
        value = F.to_date(C.typed_timestamp(cell))
    else:
        value = C.typed_code(cell)
    return value.cast(data_type)


def out_of_range(fields: list[T.StructField]) -> Column | None:
    """Whether a range row has an integer that its narrower target column cannot
    hold; None if the target has no such column."""
    found = None
    for k, field in enumerate(fields):
        if isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            value = C.int_value(F.col(f"v{k}"))
            over = value.isNotNull() & value.try_cast(field.dataType).isNull()
            found = over if found is None else found | over
    return found


def bind_positional(rows: DataFrame, spec: LoadSpec, fields: list[T.StructField], keep: list[str] = ()) -> DataFrame:
    """Rows of ``spec_range`` shaped into the target's columns.

    ``keep`` names extra leading columns to carry (such as ``drop_id`` and
    ``row_idx``).  The arity check must already have passed.
    """
    ints = set(spec.int_cols)
    cols = [
        convert_cell(F.col(f"v{k}"), field.dataType, k in ints).alias(field.name) for k, field in enumerate(fields)
    ]
    return rows.select(*keep, *cols)
