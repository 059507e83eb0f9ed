"""Cut spec ranges out of the grid, and check ranges against their sheets.

All operators here are narrow: a range is a filter on the sheet name and row
index plus a projection of cell positions, and the structural checks read the
per-file sheet list.  None of them shuffles.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetloom.functions import cells as C
from sheetloom.operators.specs import LoadSpec, specs_array

UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
HEADER_PAST_END = "header_past_end"
COLUMN_OUT_OF_RANGE = "column_out_of_range"
ERRORS = (UNREADABLE, MISSING_SHEET, HEADER_PAST_END, COLUMN_OUT_OF_RANGE)


def data_rows(grid: DataFrame, spec: LoadSpec) -> DataFrame:
    """Grid rows of the spec's sheet after its header row.

    Runs down to the sheet's last used row, so blank rows inside the data and
    rows below it that hold a note elsewhere in the sheet are included.
    """
    return grid.filter((F.col("sheet") == F.lit(spec.sheet)) & (F.col("row_idx") > F.lit(spec.header_row)))


def spec_range(ranges: DataFrame, spec: LoadSpec) -> DataFrame:
    """Data rows of one spec whose sheet is wide enough for the range.

    Taken from :func:`all_ranges`.  Columns: ``drop_id``, ``row_idx``,
    ``v0`` ... ``v{w-1}`` (the range's cells, null when absent),
    ``bad_col`` (sheet column of the leftmost integer cell that does not
    convert, else null) and ``bad_text`` (that cell's text).
    """
    rows = ranges.filter((F.col("spec.spec_id") == F.lit(spec.spec_id)) & F.col("in_bounds"))
    vals = [F.get(F.col("vals"), k).alias(f"v{k}") for k in range(spec.width)]
    return rows.select("drop_id", "row_idx", *vals, "bad_col", "bad_text")


def spec_records(scan: DataFrame, specs: list[LoadSpec] | Column, na_values: tuple[str, ...] = ()) -> DataFrame:
    """What loading needs to know of every file and range, in one pass over the scan.

    ``specs`` are those of all files, or a column of the scan with each file's own.
    Cells with one of the texts ``na_values`` count as blank.

    There are two kinds of record.  One for each file and spec has a null
    ``row_idx``, the structural ``error`` (null when the range can be read) and
    ``used`` (some sheet of the file has a row).  One for each data row of a
    range has ``row_idx``, ``vals`` (range cells in order), ``in_bounds`` (the
    sheet is wide enough for the range), ``bad_col`` (sheet column of the
    leftmost integer cell that does not convert, else null) and ``bad_text``
    (that cell's text).  Only the range cells are kept, so this is much
    narrower than the grid.
    """
    is_file = F.col("row_idx").isNull()
    by_row = specs if isinstance(specs, Column) else None
    if by_row is None and len({s.spec_id for s in specs}) < len(specs):
        by_row = specs_array(specs)
    if by_row is None:
        sheets = sorted({s.sheet for s in specs})
        scan = scan.filter(F.col("sheet").isNull() | F.col("sheet").isin(*sheets))
        matching = F.when(is_file, specs_array(specs))
        for sheet in sheets:
            matching = matching.when(F.col("sheet") == sheet, specs_array([s for s in specs if s.sheet == sheet]))
    else:
        matching = F.when(is_file, by_row).otherwise(F.filter(by_row, lambda s: s["sheet"] == F.col("sheet")))
    rows = scan.select("drop_id", "row_idx", "n_cols", "cells", "sheets", "error", F.explode(matching).alias("spec")).filter(
        is_file | (F.col("row_idx") > F.col("spec.header_row"))
    )

    def known(cell: Column) -> Column:
        return F.when(~F.coalesce(cell["text"].isin(*na_values), F.lit(False)), cell) if na_values else cell

    usecols = F.col("spec.usecols")
    if by_row is None:
        # Positions written into the plan are compiled; functions over arrays are not.
        vals = _for_each_spec(specs, lambda s: F.array(*(known(F.get("cells", F.lit(col))) for col in s.usecols)))
        bad = _for_each_spec(specs, _leftmost_bad)
    else:
        vals = F.transform(usecols, lambda p: known(F.get(F.col("cells"), p)))
        bad = F.array_min(F.transform(F.col("spec.int_cols"), lambda k: _if_bad(F.get(usecols, k), k)))
    with_vals = rows.select(
        "drop_id",
        "spec",
        "row_idx",
        F.when(~is_file, vals).alias("vals"),
        (F.col("n_cols") > F.array_max(usecols)).alias("in_bounds"),
        F.when(is_file, structural_error(F.col("spec"))).alias("error"),
        F.when(is_file, F.exists("sheets", lambda s: s["n_rows"] > 0)).alias("used"),
    )
    return with_vals.withColumn("_bad", F.when(~is_file, bad)).select(
        "drop_id",
        "spec",
        "row_idx",
        "vals",
        "in_bounds",
        F.col("_bad.col").cast("int").alias("bad_col"),
        F.get(F.col("vals"), F.col("_bad.k"))["text"].alias("bad_text"),
        "error",
        "used",
    )


def _for_each_spec(specs: list[LoadSpec], value: Callable[[LoadSpec], Column]) -> Column:
    """The value of the spec that a row has in ``spec``."""
    return F.coalesce(*(F.when(F.col("spec.spec_id") == s.spec_id, value(s)) for s in specs))


def _if_bad(col: Column, k: Column) -> Column:
    """Sheet column and place in ``vals`` of an integer cell that does not convert, else null."""
    return F.when(C.int_value(F.get(F.col("vals"), k)).isNull(), F.struct(col.cast("int").alias("col"), k.cast("int").alias("k")))


def _leftmost_bad(spec: LoadSpec) -> Column:
    places = sorted((spec.usecols[k], k) for k in spec.int_cols)
    return F.coalesce(*(_if_bad(F.lit(col), F.lit(k)) for col, k in places), F.lit(None).cast("struct<col:int,k:int>"))


def leftmost_bad_column(specs: list[LoadSpec]) -> Column:
    """Sheet column of a grid row's leftmost cell that a range needs as an integer
    and that does not convert; null for rows that load or lie in no range."""
    inside = lambda s: (s["sheet"] == F.col("sheet")) & (s["header_row"] < F.col("row_idx")) & (F.array_max(s["usecols"]) < F.col("n_cols"))

    def bad_columns(spec: Column) -> Column:
        columns = F.transform(spec["int_cols"], lambda k: F.get(spec["usecols"], k))
        return F.filter(columns, lambda col: C.int_value(F.get(F.col("cells"), col)).isNull())

    return F.array_min(F.flatten(F.transform(F.filter(specs_array(specs), inside), bad_columns)))


def all_ranges(records: DataFrame) -> DataFrame:
    """The data rows among :func:`spec_records`."""
    return records.filter(F.col("row_idx").isNotNull()).drop("error", "used")


def _sheet_entry(spec_sheet: Column) -> Column:
    return F.get(F.filter(F.col("sheets"), lambda s: s["sheet"] == spec_sheet), 0)


def structural_error(spec: Column) -> Column:
    """First failing check of a spec against a file record, or null."""
    entry = _sheet_entry(spec["sheet"])
    used = entry["n_rows"] > 0
    return (
        F.when(F.col("error").isNotNull(), F.lit(UNREADABLE))
        .when(entry.isNull(), F.lit(MISSING_SHEET))
        .when(used & (spec["header_row"] >= entry["n_rows"]), F.lit(HEADER_PAST_END))
        .when(used & (F.array_max(spec["usecols"]) >= entry["n_cols"]), F.lit(COLUMN_OUT_OF_RANGE))
    )


def workbook_errors(records: DataFrame) -> DataFrame:
    """One row per file and spec whose range cannot be read, with the reason.

    Checks in order: the file does not open (``unreadable``), no sheet has
    the spec's exact name (``missing_sheet``), the sheet has cells but the
    header row is below its last used row (``header_past_end``), a range
    column is at or beyond the sheet's used width (``column_out_of_range``).
    An empty sheet is not an error.
    """
    return records.filter(F.col("row_idx").isNull() & F.col("error").isNotNull()).select(
        "drop_id", F.col("spec.sheet").alias("sheet"), "error"
    )


def rename_labels(texts: list[str | None], numbers: list[bool]) -> list[str]:
    """Column labels of a whole header row, each different from all others.

    A blank label becomes ``Unnamed: <column>``.  Labels that were not blank are
    looked at first, from left to right, then the blank ones.  The first of equal
    labels keeps its name; each further one gets the smallest number from 1,
    after a dot, that gives a label the row does not have.  A number never
    equals a text.
    """
    labels = [(f"Unnamed: {col}" if text is None else text, number) for col, (text, number) in enumerate(zip(texts, numbers))]
    taken, seen, free_from = set(labels), set(), {}
    for col in sorted(range(len(labels)), key=lambda col: texts[col] is None):
        label = labels[col]
        if label in seen:
            n = free_from.get(label, 1)
            while (f"{label[0]}.{n}", False) in taken:
                n += 1
            free_from[label] = n + 1
            labels[col] = (f"{label[0]}.{n}", False)
            taken.add(labels[col])
        seen.add(labels[col])
    return [text for text, _ in labels]


def header_labels(grid: DataFrame, specs: list[LoadSpec]) -> DataFrame:
    """Column labels of every range's header row, one row per file, sheet and column.

    See :func:`rename_labels`.  Only header rows go through Python, a few for
    each file, and nothing shuffles.
    """

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def renamed(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([rename_labels(list(row), list(flags)) for row, flags in zip(texts, numbers)], dtype=object)

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    matching = F.filter(specs_array(specs), lambda s: (s["sheet"] == F.col("sheet")) & (s["header_row"] == F.col("row_idx")))
    header = grid.filter(F.col("sheet").isin(*sorted({s.sheet for s in specs}))).select(
        "drop_id", "sheet", "n_cols", "cells", F.explode(matching).alias("spec")
    )
    cells = F.transform(F.sequence(F.lit(0), F.greatest("n_cols", F.array_max("spec.usecols") + 1) - 1), lambda col: F.get(F.col("cells"), col))
    text = lambda cell: F.when(C.kind(cell) != C.BLANK, F.nullif(cell["text"], F.lit("")))
    rows = header.select(
        "drop_id", "sheet", (F.col("n_cols") > F.array_max("spec.usecols")).alias("in_bounds"), "spec.usecols",
        renamed(F.transform(cells, text), F.transform(cells, lambda cell: C.kind(cell) == C.NUMBER)).alias("labels"),
    )
    return rows.select("drop_id", "sheet", "in_bounds", F.explode("usecols").alias("col_idx"), "labels").select(
        "drop_id", "sheet", "in_bounds", "col_idx", F.get("labels", F.col("col_idx")).alias("label")
    )


def column_texts(grid: DataFrame, spec: LoadSpec, positions: list[int]) -> DataFrame:
    """Raw cell text at sheet positions for each data row of a spec's sheet.

    Only files whose sheet is wide enough to hold every position give rows.
    """
    rows = data_rows(grid, spec).filter(F.col("n_cols") > F.lit(max(positions)))
    return rows.select(
        "drop_id",
        "row_idx",
        *[C.cell_at("cells", p)["text"].alias(f"c{k}") for k, p in enumerate(positions)],
    )
