"""Loads that keep what can be kept: the rows before a bad one, single ranges of
workbooks with layouts of their own, and what stopped loads left out.

The rows to append are stored before the first append, and results are read from
there, so a result never depends on the tables it has changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetloom.operators import binding as B
from sheetloom.operators import ranges as R
from sheetloom.operators import validation as V
from sheetloom.operators.specs import LoadSpec
from sheetloom.plans.context import Workbooks, spread_files
from sheetloom.plans.loads import reach_targets
from sheetloom.sources.tables import stored
from sheetloom.sources.targets import TargetError
from sheetloom.sources.workbooks import scan_workbooks
from sheetloom.sources.xlsx import column_letters

NO_LAYOUT = "no_layout"

#: Columns of all targets in one table; ``name`` is a target's first column.
APPENDED = "target string, row_idx int, name string, term long, disc_rate double, prem_from long, prem_to long, max_age long"


def appended_rows(rows: dict[str, DataFrame], key: str) -> DataFrame:
    """The rows appended to several targets as one table, with ``key`` first."""
    columns = T.StructType.fromDDL(APPENDED).fields[3:]

    def one(target: str, frame: DataFrame) -> DataFrame:
        name = next(c for c in frame.columns if c not in (key, "row_idx"))
        values = [(F.col(c.name) if c.name in frame.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns]
        return frame.select(key, F.lit(target).alias("target"), "row_idx", F.col(name).alias("name"), *values)

    return reduce(DataFrame.unionByName, (one(target, frame) for target, frame in rows.items()))


# --- up to the first bad row --------------------------------------------------


def load_until_bad_row(wb: Workbooks, targets: dict, stops_path: str) -> dict[str, DataFrame]:
    """Append each drop's rows up to its first bad row; the rest is not written.

    The ranges of a drop follow each other in write order.  A drop with a range
    that cannot be read is not begun.  Returns the appended rows of each target,
    with ``drop_id`` and ``row_idx``.  Where each stopped drop stopped (path,
    sheet and cell, such as I17) is written to ``stops_path``, which is replaced.
    """
    bindings = reach_targets(wb.specs, targets)
    reached = V.reached_ranges(wb.status).where("reached").select("drop_id", "spec_id", "sheet", "first_bad_row")
    appended = {}
    for b in bindings:
        ends = reached.where(F.col("spec_id") == b.spec.spec_id).select("drop_id", "first_bad_row")
        rows = wb.spec_rows(b.spec, valid_only=False).join(ends, "drop_id").where("first_bad_row is null or row_idx < first_bad_row")
        appended[b.spec.target] = stored(B.bind_positional(rows, b.spec, b.fields, keep=["drop_id", "row_idx"]), "rows-before-bad")
    letters = {col: column_letters(col) for spec in wb.specs for col in spec.usecols}
    column = F.element_at(F.create_map(*(F.lit(x) for pair in letters.items() for x in pair)), F.col("col_idx"))
    stops = V.bad_rows(wb.ranges).join(reached.withColumnRenamed("first_bad_row", "row_idx"), ["drop_id", "sheet", "row_idx"])
    stops.join(wb.meta.select("drop_id", "path"), "drop_id").select(
        "drop_id", "path", "sheet", F.concat(column, (F.col("row_idx") + 1).cast("string")).alias("cell"), "raw_value"
    ).write.mode("overwrite").parquet(stops_path)
    for b in bindings:
        b.target.append(appended[b.spec.target].drop("drop_id", "row_idx"))
    return appended


# --- layouts of each branch ---------------------------------------------------


def layouts_in_force(layouts: DataFrame) -> DataFrame:
    """``branch`` and ``layouts``, all its layouts; a branch has few."""
    fields = ["valid_from", "spec_id", "target", "sheet", "header_row", "usecols", "int_cols"]
    return layouts.groupBy("branch").agg(F.collect_list(F.struct(*fields)).alias("layouts"))


def _spec_of(layouts: Column, target: str) -> Column:
    """The newest layout for a target that was in force when a workbook was saved."""
    newest = F.array_max(F.filter(layouts, lambda one: (one["target"] == target) & (one["valid_from"] <= F.col("modified"))))
    order = F.lit(0).alias("read_order"), F.lit(0).alias("write_order")
    return F.when(newest.isNotNull(), F.struct(*(newest[f].alias(f) for f in ("spec_id", "sheet", "header_row", "usecols", "int_cols", "target")), *order))


def branch_ranges(books: DataFrame, layouts: DataFrame, targets: list[str]) -> DataFrame:
    """Range records (see ``ranges.spec_records``) of books, each by its branch's own layouts.

    ``drop_id`` is the ``book_id``.  The result is stored, so that the books are
    decoded once whatever is made of it.
    """
    placed = books.join(layouts_in_force(layouts), "branch", "left").select(
        F.col("book_id").alias("drop_id"), "path", "length", "content",
        F.array_compact(F.array(*(_spec_of(F.col("layouts"), target) for target in targets))).alias("specs"),
    )
    scan = scan_workbooks(spread_files(placed), keep=("specs",))
    return stored(R.spec_records(scan, F.col("specs")), "branch-ranges")


def _fitting_columns(layouts: DataFrame, name: str, target) -> list[T.StructField]:
    """The target's columns, as many as every layout for it has."""
    fields = target.columns()
    wrong = layouts.where((F.col("target") == name) & (F.size("usecols") != len(fields))).select("spec_id").first()
    if wrong is not None:
        raise TargetError(f"layout {wrong['spec_id']} does not have the {len(fields)} columns of {name}")
    return fields


def _bound(records: DataFrame, target: str, fields: list[T.StructField]) -> DataFrame:
    """Range rows for a target with its columns, bad rows included."""
    # Layouts differ in where a range's columns are, not in their order.
    spec = LoadSpec(0, "", 0, tuple(range(len(fields))))
    rows = R.all_ranges(records).where((F.col("spec.target") == target) & F.col("in_bounds"))
    values = [F.get("vals", k).alias(f"v{k}") for k in range(len(fields))]
    rows = rows.select("drop_id", "row_idx", "bad_col", F.col("spec.header_row").alias("header_row"), *values)
    return B.bind_positional(rows, spec, fields, keep=["drop_id", "row_idx", "bad_col", "header_row"])


def load_branch_books(books: DataFrame, layouts: DataFrame, targets: dict, refused_path: str) -> dict[str, DataFrame]:
    """Append every range that loads whole; returns the appended rows of each target.

    ``layouts`` says where a branch keeps the range for a target, from when on.
    A range with an error or a bad row appends nothing, whatever becomes of the
    other ranges of its book.  The ranges that were not loaded are written to
    ``refused_path`` with their branch, path and reason; it is replaced.
    """
    fields = {name: _fitting_columns(layouts, name, target) for name, target in targets.items()}
    records = branch_ranges(books, layouts, [*targets])
    status = stored(V.spec_status(records).select("drop_id", "target", "valid", F.coalesce("error", F.lit(V.BAD_ROW)).alias("reason")), "range-status")
    appended = {}
    for name in targets:
        valid = status.where((F.col("target") == name) & F.col("valid")).select("drop_id")
        rows = _bound(records, name, fields[name]).join(valid, "drop_id", "left_semi")
        appended[name] = stored(rows.drop("bad_col", "header_row").withColumnRenamed("drop_id", "book_id"), "branch-rows")
    wanted = books.select("book_id", "branch", "path", F.explode(F.array(*map(F.lit, targets))).alias("target"))
    judged = wanted.join(status.withColumnRenamed("drop_id", "book_id"), ["book_id", "target"], "left")
    judged.where("valid is null or not valid").select(
        "book_id", "branch", "path", "target", F.coalesce("reason", F.lit(NO_LAYOUT)).alias("reason")
    ).write.mode("overwrite").parquet(refused_path)
    for name, target in targets.items():
        target.append(appended[name].drop("book_id", "row_idx"))
    return appended


def resume_branch_loads(books: DataFrame, layouts: DataFrame, target, name: str = "discount") -> DataFrame:
    """Append the rows that stopped loads have left out, and tell how far they got.

    Earlier loads wrote a book's rows in order and kept no record, so the table
    itself has to tell: a book is loaded up to its first row that is bad or that
    the table holds less often than the book up to there.  Returns ``book_id``,
    ``n_rows``, ``n_loaded`` and ``n_repeated`` (rows loaded twice at least).
    Only books without bad rows are completed.  A further run appends nothing.
    """
    fields = _fitting_columns(layouts, name, target)
    columns = [field.name for field in fields]
    records = branch_ranges(books, layouts, [name])
    readable = V.spec_status(records).where("error is null").select("drop_id", "n_rows", "n_bad")
    held = target.read().groupBy(*(F.col(c).alias(f"held_{c}") for c in columns)).agg(F.count("*").alias("n_held"))
    # The how-manieth copy of its kind a row is in its book.
    copies = F.row_number().over(Window.partitionBy("drop_id", *columns).orderBy("row_idx"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in columns))
    rows = _bound(records, name, fields).withColumn("copy", copies).join(held, same, "left").select(
        "drop_id", "row_idx", *columns, (F.col("row_idx") - F.col("header_row") - 1).alias("place"),
        F.when(F.col("bad_col").isNull(), F.floor(F.coalesce("n_held", F.lit(0)) / F.col("copy"))).otherwise(0).alias("times"),
    )
    rows = stored(rows, "compared-rows")
    until = lambda times: F.min(F.when(F.col("times") < times, F.col("place")))
    reached = rows.groupBy("drop_id").agg(until(1).alias("n_loaded"), until(2).alias("n_repeated"))
    books_done = stored(
        readable.join(reached, "drop_id", "left").select(
            F.col("drop_id").alias("book_id"), "n_rows", "n_bad", F.coalesce("n_loaded", "n_rows").alias("n_loaded"), F.coalesce("n_repeated", "n_rows").alias("n_repeated")
        ),
        "load-progress",
    )
    open_books = books_done.where("n_bad = 0 and n_loaded < n_rows").select(F.col("book_id").alias("drop_id"), "n_loaded")
    target.append(rows.join(open_books, "drop_id").where("place >= n_loaded").select(*columns))
    return books_done.drop("n_bad")
