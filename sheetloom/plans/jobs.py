"""Read-only jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the tables
(``workbook_drops``, ``load_specs`` and the target tables, one parquet file
each) and returns a DataFrame.  Jobs that write (loads, exports, streams)
live in ``sheetloom.plans.loads`` and ``sheetloom.streaming`` and take their
targets and output folders as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.functions import cells as C
from sheetloom.operators import binding as B
from sheetloom.operators import profiling as P
from sheetloom.operators import ranges as R
from sheetloom.operators import validation as V
from sheetloom.operators import versions as VS
from sheetloom.operators import analytics as A
from sheetloom.operators.specs import read_specs
from sheetloom.plans import typed
from sheetloom.plans.context import Workbooks, read_table
from sheetloom.sources.tables import stored
from sheetloom.sources.targets import PathTarget, target_schema_rows
from sheetloom.sources.workbooks import public_cells


# --- decoding -------------------------------------------------------------


def xlsx_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid rows of every readable drop: one row per sheet row, all sheets."""
    wb = Workbooks.from_tables(spark, tables_dir, all_sheets=True)
    return wb.grid.select("drop_id", "sheet", "row_idx", public_cells(F.col("cells")).alias("cells"))


def sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable drop's sheets in workbook order, with used height and width."""
    wb = Workbooks.from_tables(spark, tables_dir, all_sheets=True, files_only=True)
    return (
        wb.files.filter(F.col("sheets").isNotNull())
        .select("drop_id", F.inline("sheets"))
        .select("drop_id", "sheet", "sheet_pos", "n_rows", "n_cols")
    )


def sheet_select(spark: SparkSession, tables_dir: str, sheet: str = "highage") -> DataFrame:
    """Drops having a sheet named exactly ``sheet``, with its grid row count."""
    wb = Workbooks.from_tables(spark, tables_dir, all_sheets=True, files_only=True)
    entry = F.get(F.filter(F.col("sheets"), lambda s: s["sheet"] == F.lit(sheet)), 0)
    return wb.files.select("drop_id", entry.alias("e")).filter(F.col("e").isNotNull()).select(
        "drop_id", F.col("e.n_rows").alias("n_rows")
    )


# --- ranges and checks ---------------------------------------------------


def header_offset(spark: SparkSession, tables_dir: str, sheet: str = "pro_list") -> DataFrame:
    """Data rows of a range: every sheet row after its header row, per drop."""
    wb = Workbooks.from_tables(spark, tables_dir, only=(sheet,))
    rows = R.data_rows(wb.grid, wb.spec(sheet))
    return rows.select("drop_id", "row_idx", C.cell_at("cells", 0)["text"].alias("source_key"))


def header_labels(spark: SparkSession, tables_dir: str, sheet: str = "highage") -> DataFrame:
    """Column labels of a range per drop, blank and repeated labels renamed."""
    wb = Workbooks.from_tables(spark, tables_dir, only=(sheet,))
    return R.header_labels(wb.grid, wb.specs).select("drop_id", "col_idx", "label")


def column_select(spark: SparkSession, tables_dir: str, sheet: str = "highage", positions=(4, 5)) -> DataFrame:
    """Raw cell text of sheet positions for every data row of a range."""
    wb = Workbooks.from_tables(spark, tables_dir, only=(sheet,))
    return R.column_texts(wb.grid, wb.spec(sheet), list(positions))


def workbook_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drop and range that cannot be read, with the first failing check."""
    wb = Workbooks.from_tables(spark, tables_dir, files_only=True)
    return wb.errors


def null_markers(spark: SparkSession, tables_dir: str, sheet: str = "pro_list") -> DataFrame:
    """First range column with blanks, errors and marker texts as nulls."""
    wb = Workbooks.from_tables(spark, tables_dir, only=(sheet,))
    spec = wb.spec(sheet)
    rows = R.data_rows(wb.grid, spec)
    return rows.select("drop_id", "row_idx", C.marker_text(C.cell_at("cells", spec.usecols[0])).alias("c0"))


def int_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integer-column cell converted by truncation, null when bad."""
    wb = Workbooks.from_tables(spark, tables_dir)
    return V.int_cells(wb.ranges)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop and range: data, good and bad rows, or the structural error."""
    wb = _wb(spark, tables_dir)
    return V.load_report(wb.status)


def load_report_from_saved_scan(spark: SparkSession, scan_dir: str, tables_dir: str) -> DataFrame:
    """``load_report`` over a scan saved by ``exports.save_scan``: no decoding."""
    wb = Workbooks.from_saved_scan(spark, scan_dir, tables_dir)
    return V.load_report(wb.status)


def cell_kind_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each kind in every range column across all drops."""
    wb = Workbooks.from_tables(spark, tables_dir)
    return P.cell_kind_census(wb.ranges)


def formula_without_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formula cells in range data rows that carry no cached value."""
    wb = Workbooks.from_tables(spark, tables_dir)
    return P.formulas_without_cache(wb.grid, wb.specs)


def typed_text(spark: SparkSession, tables_dir: str, sheet: str = "discount") -> DataFrame:
    """Text of the first and double of the third range column, bad rows included."""
    wb = Workbooks.from_tables(spark, tables_dir, only=(sheet,))
    return P.typed_values(wb.spec_rows(wb.spec(sheet), valid_only=False), 0, 2)


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One type per range column from all values across all drops."""
    wb = Workbooks.from_tables(spark, tables_dir)
    return P.infer_types(wb.ranges, wb.specs)


def typed_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every range cell as a value of the type that its drop's column has."""
    return typed.typed_ranges(Workbooks.from_tables(spark, tables_dir))


def reference_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file column dtypes as a single-file spreadsheet reader infers them."""
    wb = Workbooks.from_tables(spark, tables_dir)
    return P.reader_dtypes(wb.ranges)


def bind_positional(spark: SparkSession, tables_dir: str, sheet: str = "highage") -> DataFrame:
    """Good range rows shaped into the target's columns by position."""
    wb = _wb(spark, tables_dir, only=(sheet,))
    spec = wb.spec(sheet)
    target = PathTarget(spark, f"{tables_dir.rstrip('/')}/{spec.target}.parquet", spec.target)
    fields = target.columns()
    B.check_arity(spec, fields, spec.target)
    good = wb.spec_rows(spec, valid_only=False).where("bad_col is null")
    return B.bind_positional(good, spec, fields, keep=["drop_id", "row_idx"])


def jdbc_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered columns and types of every target named by the specs."""
    rows = []
    for name in dict.fromkeys(s.target for s in read_specs(read_table(spark, tables_dir, "load_specs"))):
        target = PathTarget(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", name)
        rows.extend(target_schema_rows(name, target.columns()))
    return spark.createDataFrame(rows, "target string, col_idx int, col_name string, col_type string")


# --- versions of paths -----------------------------------------------------


def latest_drop_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each workbook path, with its drop and version counts."""
    return VS.latest_drop_per_path(read_table(spark, tables_dir, "workbook_drops"))


def late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops that arrived after a newer version of their path had arrived."""
    return VS.late_drops(read_table(spark, tables_dir, "workbook_drops"))


def resend_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of drops whose files are byte-for-byte identical."""
    return VS.resend_groups(read_table(spark, tables_dir, "workbook_drops"))


def _valid_bound(wb: Workbooks, sheet: str, keep=("drop_id", "row_idx")) -> DataFrame:
    spec = wb.spec(sheet)
    fields = PathTarget(wb.spark, _target_path(wb, spec.target), spec.target).columns()
    B.check_arity(spec, fields, spec.target)
    return B.bind_positional(wb.spec_rows(spec), spec, fields, keep=list(keep))


def _target_path(wb: Workbooks, name: str) -> str:
    return f"{wb.tables_dir.rstrip('/')}/{name}.parquet"


def _wb(spark: SparkSession, tables_dir: str, store_ranges: bool = False, only: tuple[str, ...] | None = None) -> Workbooks:
    wb = Workbooks.from_tables(spark, tables_dir, store_ranges=store_ranges, only=only)
    wb.tables_dir = tables_dir
    return wb


def version_diff(spark: SparkSession, tables_dir: str, sheet: str = "discount") -> DataFrame:
    """Rows added and removed between consecutive valid versions of each path."""
    wb = _wb(spark, tables_dir, store_ranges=True, only=(sheet,))
    spec = wb.spec(sheet)
    bound = _valid_bound(wb, sheet)
    value_cols = [c for c in bound.columns if c not in ("drop_id", "row_idx")]
    valid = wb.status.filter((F.col("spec_id") == spec.spec_id) & F.col("valid")).select("drop_id")
    drops = wb.meta.join(valid, "drop_id", "left_semi").select("drop_id", "path", "modified", "received_at")
    return VS.version_diff(bound, drops, value_cols).select("path", "drop_id", "prev_drop_id", "n_added", "n_removed")


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header labels that change between consecutive versions of a path."""
    wb = _wb(spark, tables_dir)
    # A few labels for each drop, read several times.
    labels = stored(R.header_labels(wb.grid, wb.specs).where("in_bounds").drop("in_bounds"), "header-labels")
    return VS.header_drift(labels, wb.meta)


# --- targets ----------------------------------------------------------------


def target_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats in each existing target table."""
    names = ["discount", "pro_list", "highage"]
    return A.table_duplicates({n: read_table(spark, tables_dir, n) for n in names})


# --- drops and ranges ------------------------------------------------------


def sender_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender text: drops, drops rejected by the clean-drop load, unreadable drops."""
    wb = _wb(spark, tables_dir)
    joined = wb.meta.select("drop_id", "sender").join(wb.drop_status, "drop_id", "left")
    return joined.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_drops"),
        F.count(F.when(~F.coalesce(F.col("clean"), F.lit(False)), F.lit(1))).alias("n_rejected"),
        F.count(F.when(F.col("unreadable"), F.lit(1))).alias("n_unreadable"),
    )


def valid_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a commit-per-row load leaves behind per drop and target.

    Each drop is loaded on its own in write order: rows of a range up to its
    first bad row are written, and a bad row stops the drop.  A structural
    error anywhere in the drop writes nothing (all reads come first).  All
    sheets are decoded: a drop counts if any of them has a row.
    """
    wb = Workbooks.from_tables(spark, tables_dir, all_sheets=True)
    prefix = F.coalesce(F.col("first_bad_row") - F.col("header_row") - 1, F.col("n_rows"))
    n_rows = F.when(F.col("reached"), prefix).otherwise(F.lit(0))
    return V.reached_ranges(wb.status).where("used").select("drop_id", "target", n_rows.cast("bigint").alias("n_rows"))


def product_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in a drop's discount or highage range missing from its own product list."""
    wb = _wb(spark, tables_dir, store_ranges=True)
    clean_struct = wb.status.groupBy("drop_id").agg(F.bool_and(F.col("error").isNull()).alias("ok")).filter("ok")
    codes = None
    for sheet in ("discount", "highage"):
        rows = wb.spec_rows(wb.spec(sheet), valid_only=False)
        one = rows.select("drop_id", F.lit(sheet).alias("sheet"), C.typed_code(F.col("v0")).alias("code"))
        codes = one if codes is None else codes.unionByName(one)
    listed = wb.spec_rows(wb.spec("pro_list"), valid_only=False).select("drop_id", C.marker_text(F.col("v0")).alias("code"))
    codes = codes.join(clean_struct.select("drop_id"), "drop_id", "left_semi")
    return A.codes_missing_from_list(codes, listed)


def discount_with_max_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable discount row with the largest max_age its own workbook gives."""
    wb = _wb(spark, tables_dir, store_ranges=True, only=("discount", "highage"))
    left = _valid_bound(wb, "discount").select("drop_id", "row_idx", "prod_code", "term")
    right = _valid_bound(wb, "highage").select("drop_id", "prod_code", "term", "max_age")
    out = A.match_max(left, right, ["drop_id", "prod_code", "term"], "max_age", "max_age")
    return out.select("drop_id", "row_idx", "prod_code", "term", "max_age", "n_matches")


def product_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable product code with the first and last workbook carrying it."""
    wb = _wb(spark, tables_dir, store_ranges=True, only=("discount", "highage"))
    rows = _valid_bound(wb, "discount").select("drop_id", "prod_code").unionByName(
        _valid_bound(wb, "highage").select("drop_id", "prod_code")
    )
    # Counted before the join, so that it meets each code of a drop once.
    rows = rows.groupBy("drop_id", "prod_code").count().join(wb.meta.select("drop_id", "modified"), "drop_id")
    return A.first_seen(rows).select("prod_code", "first_modified", "last_modified", "n_drops", "n_rows")


def range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, distinct values, min and max of every target-bound column."""
    wb = _wb(spark, tables_dir, store_ranges=True)
    tables = {s.target: _valid_bound(wb, s.sheet, keep=()) for s in wb.specs}
    return A.column_profile(tables)


def distinct_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct product codes in the discount range per workbook path."""
    wb = _wb(spark, tables_dir, only=("discount",))
    rows = wb.spec_rows(wb.spec("discount"), valid_only=False).select("drop_id", C.typed_code(F.col("v0")).alias("code"))
    return A.approx_distinct_per_group(rows, wb.meta.select("drop_id", "path"), "drop_id", "path", "code")


def rate_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile discount rate per term."""
    wb = _wb(spark, tables_dir, store_ranges=True, only=("discount",))
    rows = _valid_bound(wb, "discount", keep=())
    return A.approx_quantiles(rows, "term", "disc_rate")
