"""Decoded workbooks and the views that the load and report jobs share.

``Workbooks`` exposes the grid of the drop table, the per-file sheet lists, the
spec ranges and the per-drop status.  The last two come from one pass over the
decoded files, and only those narrow records are ever persisted.  A pipeline that
runs many jobs over the same drops should write the scan once
(``exports.save_scan``) and build ``Workbooks`` from that table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.operators import ranges as R
from sheetloom.operators import validation as V
from sheetloom.operators.specs import LoadSpec, read_specs, spec_by_sheet, spec_of_id
from sheetloom.sources.tables import stored
from sheetloom.sources.workbooks import file_records, grid_rows, read_saved_scan, scan_workbooks

#: Bytes of workbooks from which on their number of tasks follows from their bytes, and those of a task.
MANY_BYTES = 64 << 20
TASK_BYTES = 4 << 20

DROP_META = ["drop_id", "path", "modified", "received_at", "length", "sender"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_files(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal the files to ``tasks`` partitions at least, or to as many as Spark finds fit for their bytes.

    A workbook cannot be split, and a table's few row groups may hold very many
    of them.  Sending a file through the network costs little beside decoding it.
    Without ``tasks`` the session's setting ``sheetloom.decode.tasks`` counts, if
    there is one.  Python gets the workbooks of a task in one piece, so of many
    bytes (by the column ``length``, if there is one) each task gets few.
    """
    tasks = tasks or int(files.sparkSession.conf.get("sheetloom.decode.tasks", "0"))
    if "length" in files.columns:
        n_bytes, n_files = files.agg(F.sum("length"), F.count("length")).first()
        if (n_bytes or 0) > MANY_BYTES:
            tasks = max(tasks, min(n_files, n_bytes // TASK_BYTES))
    return files.repartition(tasks, "drop_id") if tasks else files.repartition("drop_id")


class Workbooks:
    """Dropped workbooks, decoded once, with the derived views of the jobs.

    ``cache_ranges`` persists the range records and the status, for jobs that
    derive several views from them; ``close`` releases them.  ``store_ranges``
    writes them to the shared folder instead, for jobs that return a lazy
    result, which nothing could release.  ``decode_tasks`` sets how many tasks
    decode at least.  ``na_values`` are texts that mean a missing value in these
    workbooks, besides the usual ones.
    """

    def __init__(
        self,
        drops: DataFrame,
        specs: list[LoadSpec],
        scan: DataFrame | None = None,
        cache_ranges: bool = False,
        all_sheets: bool = False,
        files_only: bool = False,
        decode_tasks: int | None = None,
        store_ranges: bool = False,
        na_values: tuple[str, ...] = (),
    ):
        self.drops = drops
        self.specs = specs
        if scan is None:
            # Jobs over ranges need only the specs' sheets; other sheets are
            # listed by name but not decoded, unless ``all_sheets``.
            wanted = None if all_sheets else sorted({s.sheet for s in specs})
            # ``files_only``: jobs that read only the sheet lists and extents.
            scan = scan_workbooks(spread_files(drops, decode_tasks), sheets=wanted, files_only=files_only)
        self.scan = scan
        self.cache_ranges = cache_ranges
        self.store_ranges = store_ranges
        self.na_values = na_values

    def close(self) -> None:
        """Release what is persisted."""
        if self.cache_ranges:
            for view in ("_kept_records", "status"):
                if view in self.__dict__:
                    self.__dict__[view].unpersist()

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        tables_dir: str,
        cache_ranges: bool = False,
        all_sheets: bool = False,
        files_only: bool = False,
        only: tuple[str, ...] | None = None,
        store_ranges: bool = False,
    ) -> "Workbooks":
        """Workbooks of the tables in a folder; ``only`` names the sheets a job loads."""
        drops = read_table(spark, tables_dir, "workbook_drops")
        specs = read_specs(read_table(spark, tables_dir, "load_specs"))
        specs = [s for s in specs if only is None or s.sheet in only]
        return cls(
            drops, specs, cache_ranges=cache_ranges, all_sheets=all_sheets, files_only=files_only, store_ranges=store_ranges
        )

    @classmethod
    def from_saved_scan(cls, spark: SparkSession, scan_dir: str, tables_dir: str) -> "Workbooks":
        """Workbooks whose scan was written by ``exports.save_scan``.

        Nothing is decoded: grid rows come from the saved table, pruned to a
        range's sheet by its partition.  ``tables_dir`` supplies the drop
        metadata and the spec table (the drop bytes are never read).
        """
        drops = read_table(spark, tables_dir, "workbook_drops")
        specs = read_specs(read_table(spark, tables_dir, "load_specs"))
        return cls(drops, specs, scan=read_saved_scan(spark, scan_dir))

    @property
    def spark(self) -> SparkSession:
        return self.drops.sparkSession

    @cached_property
    def meta(self) -> DataFrame:
        """Drop metadata without the file bytes."""
        return self.drops.select(*[c for c in DROP_META if c in self.drops.columns])

    @cached_property
    def grid(self) -> DataFrame:
        return grid_rows(self.scan)

    @cached_property
    def files(self) -> DataFrame:
        return file_records(self.scan)

    def spec(self, sheet: str) -> LoadSpec:
        return spec_by_sheet(self.specs, sheet)

    def _kept(self, view: DataFrame) -> DataFrame:
        if self.store_ranges:
            return stored(view, "ranges")
        return view.persist(StorageLevel.MEMORY_AND_DISK) if self.cache_ranges else view

    @property
    def _keeps_ids(self) -> bool:
        """Whether records are kept with their specs' ids only, which take less room."""
        return (self.store_ranges or self.cache_ranges) and len({s.spec_id for s in self.specs}) == len(self.specs)

    @cached_property
    def _kept_records(self) -> DataFrame:
        records = R.spec_records(self.scan, self.specs, self.na_values)
        return self._kept(records.withColumn("spec", F.col("spec.spec_id")) if self._keeps_ids else records)

    @cached_property
    def records(self) -> DataFrame:
        """Range rows and structural checks of every spec (see ``ranges.spec_records``)."""
        return self._kept_records.withColumn("spec", spec_of_id(self.specs, F.col("spec"))) if self._keeps_ids else self._kept_records

    @property
    def errors(self) -> DataFrame:
        return R.workbook_errors(self.records)

    @property
    def ranges(self) -> DataFrame:
        """Range rows of every spec."""
        return R.all_ranges(self.records)

    @cached_property
    def status(self) -> DataFrame:
        """Per drop and spec validity (see ``validation.spec_status``).

        One row per drop and spec, so it is persisted along with the ranges:
        load jobs read it for the quarantine, the counts and every append.
        """
        return self._kept(V.spec_status(self.records))

    @cached_property
    def drop_status(self) -> DataFrame:
        return V.drop_status(self.status)

    def spec_rows(self, spec: LoadSpec, valid_only: bool = True) -> DataFrame:
        """Range rows of one spec; with ``valid_only`` only drops valid for it.

        A drop is valid when its range reads and has no bad row.  Dropping the
        invalid drops is an anti-join against the (small) set of drops with a
        bad row, which adaptive execution broadcasts when it is small enough.
        """
        rows = R.spec_range(self.ranges, spec)
        if not valid_only:
            return rows
        if not spec.int_cols:
            return rows
        bad_drops = rows.filter(F.col("bad_col").isNotNull()).select("drop_id").distinct()
        return rows.join(bad_drops, "drop_id", "left_anti")
