"""A saved scan must give the range jobs exactly what decoding gives them."""

import os
import re

import pytest

from sheetloom.operators import validation as V
from sheetloom.plans import exports
from sheetloom.plans.context import Workbooks
from sheetloom.plans.jobs import load_report_from_saved_scan


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_saved_scan_reproduces_report_and_ranges(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    decoded = Workbooks.from_tables(spark, tables)
    exports.save_scan(decoded, f"{scratch}/scan")
    saved = Workbooks.from_saved_scan(spark, f"{scratch}/scan", tables)

    assert same_rows(decoded.files, saved.files)
    assert same_rows(decoded.grid, saved.grid)
    assert same_rows(decoded.ranges, saved.ranges)
    assert same_rows(
        V.load_report(decoded.status),
        load_report_from_saved_scan(spark, f"{scratch}/scan", tables),
    )
    decoded.close()


def test_saved_scan_rerun_replaces(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    wb = Workbooks.from_tables(spark, tables)
    exports.save_scan(wb, f"{scratch}/scan")
    exports.save_scan(wb, f"{scratch}/scan")
    saved = Workbooks.from_saved_scan(spark, f"{scratch}/scan", tables)
    assert saved.files.count() == wb.files.count()
    assert saved.grid.count() == wb.grid.count()
    wb.close()


def test_saved_grid_prunes_to_the_range_sheet(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    wb = Workbooks.from_tables(spark, tables)
    exports.save_scan(wb, f"{scratch}/scan")
    saved = Workbooks.from_saved_scan(spark, f"{scratch}/scan", tables)
    plan = saved.spec_rows(saved.spec("highage"))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet [^\n]*", plan)
    grid_scans = [s for s in scans if "/scan]" in s]
    assert grid_scans
    assert all(re.search(r"PartitionFilters: \[[^\]]*highage", s) for s in grid_scans)
    wb.close()
