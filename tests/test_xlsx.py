import io
import os
import random
import sys
import tracemalloc

import pyarrow as pa
import pytest

from sheetloom.sources import workbooks, xlsx
from sheetloom.sources.xlsx_writer import WorkbookWriter
from workbook_builder import build_workbook, golden_sheets
import xlsx_oracle


def decode_map(content):
    return {name: data for name, pos, data in xlsx.decode(content)}


def test_golden_cells_and_extents():
    sheets = decode_map(build_workbook(golden_sheets()))
    assert list(sheets) == ["discount", "highage", "pro_list", "notes"]
    d = sheets["discount"]
    assert d.n_rows == 7 and d.n_cols == 13
    assert d.rows[4][7] == ("string", "A01", None)
    assert d.rows[5][8] == ("number", "20.9", None)
    assert d.rows[6][8] == ("string", "6", None)
    assert 9 not in d.rows[6]
    assert sheets["pro_list"].rows[7][5] == ("string", "O'Neil & Co", None)


def test_cell_kinds():
    rows = {
        0: {
            0: True,
            1: ("err", "#N/A"),
            2: ("formula", "B1*2", 4),
            3: ("formula", "1+0", None),
            4: ("rich", ["CI", "7023"], "ヨミ"),
            5: ("date", 46079),
            6: ("pct", 0.1296),
            7: ("inline", " 7 "),
        }
    }
    data = decode_map(build_workbook([("s", rows)]))["s"]
    cells = data.rows[0]
    assert cells[0] == ("boolean", "1", None)
    assert cells[1] == ("error", "#N/A", None)
    assert cells[2] == ("number", "4", None)
    assert 3 not in cells and data.formulas[(0, 3)] == "1+0"
    assert cells[4] == ("string", "CI7023", None)
    assert cells[5] == ("datetime", "2026-02-26T00:00:00", "46079")
    assert cells[6] == ("number", "0.1296", None)
    assert cells[7] == ("string", " 7 ", None)


def test_1904_dates_and_lotus_leap_day():
    rows = {0: {0: ("date", 46140), 1: ("date", 59), 2: ("date", 61), 3: ("date", 1.5)}}
    c1904 = decode_map(build_workbook([("s", rows)], date1904=True))["s"].rows[0]
    assert c1904[0][1] == "2030-04-29T00:00:00"
    c1900 = decode_map(build_workbook([("s", rows)]))["s"].rows[0]
    assert c1900[1][1] == "1900-02-28T00:00:00"
    assert c1900[2][1] == "1900-03-01T00:00:00"
    assert c1900[3][1] == "1900-01-01T12:00:00"


def test_cells_without_ref_take_next_position_and_styled_rows_do_not_count():
    rows = {0: {0: "a", 2: ("raw", '<c t="inlineStr"><is><t>next</t></is></c>')}}
    styled = '<row r="9" s="1" customFormat="1"><c r="A9" s="1"/></row>'
    data = decode_map(build_workbook([("s", rows)], extra_rows={"s": styled}))["s"]
    assert data.rows[0][1] == ("string", "next", None)
    assert data.n_rows == 1


def test_sheets_found_through_relationships():
    sheets = [("first", {0: {0: "one"}}), ("second", {0: {0: "two"}}), ("third", {0: {0: "three"}})]
    decoded = decode_map(build_workbook(sheets, reverse_parts=True))
    assert [d.rows[0][0][1] for d in decoded.values()] == ["one", "two", "three"]


def test_corrupt_file_raises():
    content = build_workbook(golden_sheets())
    with pytest.raises(xlsx.WorkbookError):
        xlsx.decode(content[: len(content) // 2])
    with pytest.raises(xlsx.WorkbookError):
        xlsx.decode(b"not a zip at all")


def test_entities_and_cdata():
    raw = '<c r="A1" t="inlineStr"><is><t>A&amp;B &lt;plus&gt;</t></is></c>'
    raw2 = '<c r="B1" t="inlineStr"><is><t><![CDATA[x<y]]></t></is></c>'
    data = decode_map(build_workbook([("s", {0: {0: ("raw", raw), 1: ("raw", raw2)}})]))["s"]
    assert data.rows[0][0][1] == "A&B <plus>"
    assert data.rows[0][1][1] == "x<y"


def test_scanner_matches_element_tree_oracle_on_drops(data_root):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_root, "sf0.001", "workbook_drops.parquet"))
    n = 0
    for content in table.column("content").to_pylist():
        book = xlsx.Workbook(content)
        for _, part in book.sheets:
            data = book._zip.read(part)
            fast = xlsx.parse_sheet(data, book.shared, book.styles.date_styles, book.date1904)
            rows, formulas = xlsx_oracle.parse_sheet_tree(data, book.shared, book.styles.date_styles, book.date1904)
            assert fast.rows == rows
            assert fast.formulas == formulas
            n += 1
    assert n > 0


def random_sheet(seed):
    """Rows with gaps, formulas without a value, blank rows at the end and texts that look like tags."""
    rng = random.Random(seed)
    cell = lambda: rng.choice([1, 2.5, "a <row r='1'> b", ("inline", "x&y"), ("formula", "A1", None), ("date", 45000), True, ("raw", "<c/>"), None])
    rows = {r: {c: cell() for c in sorted(rng.sample(range(12), 5))} for r in sorted(rng.sample(range(400), 200))}
    return rows | {450: {3: ("formula", "A1", None)}}


@pytest.mark.parametrize("piece", [50, 1000, 1 << 20])
def test_large_sheets_decode_piece_by_piece(monkeypatch, piece):
    for seed in range(3):
        content = build_workbook([("s", random_sheet(seed)), ("empty", {}), ("last", {2: {1: 5}})])
        whole = xlsx.decode(content)
        monkeypatch.setattr(xlsx, "PIECE", piece)
        monkeypatch.setattr(xlsx, "LARGE_SHEET", 0)
        pieces = xlsx.decode(content)
        monkeypatch.undo()
        for (_, _, a), (_, _, b) in zip(whole, pieces):
            assert isinstance(b, xlsx.LargeSheet) and (a.n_rows, a.n_cols) == (b.n_rows, b.n_cols)
            used = lambda sheet: [(row, cells or {}, sorted(formulas or [])) for row, cells, formulas in sheet.iter_rows()]
            assert used(a) == used(b)


def test_rows_out_of_order_are_decoded_whole(monkeypatch):
    monkeypatch.setattr(xlsx, "LARGE_SHEET", 0)
    monkeypatch.setattr(xlsx, "PIECE", 20)
    late = '<row r="1"><c r="A1"><v>7</v></c></row>'
    ((_, _, sheet),) = xlsx.decode(build_workbook([("s", {r: {0: r} for r in range(1, 9)})], extra_rows={"s": late}))
    assert sheet.rows[0][0][:2] == ("number", "7") and sheet.n_rows == 9


def test_memory_does_not_grow_with_a_sheet(monkeypatch):
    monkeypatch.setattr(xlsx, "LARGE_SHEET", 1 << 20)
    monkeypatch.setattr(xlsx, "PIECE", 1 << 18)
    peaks = []
    for n_rows in (20_000, 100_000):
        file = io.BytesIO()
        book = WorkbookWriter(file)
        book.start_sheet("long", 1)
        for row in range(n_rows):
            book.add_row(row, [(col, "number", str(row + col), None) for col in range(5)])
        book.close()
        content = file.getvalue()
        tracemalloc.start()
        ((_, _, sheet),) = xlsx.decode(content)
        assert sum(1 for _ in sheet.iter_rows()) == n_rows
        peaks.append(tracemalloc.get_traced_memory()[1] - len(content))
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_a_sheet_is_never_whole_text():
    """Of a sheet that is decoded at once only the cells are kept, not its XML as well."""
    rows = "".join(f'<row r="{r}">' + "".join(f'<c r="{c}{r}"><v>7</v></c>' for c in "ABCDE") + "</row>" for r in range(1, 60_001))
    part = io.BytesIO(f"<worksheet><sheetData>{rows}</sheetData></worksheet>".encode())
    size = part.getbuffer().nbytes
    del rows
    tracemalloc.start()
    data = xlsx.parse_sheet(part, [], set(), False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert data.n_rows == 60_000 and peak < 1.5 * size


@pytest.mark.parametrize("piece", [7, 50, 1 << 20])
def test_sheets_end_where_their_tag_does(monkeypatch, piece):
    monkeypatch.setattr(xlsx, "PIECE", piece)
    rows = '<row r="1"><c r="A1"><v>1</v></c></row><!-- <row r="9"> --><row r="2"><c r="A2" t="inlineStr"><is><t>保費</t></is></c></row>'
    decode = lambda text: xlsx.parse_sheet(text.encode("utf-8-sig"), [], set(), False).rows
    assert decode(f"<worksheet><sheetData>{rows}</sheetData><row r='3'/></worksheet>") == {0: {0: ("number", "1", None)}, 1: {0: ("string", "保費", None)}}
    assert decode(f"<x:worksheet><x:sheetData>{rows}</x:sheetData></x:worksheet>").keys() == {0, 1}
    assert decode("<worksheet><sheetData/></worksheet>") == decode(f"<worksheet><sheetData>{rows}") == {}


def test_plain_cells_take_few_steps_each():
    """A sheet is decoded column by column, not with many lines of Python for each cell."""
    content = build_workbook([("s", {r: {c: r * c for c in range(10)} for r in range(500)})])
    steps = 0

    def count(frame, event, _):
        nonlocal steps
        steps += event == "line"
        return count

    before = sys.gettrace()
    sys.settrace(count)
    try:
        ((_, _, sheet),) = xlsx.decode(content)
    finally:
        sys.settrace(before)
    assert sheet.rows[499][9] == ("number", "4491", None)
    assert steps < 5 * 5000


def test_batches_of_wide_rows_are_cut():
    content = build_workbook([("s", {r: {16383: r} for r in range(100)})])
    files = pa.RecordBatch.from_pydict({"drop_id": [1], "content": [content]})
    batches = list(workbooks._decoder(None, False)(iter([files])))
    assert max(len(batch["cells"].flatten()) for batch in batches) <= 1 << 20
    grid = [row for batch in batches for row in batch.select(["row_idx", "cells"]).to_pylist() if row["row_idx"] is not None]
    assert [(row["row_idx"], row["cells"][-1]["text"], row["cells"][0]) for row in grid] == [(r, str(r), None) for r in range(100)]


def test_inline_texts_are_read_as_plain_cells(monkeypatch):
    scanned, scan = [], xlsx._CellParser._scan
    monkeypatch.setattr(xlsx._CellParser, "_scan", lambda self, text, col: scanned.append(text) or scan(self, text, col))
    cells = '<c r="A1" t="inlineStr"><is><t>a</t></is></c><c r="B1" s="1" t="inlineStr"><is><t xml:space="preserve"> 7</t></is></c><c r="C1" t="inlineStr"><is><t></t></is></c>'
    sheet = lambda row: xlsx.parse_sheet(f'<worksheet><sheetData><row r="1">{row}</row></sheetData></worksheet>'.encode(), [], {1}, False).rows
    plain = {0: ("string", "a", None), 1: ("string", " 7", None), 2: ("string", "", None)}
    assert sheet(cells) == {0: plain} and "<c " not in "".join(scanned)
    # A value has no place in an inline text, nor has a text in a number.
    assert sheet(cells + '<c r="D1" t="inlineStr"><v>5</v></c><c r="E1"><is><t>b</t></is></c>') == {0: plain}
