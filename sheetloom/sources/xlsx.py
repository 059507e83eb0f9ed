"""Decode one xlsx workbook (a zip of SpreadsheetML parts) into sheet rows.

This module is the per-file codec that Spark tasks run on the bytes of each
dropped workbook.  Besides the standard library it needs only NumPy and PyArrow,
which every executor has, so it can be shipped as-is.  It does no range, type or validation work: it
reports every cell's kind and text, and each sheet's used extent.  Everything
downstream of it is expressed with Spark DataFrame operations.

Cell kinds: ``blank``, ``number``, ``string``, ``boolean``, ``datetime`` and
``error``.  Numbers keep their stored text, booleans are ``1`` or ``0``, and
numbers shown with a date format become ISO 8601 text, with the stored serial
kept in ``raw``.  A formula gives its cached value; one without a cached value
is blank and is listed separately so that it can be reported.
"""

from __future__ import annotations

import codecs
import datetime as _dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa

BLANK = "blank"
NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"
DATETIME = "datetime"
ERROR = "error"
KINDS = (BLANK, NUMBER, STRING, BOOLEAN, DATETIME, ERROR)

_REL_OFFICE_DOC = "/officeDocument"
_REL_WORKSHEET = "/worksheet"
_REL_SHARED_STRINGS = "/sharedStrings"
_REL_STYLES = "/styles"

# Built-in number format ids that display a date or time (ECMA-376 18.8.30).
_BUILTIN_DATE_FORMATS = frozenset(
    list(range(14, 23)) + list(range(27, 37)) + list(range(45, 48)) + list(range(50, 59))
)

_QUOTED_OR_BRACKETED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_CELL_REF = re.compile(r"^\$?([A-Za-z]{1,3})\$?(\d+)$")

_EPOCH_1900 = _dt.datetime(1899, 12, 30)
_EPOCH_1904 = _dt.datetime(1904, 1, 1)


#: Unpacked bytes from which on a sheet's cells are not kept together, and of the pieces in which sheets are read.
LARGE_SHEET = 64 << 20
PIECE = 512 << 10


class WorkbookError(Exception):
    """The bytes do not open as an xlsx workbook."""


def _local(tag: str) -> str:
    """Element name without its namespace."""
    return tag.rsplit("}", 1)[-1]


def _attr(el: ET.Element, name: str) -> str | None:
    """Attribute by local name, whatever its namespace prefix."""
    v = el.get(name)
    if v is not None:
        return v
    for k, val in el.attrib.items():
        if _local(k) == name:
            return val
    return None


def column_index(letters: str) -> int:
    """0-based column index of column letters: A is 0, AA is 26."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    """Column letters of a 0-based column index."""
    out = ""
    n = index + 1
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def is_date_format(fmt_id: int, code: str | None) -> bool:
    """True when a number format shows dates or times."""
    if fmt_id in _BUILTIN_DATE_FORMATS:
        return True
    if not code or code.lower() == "general":
        return False
    section = code.split(";", 1)[0]
    stripped = _QUOTED_OR_BRACKETED.sub("", section)
    return bool(_DATE_TOKENS.search(stripped))


def serial_to_iso(value: float, date1904: bool) -> str | None:
    """ISO 8601 text of a spreadsheet date serial, or None if out of range."""
    if value != value or value < 0 or value > 2958465:
        return None
    if date1904:
        base = _EPOCH_1904
    else:
        # The 1900 system counts a non-existent 1900-02-29 as serial 60.
        base = _EPOCH_1900 if value >= 60 else _EPOCH_1900 + _dt.timedelta(days=1)
    days = int(value)
    seconds = round((value - days) * 86400)
    try:
        stamp = base + _dt.timedelta(days=days, seconds=seconds)
    except OverflowError:
        return None
    return stamp.isoformat(timespec="seconds")


def _rich_text(el: ET.Element) -> str:
    """Text of a shared or inline string: all runs, phonetic runs excluded."""
    parts: list[str] = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return "".join(parts)


def _shared_strings(part: BinaryIO) -> list[str]:
    """All shared strings, each taken out of the XML tree once it is read."""
    strings = []
    for _, el in ET.iterparse(part):
        if _local(el.tag) == "si":
            strings.append(_rich_text(el))
            el.clear()
    return strings


def _read_rels(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationships of a part: id -> (type, absolute target part name)."""
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    try:
        root = ET.fromstring(zf.read(rels_name))
    except KeyError:
        return {}
    out = {}
    for rel in root:
        target = rel.get("Target") or ""
        if rel.get("TargetMode") == "External":
            continue
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = (rel.get("Type") or "", resolved)
    return out


def _find_part(zf: zipfile.ZipFile, name: str) -> str | None:
    """Part name as stored in the zip, matched case-insensitively."""
    names = zf.namelist()
    if name in names:
        return name
    lower = name.lower()
    for n in names:
        if n.lower() == lower:
            return n
    return None


class _Styles:
    """Which cell style indexes show numbers as dates."""

    def __init__(self, xml: bytes | None):
        self.date_styles: set[int] = set()
        if not xml:
            return
        root = ET.fromstring(xml)
        custom: dict[int, str] = {}
        xfs: list[int] = []
        for el in root:
            name = _local(el.tag)
            if name == "numFmts":
                for fmt in el:
                    try:
                        custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode") or ""
                    except (TypeError, ValueError):
                        continue
            elif name == "cellXfs":
                for xf in el:
                    try:
                        xfs.append(int(xf.get("numFmtId") or 0))
                    except ValueError:
                        xfs.append(0)
        for i, fmt_id in enumerate(xfs):
            if is_date_format(fmt_id, custom.get(fmt_id)):
                self.date_styles.add(i)


class SheetData:
    """Decoded cells of one worksheet, as columns; only non-blank cells are kept.

    ``formulas`` maps (row, column) -> formula text for formula cells without a
    cached value.
    """

    def __init__(self):
        self._parts: list[tuple] = []
        self.formulas: dict[tuple[int, int], str] = {}

    def add(self, rows: np.ndarray, cols: np.ndarray, kinds: np.ndarray, texts: pa.Array, raws: pa.Array) -> None:
        """Add cells in the order in which the sheet stores them."""
        self._parts.append((rows, cols, kinds, texts, raws))

    @cached_property
    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Row and column indexes, places in ``KINDS``, texts and raw texts, by row and column.

        Of several cells at one place the last one counts.
        """
        if not self._parts:
            none = np.array([], np.int64)
            return none, none, none, pa.array([], pa.string()), pa.array([], pa.string())
        rows, cols, kinds = (np.concatenate([part[k] for part in self._parts]) for k in range(3))
        texts, raws = (pa.concat_arrays([part[k] for part in self._parts]) for k in (3, 4))
        self._parts = []
        place = (rows << 32) + cols
        if (np.diff(place) > 0).all():
            return rows, cols, kinds, texts, raws
        order = np.argsort(place, kind="stable")
        order = order[np.append(np.diff(place[order]) > 0, True)]
        return rows[order], cols[order], kinds[order], texts.take(pa.array(order)), raws.take(pa.array(order))

    @cached_property
    def rows(self) -> dict[int, dict[int, tuple[str, str | None, str | None]]]:
        """A 0-based row index -> a dict of 0-based column index -> (kind, text, raw)."""
        by_row: dict[int, dict] = {}
        rows, cols, kinds, texts, raws = self.cells
        for row, col, kind, text, raw in zip(rows.tolist(), cols.tolist(), kinds.tolist(), texts.to_pylist(), raws.to_pylist()):
            by_row.setdefault(row, {})[col] = (KINDS[kind], text, raw)
        return by_row

    @property
    def n_rows(self) -> int:
        return int(self.cells[0].max(initial=-1)) + 1

    @property
    def n_cols(self) -> int:
        return int(self.cells[1].max(initial=-1)) + 1

    def formulas_by_row(self) -> dict[int, list[tuple[int, str]]]:
        by_row: dict[int, list] = {}
        for (row, col), text in self.formulas.items():
            by_row.setdefault(row, []).append((col, text))
        return by_row

    @property
    def span(self) -> tuple[int, int]:
        """First and last row with a cell or formula; there is one at least."""
        rows = [*self.cells[0][[0, -1]].tolist()] if len(self.cells[0]) else []
        rows += [row for row, _ in self.formulas]
        return min(rows), max(rows)

    def parts(self) -> Iterator[tuple[SheetData, int, int]]:
        yield self, 0, self.n_rows

    def iter_rows(self) -> Iterator[tuple[int, dict | None, list | None]]:
        """Each row down to the last used one: its index, cells and formulas."""
        return _rows_of(self.parts())


def _rows_of(parts: Iterator[tuple[SheetData, int, int]]) -> Iterator[tuple[int, dict | None, list | None]]:
    for data, start, end in parts:
        by_row = data.formulas_by_row()
        for row in range(start, end):
            yield row, data.rows.get(row), by_row.get(row)


_SHEET_START = re.compile(r"<(?:\w+:)?sheetData\b[^>]*>")
_SHEET_END = re.compile(r"</(?:\w+:)?sheetData>")
_ROW_START = re.compile(r"<(?:\w+:)?row\b")
_ATTR = re.compile(r"([\w:]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)')")
_V = re.compile(r"<(?:\w+:)?v\b[^>]*?(?:/>|>(.*?)</(?:\w+:)?v>)", re.S)
_F = re.compile(r"<(?:\w+:)?f\b[^>]*?(?:/>|>(.*?)</(?:\w+:)?f>)", re.S)
_IS = re.compile(r"<(?:\w+:)?is\b[^>]*?(?:/>|>(.*?)</(?:\w+:)?is>)", re.S)
_PHONETIC = re.compile(r"<(?:\w+:)?rPh\b.*?</(?:\w+:)?rPh>", re.S)
_T = re.compile(r"<(?:\w+:)?t\b[^>]*?(?:/>|>(.*?)</(?:\w+:)?t>)", re.S)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)\]\]>", re.S)


_ENTITY = re.compile(r"&(?:#x([0-9a-fA-F]+)|#([0-9]+)|(amp|lt|gt|quot|apos));")
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def _line_ends(raw: str) -> str:
    return raw.replace("\r\n", "\n").replace("\r", "\n") if "\r" in raw else raw


def _unescape(raw: str) -> str:
    """Text as an XML parser reads it: line ends become one newline, then
    XML's own five entities and character numbers are resolved."""
    raw = _line_ends(raw)
    if "&" not in raw:
        return raw
    return _ENTITY.sub(lambda m: _NAMED[m[3]] if m[3] else chr(int(m[1], 16) if m[1] else int(m[2])), raw)


def _xml_text(raw: str | None) -> str | None:
    """Character data of an element body: entities and CDATA resolved."""
    if raw is None:
        return None
    if "<![CDATA[" in raw:
        return "".join(_xml_text(part) if i % 2 == 0 else _line_ends(part) for i, part in enumerate(_CDATA.split(raw)))
    return _unescape(raw)


def _attrs(text: str) -> dict[str, str]:
    out = {}
    for name, dq, sq in _ATTR.findall(text):
        out[name.rsplit(":", 1)[-1]] = dq if dq or not sq else sq
    return out


def _inline_text(body: str) -> str:
    """Text of an inline string body: all runs, phonetic runs excluded."""
    body = _PHONETIC.sub("", body)
    return "".join(_xml_text(m) or "" for m in _T.findall(body))


# The common shape of a cell element (attributes r, s, t in that order, an
# optional plain formula and an optional value), matched in one step.
_FAST_CELL = re.compile(
    r'<c(?: r="([A-Z]{1,3})([0-9]+)")?(?: s="([0-9]+)")?(?: t="([a-zA-Z]+)")?'
    r"(?:/>|>(?:<f>([^<]*)</f>)?(?:<v>([^<]*)</v>)?</c>)"
)
_SCAN = re.compile(
    _FAST_CELL.pattern
    + r"|<(?:\w+:)?row\b([^>]*?)/?>"
    + r"|<(?:\w+:)?c\b([^>]*?)(?:/>|>(.*?)</(?:\w+:)?c>)",
    re.S,
)
# Most cells: a place and a value that stands for itself, perhaps first in their row.
_PLAIN_CELL = re.compile(
    r'(?:</row>)?(?:<row r="([0-9]+)"[^>]*>)?'
    r'<c r="([A-Z]{1,3})([0-9]+)"(?: s="([0-9]+)")?(?: t="(s|n|b|e|d|str|inlineStr)")?>'
    r'(?:(?<!"inlineStr">)<v>([^<&\r]+)</v>|(?<="inlineStr">)<is><t(?: xml:space="preserve")?>([^<&\r]*)</t></is>)</c>'
)
_KIND_OF_TYPE = {None: 1, "n": 1, "s": 2, "str": 2, "inlineStr": 2, "b": 3, "d": 4, "e": 5}


def _boolean(value: str) -> str:
    return "1" if value.strip() in ("1", "true", "TRUE") else "0"


class _CellParser:
    """Decodes the cells of a sheet, given in one or more pieces of whole rows.

    One regular expression splits the text at the plain cells, whose parts then
    are handled column by column.  That is many times faster in CPython than a
    step for each cell.  What stands between plain cells is scanned element by
    element, with entities and CDATA resolved as XML does.
    """

    def __init__(self, shared: list[str], date_styles: set[int], date1904: bool):
        self.shared, self.date_styles, self.date1904 = shared, date_styles, date1904
        self.data = SheetData()
        self.row_idx = -1

    def feed(self, text: str) -> None:
        if "<!" in text:  # CDATA and comments may hold what looks like a cell
            parts = [text]
        else:
            parts = _PLAIN_CELL.split(text)
        between, tags, letters, digits, styles, types, values, inline = (parts[k::8] for k in range(8))
        del parts
        col_of = {name: column_index(name) for name in set(letters)}
        others, before, done = [], [], 0
        for i in [i for i, rest in enumerate(between) if rest]:
            self._pass_rows(tags, done, i)
            found = self._scan(between[i], col_of[letters[i - 1]] if i else -1)
            others += found
            before += [i] * len(found)
            done = i
        self._pass_rows(tags, done, len(tags))

        rows = np.fromiter(map(int, digits), np.int64, len(digits)) - 1
        cols = np.fromiter(map(col_of.__getitem__, letters), np.int64, len(letters))
        kinds = np.fromiter(map(_KIND_OF_TYPE.__getitem__, types), np.int8, len(types))
        shared = self.shared
        if "inlineStr" in types:
            values = [text if value is None else value for value, text in zip(values, inline)]
        texts = [shared[int(value)] if t == "s" else value for t, value in zip(types, values)]
        raws: list[str | None] = [None] * len(texts)
        for i in np.flatnonzero(kinds == KINDS.index(BOOLEAN)).tolist():
            texts[i] = _boolean(values[i])
        dated = {style for style in set(styles) if style is not None and int(style) in self.date_styles}
        for i in [i for i, style in enumerate(styles) if style in dated] if dated else ():
            if types[i] in (None, "n") and (iso := self._date(values[i])) is not None:
                kinds[i], texts[i], raws[i] = KINDS.index(DATETIME), iso, values[i]
        if others:
            more = list(zip(*others))
            places = np.array(before)
            rows, cols = np.insert(rows, places, more[0]), np.insert(cols, places, more[1])
            kinds = np.insert(kinds, places, [KINDS.index(kind) for kind in more[2]])
            order = np.insert(np.arange(len(texts)), places, np.arange(len(others)) + len(texts))
            texts, raws = (pa.array([*a, *b], pa.string()).take(pa.array(order)) for a, b in ((texts, more[3]), (raws, more[4])))
        if len(rows):
            self.data.add(rows, cols, kinds, pa.array(texts, pa.string()), pa.array(raws, pa.string()))

    def _pass_rows(self, tags: list[str | None], start: int, end: int) -> None:
        """Note the row of the last row tag that belongs to the plain cells from start to end."""
        tag = next((tags[i] for i in range(end - 1, start - 1, -1) if tags[i] is not None), None)
        if tag is not None:
            self.row_idx = int(tag) - 1

    def _date(self, serial: str) -> str | None:
        try:
            return serial_to_iso(float(serial), self.date1904)
        except ValueError:
            return None

    def _scan(self, text: str, col_idx: int) -> list[tuple[int, int, str, str | None, str | None]]:
        """Row, column, kind, text and raw text of any cells; ``col_idx`` is the column before them."""
        found, formulas = [], self.data.formulas
        shared, date_styles = self.shared, self.date_styles
        letters_to_col: dict[str, int] = {}
        row_idx = self.row_idx
        for item in _SCAN.finditer(text):
            letters, digits, style, t, f_text, v, row_attrs, cell_attrs, body = item.groups()
            if row_attrs is not None:
                r = _attrs(row_attrs).get("r")
                row_idx = int(r) - 1 if r and r.isdigit() else row_idx + 1
                col_idx = -1
                continue
            if cell_attrs is not None:
                attrs = _attrs(cell_attrs)
                ref = attrs.get("r")
                cm = _CELL_REF.match(ref) if ref else None
                letters, digits = (cm.group(1).upper(), cm.group(2)) if cm else (None, None)
                style, t = attrs.get("s"), attrs.get("t")
                f_text = v = None
                fast = False
            else:
                fast = True
            if letters:
                col_idx = letters_to_col.get(letters)
                if col_idx is None:
                    col_idx = letters_to_col[letters] = column_index(letters)
                cell_row = int(digits) - 1
            else:
                col_idx += 1
                cell_row = row_idx
            t = t or "n"
            raw = None
            if t == "inlineStr":
                im = _IS.search(body) if body else None
                if im is None:
                    continue
                kind, value = STRING, _inline_text(im.group(1) or "")
            else:
                if fast:
                    has_formula = f_text is not None
                    v = _unescape(v) if v is not None else None
                    f_text = _unescape(f_text) if f_text is not None else None
                else:
                    vm = _V.search(body) if body else None
                    v = _xml_text(vm.group(1)) if vm else None
                    fm = _F.search(body) if body else None
                    has_formula = fm is not None
                    f_text = _xml_text(fm.group(1)) if fm else None
                if v is None or (v == "" and t != "str"):
                    if has_formula:
                        formula = f_text or ""
                        formulas[(cell_row, col_idx)] = formula[1:] if formula.startswith("=") else formula
                    continue
                if t == "s":
                    kind, value = STRING, shared[int(v)]
                elif t == "n":
                    kind, value = NUMBER, v
                    if style is not None and date_styles and int(style) in date_styles:
                        iso = self._date(v)
                        if iso is not None:
                            kind, value, raw = DATETIME, iso, v
                elif t == "str":
                    kind, value = STRING, v
                elif t == "b":
                    kind, value = BOOLEAN, _boolean(v)
                elif t == "e":
                    kind, value = ERROR, v
                elif t == "d":
                    kind, value = DATETIME, v
                else:
                    kind, value = NUMBER, v
            found.append((cell_row, col_idx, kind, value, raw))
        self.row_idx = row_idx
        return found


def _row_pieces(part: BinaryIO) -> Iterator[tuple[str, bool]]:
    """The text between a sheet's row tags, cut where a row begins, and whether it ends there.

    Few cells at once then are Python objects, and the sheet's text is never whole in memory.
    """
    decoder, text, inside, done = codecs.getincrementaldecoder("utf-8-sig")(), "", False, False
    while chunk := part.read(PIECE):
        more = decoder.decode(chunk)
        if done:
            continue  # the rest is read to check it
        known = max(text.rfind("<"), 0)  # a tag may go on in the next piece
        text += more
        if not inside:
            start = _SHEET_START.search(text)
            if start is None:
                continue
            text, known, inside, done = text[start.end() :], 0, True, start.group().endswith("/>")
            if done:
                continue
        if text.find("sheetData>", known) >= 0 and (end := _SHEET_END.search(text, known)):
            yield text[: end.start()], True
            text, done = "", True
        elif "<!" not in text:  # CDATA and comments may hold what looks like a tag
            cut = text.rfind("<row ")
            if cut <= 0:
                cut = max((m.start() for m in _ROW_START.finditer(text)), default=0)
            yield text[:cut], False
            text = text[cut:]
    decoder.decode(b"", True)


def parse_sheet(part: bytes | BinaryIO, shared: list[str], date_styles: set[int], date1904: bool) -> SheetData:
    """Decode the cells of a worksheet part."""
    parser, ended = _CellParser(shared, date_styles, date1904), False
    for text, ended in _row_pieces(io.BytesIO(part) if isinstance(part, bytes) else part):
        parser.feed(text)
    return parser.data if ended else SheetData()


class _UnorderedRows(Exception):
    """A sheet stores a row after one that lies below it."""


class LargeSheet:
    """A worksheet that is unpacked and decoded piece by piece.

    It is read once for its extent and once more for its rows, so that no more
    than a piece of it is ever in memory.
    """

    def __init__(self, open_part: Callable[[], BinaryIO], new_parser: Callable[[], _CellParser]):
        self._open, self._new_parser = open_part, new_parser
        self.n_rows = self.n_cols = 0
        for data in self._decoded():
            self.n_rows, self.n_cols = max(self.n_rows, data.n_rows), max(self.n_cols, data.n_cols)

    def _pieces(self) -> Iterator[str]:
        with self._open() as part:
            for text, _ in _row_pieces(part):
                yield text

    def _decoded(self) -> Iterator[SheetData]:
        parser, last = self._new_parser(), -1
        for piece in self._pieces():
            parser.feed(piece)
            data, parser.data = parser.data, SheetData()
            if len(data.cells[0]) or data.formulas:
                first, end = data.span
                if first <= last:
                    raise _UnorderedRows
                last = end
                yield data

    def parts(self) -> Iterator[tuple[SheetData, int, int]]:
        """The sheet's rows in order: some cells, and from and up to which row they are all."""
        at = 0
        for data in self._decoded():
            end = min(data.span[1] + 1, self.n_rows)
            if end > at:
                yield data, at, end
                at = end

    def iter_rows(self) -> Iterator[tuple[int, dict | None, list | None]]:
        return _rows_of(self.parts())


class Workbook:
    """An opened workbook: its sheets in workbook order, decoded on demand."""

    def __init__(self, content: bytes):
        try:
            self._zip = zipfile.ZipFile(io.BytesIO(content))
            root_rels = _read_rels(self._zip, "")
            wb_part = next(
                (p for typ, p in root_rels.values() if typ.endswith(_REL_OFFICE_DOC)),
                None,
            ) or _find_part(self._zip, "xl/workbook.xml")
            if wb_part is None:
                raise WorkbookError("no workbook part")
            wb_root = ET.fromstring(self._zip.read(wb_part))
            rels = _read_rels(self._zip, wb_part)
            self.date1904 = False
            self.sheets: list[tuple[str, str]] = []
            self.positions: list[int] = []  # chart sheets count, too
            position = 0
            for el in wb_root.iter():
                name = _local(el.tag)
                if name == "workbookPr":
                    self.date1904 = (el.get("date1904") or "").lower() in ("1", "true")
                elif name == "sheet":
                    position += 1
                    rid = _attr(el, "id")
                    typ, part = rels.get(rid, ("", None))
                    if part is None or not typ.endswith(_REL_WORKSHEET):
                        continue
                    self.sheets.append((el.get("name") or "", part))
                    self.positions.append(position)
            shared_part = next((p for typ, p in rels.values() if typ.endswith(_REL_SHARED_STRINGS)), None)
            styles_part = next((p for typ, p in rels.values() if typ.endswith(_REL_STYLES)), None)
            self.shared: list[str] = []
            if shared_part and _find_part(self._zip, shared_part):
                self.shared = _shared_strings(self._zip.open(_find_part(self._zip, shared_part)))
            styles_xml = None
            if styles_part and _find_part(self._zip, styles_part):
                styles_xml = self._zip.read(_find_part(self._zip, styles_part))
            self.styles = _Styles(styles_xml)
        except WorkbookError:
            raise
        except Exception as exc:
            raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc

    def sheet(self, part: str) -> SheetData | LargeSheet:
        known = self.shared, self.styles.date_styles, self.date1904
        try:
            name = _find_part(self._zip, part) or part
            if self._zip.getinfo(name).file_size >= LARGE_SHEET:
                try:
                    return LargeSheet(lambda: self._zip.open(name), lambda: _CellParser(*known))
                except _UnorderedRows:
                    pass
            with self._zip.open(name) as data:
                return parse_sheet(data, *known)
        except Exception as exc:
            self.check(part)  # damaged bytes come first, whatever was made of them
            raise WorkbookError(f"{part}: {type(exc).__name__}: {exc}") from exc

    def check(self, part: str) -> None:
        """Fail if the bytes of a sheet are damaged, without parsing them."""
        try:
            with self._zip.open(_find_part(self._zip, part) or part) as data:
                while data.read(PIECE):
                    pass
        except Exception as exc:
            raise WorkbookError(f"{part}: {type(exc).__name__}: {exc}") from exc


def decode(content: bytes, sheets: frozenset[str] | None = None):
    """Decode a whole workbook.

    Returns ``[(sheet_name, sheet_pos, data or None)]`` in workbook order;
    sheets outside ``sheets`` (when given) are listed with ``None`` data and
    their extent left unknown.  Raises ``WorkbookError`` when the bytes do not
    open as a workbook, a sheet's bytes are damaged, wanted or not, or a wanted
    sheet does not parse.
    """
    book = Workbook(content)
    out = []
    for pos, (name, part) in zip(book.positions, book.sheets):
        data = book.sheet(part) if sheets is None or name in sheets else book.check(part)
        out.append((name, pos, data))
    return out
