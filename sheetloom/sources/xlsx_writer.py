"""Write xlsx workbooks cell by cell, in memory that does not grow with them.

The counterpart of ``sheetloom.sources.xlsx``: a cell is its kind, text and raw
value, and reads back with the same ones.  The same cells always give the same
bytes, so a task that runs twice writes the same file.  Formats other than dates
are not kept.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

from sheetloom.sources import xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/package/2006/relationships"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"

#: Rows and columns that a sheet can have.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

#: Characters that XML cannot hold at all; they become question marks.
_NOT_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")
_DATE_STYLE = 1


def _text(value: str) -> str:
    return escape(_NOT_XML.sub("?", value), {"\r": "&#13;"})


class WorkbookWriter:
    """A workbook under construction; sheets are written one after another."""

    def __init__(self, file: BinaryIO) -> None:
        self._zip = zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1)
        self._sheets: list[tuple[int, str]] = []
        self._sheet = None
        self.date1904 = False

    def start_sheet(self, name: str, position: int) -> None:
        """Begin a sheet; ``position`` tells its place among the sheets."""
        self._end_sheet()
        self._sheets.append((position, name))
        part = zipfile.ZipInfo(f"xl/worksheets/sheet{len(self._sheets)}.xml")
        part.compress_type = zipfile.ZIP_DEFLATED
        self._sheet = self._zip.open(part, "w", force_zip64=True)
        self._sheet.write(f'<worksheet xmlns="{MAIN}"><sheetData>'.encode())

    def add_row(self, row_idx: int, cells: Iterable[tuple[int, str, str | None, str | None]]) -> None:
        """Add a row (0-based, in ascending order) of (column, kind, text, raw)."""
        number = row_idx + 1
        body = "".join(self._cell(f"{xlsx.column_letters(col)}{number}", kind, text or "", raw) for col, kind, text, raw in cells)
        if body:
            self._sheet.write(f'<row r="{number}">{body}</row>'.encode())

    def _cell(self, ref: str, kind: str, text: str, raw: str | None) -> str:
        if kind == xlsx.STRING:
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(text)}</t></is></c>'
        if kind == xlsx.NUMBER:
            return f'<c r="{ref}"><v>{_text(text)}</v></c>'
        if kind == xlsx.DATETIME and raw is not None:
            # The text tells from which day the workbook counts its dates.
            self.date1904 |= xlsx.serial_to_iso(float(raw), False) != text
            return f'<c r="{ref}" s="{_DATE_STYLE}"><v>{_text(raw)}</v></c>'
        letter = {xlsx.BOOLEAN: "b", xlsx.ERROR: "e", xlsx.DATETIME: "d"}.get(kind)
        return f'<c r="{ref}" t="{letter}"><v>{_text(text)}</v></c>' if letter else ""

    def _end_sheet(self) -> None:
        if self._sheet is not None:
            self._sheet.write(b"</sheetData></worksheet>")
            self._sheet.close()
            self._sheet = None

    def close(self) -> None:
        """End the last sheet and write the parts that list and style the sheets."""
        self._end_sheet()
        numbers = range(1, len(self._sheets) + 1)
        sheets = "".join(
            f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>' for (_, name), n in sorted(zip(self._sheets, numbers))
        )
        relation = lambda n, kind, target: f'<Relationship Id="rId{n}" Type="{OFFICE}/{kind}" Target="{target}"/>'
        override = lambda part, kind: f'<Override PartName="/xl/{part}.xml" ContentType="{TYPES}.{kind}+xml"/>'
        parts = {
            "[Content_Types].xml": (
                '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                f'{override("workbook", "sheet.main")}{override("styles", "styles")}'
                f'{"".join(override(f"worksheets/sheet{n}", "worksheet") for n in numbers)}</Types>'
            ),
            "_rels/.rels": f'<Relationships xmlns="{RELATIONS}">{relation(1, "officeDocument", "xl/workbook.xml")}</Relationships>',
            "xl/workbook.xml": (
                f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><workbookPr date1904="{int(self.date1904)}"/><sheets>{sheets}</sheets></workbook>'
            ),
            "xl/_rels/workbook.xml.rels": (
                f'<Relationships xmlns="{RELATIONS}">{"".join(relation(n, "worksheet", f"worksheets/sheet{n}.xml") for n in numbers)}'
                f'{relation(len(numbers) + 1, "styles", "styles.xml")}</Relationships>'
            ),
            "xl/styles.xml": (
                f'<styleSheet xmlns="{MAIN}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
                '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
            ),
        }
        for name, xml in parts.items():
            self._zip.writestr(zipfile.ZipInfo(name), '<?xml version="1.0" encoding="UTF-8"?>' + xml)
        self._zip.close()
