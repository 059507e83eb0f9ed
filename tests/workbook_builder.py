"""Write small xlsx workbooks from hand-written SpreadsheetML for tests.

Cell values:
  None                      no cell
  int / float               number cell
  str                       shared string
  bool                      boolean cell
  ("inline", text)          inline string
  ("rich", [run, ...], ph)  shared rich-text string with a phonetic run ``ph``
  ("err", code)             error cell
  ("formula", f, cached)    formula; cached None means no stored value
  ("date", serial)          number shown with a date format
  ("pct", number)           number shown as a percentage
  ("raw", xml)              a <c> element written as given
  ("noref", value)          the value without an ``r`` attribute
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

from sheetloom.sources.xlsx import column_letters

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
STYLES = (
    f'<styleSheet xmlns="{NS}"><numFmts count="1"><numFmt numFmtId="164" formatCode="0.00%"/></numFmts>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>'
    '<xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


class _Strings:
    def __init__(self):
        self.items: list[str] = []

    def add(self, xml: str) -> int:
        self.items.append(xml)
        return len(self.items) - 1


def _cell(ref: str | None, value, strings: _Strings) -> str:
    r = f' r="{ref}"' if ref else ""
    if isinstance(value, tuple) and value[0] == "noref":
        return _cell(None, value[1], strings)
    if isinstance(value, bool):
        return f'<c{r} t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f"<c{r}><v>{value!r}</v></c>"
    if isinstance(value, str):
        i = strings.add(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f'<c{r} t="s"><v>{i}</v></c>'
    kind = value[0]
    if kind == "inline":
        return f'<c{r} t="inlineStr"><is><t xml:space="preserve">{escape(value[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><rPr><b/></rPr><t>{escape(t)}</t></r>" for t in value[1])
        i = strings.add(f'<si>{runs}<rPh sb="0" eb="1"><t>{escape(value[2])}</t></rPh></si>')
        return f'<c{r} t="s"><v>{i}</v></c>'
    if kind == "err":
        return f'<c{r} t="e"><v>{escape(value[1])}</v></c>'
    if kind == "formula":
        cached = "" if value[2] is None else f"<v>{value[2]}</v>"
        return f"<c{r}><f>{escape(value[1])}</f>{cached}</c>"
    if kind == "date":
        return f'<c{r} s="1"><v>{value[1]}</v></c>'
    if kind == "pct":
        return f'<c{r} s="2"><v>{value[1]}</v></c>'
    if kind == "raw":
        return value[1]
    raise ValueError(value)


def sheet_xml(rows: dict[int, dict[int, object]], strings: _Strings, dimension: str = "A1", extra_rows: str = "") -> str:
    body = []
    for r in sorted(rows):
        cells = "".join(
            _cell(f"{column_letters(c)}{r + 1}", v, strings) for c, v in sorted(rows[r].items()) if v is not None
        )
        body.append(f'<row r="{r + 1}">{cells}</row>')
    return (
        f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><dimension ref="{dimension}"/>'
        f"<sheetData>{''.join(body)}{extra_rows}</sheetData></worksheet>"
    )


def build_workbook(sheets: list[tuple[str, dict]], date1904: bool = False, reverse_parts: bool = False, extra_rows=None) -> bytes:
    """xlsx bytes with the given sheets, in order.

    With ``reverse_parts`` the worksheet part numbers run opposite to sheet
    order, so sheets must be found through the relationships.
    """
    strings = _Strings()
    n = len(sheets)
    parts = []
    for i, (name, rows) in enumerate(sheets):
        number = n - i if reverse_parts else i + 1
        extra = (extra_rows or {}).get(name, "")
        parts.append((name, f"worksheets/sheet{number}.xml", sheet_xml(rows, strings, extra_rows=extra)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="xml" ContentType="application/xml"/></Types>',
        )
        z.writestr(
            "_rels/.rels",
            f'<Relationships xmlns="{PKG_NS}"><Relationship Id="rId1" '
            f'Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        sheet_els = "".join(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _, _) in enumerate(parts))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL_NS}">{pr}<sheets>{sheet_els}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL_NS}/worksheet" Target="{target}"/>' for i, (_, target, _) in enumerate(parts)
        )
        rels += f'<Relationship Id="rId{n + 1}" Type="{REL_NS}/styles" Target="styles.xml"/>'
        rels += f'<Relationship Id="rId{n + 2}" Type="{REL_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG_NS}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        for _, target, xml in parts:
            z.writestr(f"xl/{target}", xml)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{"".join(strings.items)}</sst>')
    return buf.getvalue()


def golden_sheets() -> list[tuple[str, dict]]:
    """The three ranges with decoys around them, plus a sheet to ignore.

    Product codes and values are invented for the tests.
    """
    discount = {
        0: {0: "Discount table"},
        3: {0: "decoy", 7: "code", 8: "term", 9: "rate", 10: "from", 11: "to"},
        4: {0: 5, 7: "A01", 8: 10, 9: 0.015, 10: 100, 11: 499, 12: "decoy"},
        5: {0: 6, 7: "A01", 8: 20.9, 9: 0.02, 10: 500.5, 11: 3000000000},
        6: {0: "decoy", 7: "商品乙", 8: ("inline", "6"), 10: -2.9, 11: 0, 12: "decoy"},
    }
    highage = {
        0: {0: "Age limits"},
        3: {4: "code", 5: "term", 6: "age"},
        4: {0: "decoy", 4: "A01", 5: 10, 6: 70},
        5: {0: "decoy", 4: "商品乙", 5: 20, 6: 64.9, 7: "decoy"},
    }
    pro_list = {
        0: {0: "Products"},
        4: {5: "name"},
        5: {0: 6, 5: "A01"},
        6: {0: 7, 5: "A01"},
        7: {0: 8, 5: "O'Neil & Co"},
    }
    notes = {0: {0: "notes"}, 1: {0: "ignored"}}
    return [("discount", discount), ("highage", highage), ("pro_list", pro_list), ("notes", notes)]
