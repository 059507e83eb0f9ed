"""Element-by-element worksheet decoder used as a brute-force oracle.

It walks the worksheet XML with ElementTree, independently of the regular
expression scanner in ``sheetloom.sources.xlsx``, and must give the same cells.
"""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET

from sheetloom.sources import xlsx


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _runs(el):
    parts = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts.extend(sub.text or "" for sub in child if _local(sub.tag) == "t")
    return "".join(parts)


def parse_sheet_tree(data, shared, date_styles, date1904):
    rows, formulas = {}, {}
    row_idx, col_idx = -1, -1
    for event, el in ET.iterparse(io.BytesIO(data), events=("start", "end")):
        name = _local(el.tag)
        if event == "start":
            if name == "row":
                r = el.get("r")
                row_idx = int(r) - 1 if r else row_idx + 1
                col_idx = -1
            continue
        if name != "c":
            continue
        ref = el.get("r")
        if ref:
            letters = "".join(ch for ch in ref if ch.isalpha())
            col_idx = xlsx.column_index(letters)
            cell_row = int("".join(ch for ch in ref if ch.isdigit())) - 1
        else:
            col_idx += 1
            cell_row = row_idx
        t = el.get("t") or "n"
        kids = {_local(k.tag): k for k in el}
        raw = None
        if t == "inlineStr":
            if "is" not in kids:
                continue
            kind, value = xlsx.STRING, _runs(kids["is"])
        else:
            v = kids["v"].text if "v" in kids else None
            if not v and t != "str" or v is None:
                if "f" in kids:
                    f = kids["f"].text or ""
                    formulas[(cell_row, col_idx)] = f[1:] if f.startswith("=") else f
                continue
            if t == "s":
                kind, value = xlsx.STRING, shared[int(v)]
            elif t == "str":
                kind, value = xlsx.STRING, v
            elif t == "b":
                kind, value = xlsx.BOOLEAN, "1" if v.strip() in ("1", "true", "TRUE") else "0"
            elif t == "e":
                kind, value = xlsx.ERROR, v
            elif t == "d":
                kind, value = xlsx.DATETIME, v
            else:
                kind, value = xlsx.NUMBER, v
                s = el.get("s")
                if s is not None and int(s) in date_styles:
                    iso = xlsx.serial_to_iso(float(v), date1904)
                    if iso is not None:
                        kind, value, raw = xlsx.DATETIME, iso, v
        rows.setdefault(cell_row, {})[col_idx] = (kind, value, raw)
    return rows, formulas
