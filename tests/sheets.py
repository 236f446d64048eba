"""A small XLSX reader, to look into workbooks that the tests had written."""

import io
import re
import xml.etree.ElementTree as ET
import zipfile

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _unescape_cell(text: str) -> str:
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m.group(1), 16)), text)


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def read_sheets(data: bytes) -> list[tuple[str, list[list]]]:
    """Sheets of an XLSX file as (name, rows); cell text is kept as written (``NA`` stays)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rels = {
            r.get("Id"): r.get("Target")
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        }
        out = []
        for sheet in ET.fromstring(z.read("xl/workbook.xml")).find("m:sheets", _NS):
            target = rels[sheet.get(_REL)].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            rows = []
            for row in ET.fromstring(z.read(path)).iter(f"{{{_NS['m']}}}row"):
                values = {}
                for c in row.findall("m:c", _NS):
                    kind, ref = c.get("t"), c.get("r", "")
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        raw = v.text if v is not None else None
                        value = shared[int(raw)] if kind == "s" and raw is not None else raw
                    if value is not None:
                        values[_col_index(ref) if ref else len(values)] = _unescape_cell(value)
                width = max(values) + 1 if values else 0
                rows.append([values.get(i) for i in range(width)])
            out.append((sheet.get("name"), rows))
        return out
