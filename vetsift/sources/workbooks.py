"""Intake workbooks as ledger rows, and exports as Excel workbooks (XLSX).

Intake workbooks hold the work list, one sheet per country; their cells are a table. Exports are one
single-sheet workbook per city run, written in ``applyInArrow`` with one group per file. Every value is
written as a text cell, so scraped text starting with ``=`` is never evaluated as a formula.
"""

from __future__ import annotations

import io
import os
import re
import sys
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The per-file helpers travel with their tasks, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_BAD_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

LEDGER_COLUMNS = ["City", "State", "Data"]


def _cell_text(text: str) -> str:
    text = text.replace("_x", "_x005F_x")
    return _BAD_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", text)


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _sheet_xml(rows: list[list]) -> str:
    out = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           f'<worksheet xmlns="{_NS["m"]}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            text = escape(_cell_text(str(value)))
            cells.append(f'<c r="{_col_name(c)}{r}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook_bytes(sheets: list[tuple[str, list[list]]]) -> bytes:
    """An XLSX file of named sheets, each a list of rows (the first row is the header)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        entries = "".join(
            f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
            for i, (name, _) in enumerate(sheets, start=1)
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{entries}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
            "</Relationships>",
        )
        for i, (_, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buf.getvalue()


def read_ledger_workbooks(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger rows of the intake workbooks in ``files`` (column ``path``), from the cells of their sheets.

    A sheet's header row names the columns City, State and Data in any order and case; Data may be
    missing. Sheets without a City column and blank rows are left out, and cell text is kept as typed.
    Returns ``source_file``, ``country`` (the sheet's name), ``sheet_pos``, ``row_pos`` (from 0, below the
    header), ``city``, ``state`` and ``data``.
    """
    cells = cells.join(files.select("path"), "path", "left_semi")
    names = F.transform("cells", lambda c: F.lower(F.trim(c)))
    places = [F.array_position(names, n.lower()).cast("int").alias(f"{n.lower()}_at") for n in LEDGER_COLUMNS]
    headers = cells.filter("row_pos = 0").select("path", "sheet_pos", *places).filter("city_at > 0")
    rows = cells.filter("row_pos > 0").filter(F.exists("cells", lambda c: F.coalesce(F.trim(c) != "", F.lit(False))))

    def cell(name: str) -> Column:
        return F.get("cells", F.when(F.col(f"{name}_at") > 0, F.col(f"{name}_at") - 1)).alias(name)

    return rows.join(headers, ["path", "sheet_pos"]).select(
        F.col("path").alias("source_file"), F.col("sheet_name").alias("country"), "sheet_pos",
        (F.col("row_pos") - 1).alias("row_pos"), cell("city"), cell("state"), cell("data"),
    )


def _filesystem(uri: str):
    """A pyarrow filesystem and path for a local path, a ``file:`` URI or a remote URI
    (``hdfs://``, ``s3://``, ``gs://`` ...), so executors can write to the shared folder."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(uri)


def _write_whole(filesystem, target: str, data: bytes) -> None:
    """Write a file under another name first, so that nobody ever reads half of it."""
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    tmp = f"{target}.part-{os.getpid()}"
    with filesystem.open_output_stream(tmp) as fh:
        fh.write(data)
    filesystem.move(tmp, target)


def _write_group(folder: str, name_col: str, sheet_col: str, columns: list[str]):
    def write(table: pa.Table) -> pa.Table:
        filesystem, root = _filesystem(folder)
        rows = sorted(table.to_pylist(), key=lambda r: (r["_row"] is None, r["_row"]))
        sheets: dict[str, list[list]] = {}
        for row in rows:
            if row[sheet_col] is not None:
                sheet = sheets.setdefault(str(row[sheet_col]), [columns])
                if row["_row"] is not None:
                    sheet.append([row[c] for c in columns])
        target = f"{root.rstrip('/')}/{rows[0][name_col]}"
        _write_whole(filesystem, target, workbook_bytes(list(sheets.items())))
        return pa.table({"file": [str(rows[0][name_col])], "path": [target], "rows": [len(rows)]})

    return write


def write_workbooks(rows: DataFrame, folder: str, file_col: str, sheet_col: str, order_col: str,
                    columns: list[str]) -> DataFrame:
    """Write one workbook per value of ``file_col`` (a relative path under ``folder``), one sheet
    per value of ``sheet_col``, rows in ``order_col`` order under a header of ``columns``. Runs
    one task per file; a retried task rewrites the same file. Returns (file, path, rows) per
    file, ``file`` being the value of ``file_col``."""
    df = rows.select(
        F.col(file_col).alias("_file"), F.col(sheet_col).alias("_sheet"), F.col(order_col).alias("_row"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in columns],
    )
    fn = _write_group(folder, "_file", "_sheet", columns)
    return df.groupBy("_file").applyInArrow(fn, "file string, path string, rows long")


def write_cells(cells: DataFrame, folder: str) -> DataFrame:
    """Write whole workbooks from a table of their cells (path, sheet_pos, sheet_name, row_pos, row_id, cells), each to its path
    below ``folder``, one task per file. Blank rows between others are kept. Returns ``path`` and ``written``, the file's place."""

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        filesystem, root = _filesystem(folder)
        path, sheets = str(pdf["path"].iloc[0]), []
        for (_, name), part in pdf.sort_values(["row_pos", "row_id"]).groupby(["sheet_pos", "sheet_name"]):
            rows = []
            for row_pos, row in zip(part["row_pos"], part["cells"]):
                rows += [[]] * (row_pos - len(rows))
                rows.append(list(row))
            sheets.append((str(name), rows))
        target = f"{root.rstrip('/')}/{path.replace('://', '/').lstrip('/')}"
        _write_whole(filesystem, target, workbook_bytes(sheets))
        return pd.DataFrame({"path": [path], "written": [target]})

    return cells.groupBy("path").applyInPandas(write, "path string, written string")
