"""Reading a folder of spreadsheet workbooks (.xlsx), first sheet of each.

Spark has no workbook source, so each file is read whole with the
``binaryFile`` source and parsed inside the task with the standard library
(``zipfile`` and ``xml.etree``): the work spreads by file, and no workbook
passes through the driver.  A delivery may come as several workbooks of one
name in different subfolders.  The first row of the first
sheet names the columns.  Cells are returned as text; an absent cell is NULL.
Shared strings, inline strings, numbers, booleans and date serials (cells
whose number format is a date) are understood.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
SALES_COLUMNS = ["date", "store_id", "item_id", "sales"]


def _text(el) -> str:
    """Concatenated text of an element's <t> descendants (rich text runs included)."""
    return "".join(t.text or "" for t in el.iter(_M + "t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmy]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_value(c, shared: list[str], date_styles: set[int]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        el = c.find("m:is", _NS)
        return _text(el) if el is not None else ""
    v = c.find("m:v", _NS)
    raw = v.text if v is not None and v.text is not None else None
    if raw is None:
        return None
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind == "n" and int(c.get("s", "0")) in date_styles:
        day = _EXCEL_EPOCH + dt.timedelta(days=float(raw))
        return day.date().isoformat() if day.time() == dt.time(0) else day.isoformat(sep=" ")
    if kind == "n" and re.fullmatch(r"-?\d+\.0+", raw):
        return raw.split(".")[0]
    return raw


def first_sheet_rows(content: bytes) -> tuple[list[str], list[list]]:
    """Header and data rows (cell text or None) of a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        styles = _date_styles(z)
        rows: list[list] = []
        with z.open(_first_sheet_path(z)) as sheet:
            for _, el in ET.iterparse(sheet):
                if el.tag != _M + "row":
                    continue
                cells: dict[int, object] = {}
                for pos, c in enumerate(el.findall("m:c", _NS)):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else pos
                    cells[idx] = _cell_value(c, shared, styles)
                width = max(cells) + 1 if cells else 0
                rows.append([cells.get(i) for i in range(width)])
                el.clear()
    if not rows:
        return [], []
    header = [str(h).strip() if h is not None else "" for h in rows[0]]
    return header, rows[1:]


def read_sales_workbooks(spark: SparkSession, folder: str, columns: list[str] = SALES_COLUMNS,
                         extension: str = ".xlsx") -> DataFrame:
    """One row per data row of every workbook's first sheet in ``folder`` and below, cells as text, plus ``source_file``.

    ``source_file`` is the workbook's file name without the workbook extension.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{extension}").option("recursiveFileLookup", True).load(folder)
    wanted = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                header, rows = first_sheet_rows(bytes(content))
                pos = {name: i for i, name in enumerate(header)}
                name = posixpath.basename(path)
                if name.endswith(extension):
                    name = name[: -len(extension)]
                out = {c: [r[pos[c]] if c in pos and pos[c] < len(r) else None for r in rows] for c in wanted}
                out["source_file"] = [name] * len(rows)
                yield pd.DataFrame(out, columns=[*wanted, "source_file"], dtype=object)

    schema = ", ".join(f"`{c}` string" for c in [*wanted, "source_file"])
    # The scan gives a task at most maxPartitionBytes of files, each counted with its opening cost,
    # so tasks stay equally large however many workbooks there are.
    return files.select("path", "content").mapInPandas(parse, schema)
