"""Spreadsheet workbooks (.xlsx) as table rows.

Every workbook in a folder is read by one task (``binaryFile``), its
named sheet is located through the workbook's relationships and parsed row
by row, and each row below the header row becomes a map from header name to cell text. The
columns are then taken from the declared schema (or from the header names
found), so no shuffle is needed. Only the standard library's ``zipfile``
and ``xml.etree`` are used.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.rowmap import map_rows

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}

SHEET_ROW = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("values", T.MapType(T.StringType(), T.StringType())),
])

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iterfind("m:sheets/m:sheet", NS):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{NS['r']}}}id")
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("pr:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.iterfind("m:si", NS)]


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{NS['m']}}}t"))
    v = cell.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def _sheet_rows(source, strings: list[str]) -> Iterator[tuple[int, dict]]:
    """Number and cell texts by column of every row of a sheet; each row's elements are dropped once read."""
    open_tags = []
    for event, node in ElementTree.iterparse(source, ("start", "end")):
        if event == "start":
            open_tags.append(node)
            continue
        open_tags.pop()
        if len(open_tags) == 2 and node.tag == f"{{{NS['m']}}}row" and open_tags[1].tag == f"{{{NS['m']}}}sheetData":
            yield int(node.get("r")), {_column_index(c.get("r")): _cell_text(c, strings) for c in node.iterfind("m:c", NS)}
            open_tags[1].clear()


def read_sheet(content: bytes, sheet: str) -> Iterator[tuple[int, dict]]:
    """Rows under the header row of ``sheet``, as (row number, {header: text}).

    Blank header cells name no column; a workbook without the sheet gives nothing.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            return
        strings = _shared_strings(zf)
        with zf.open(part) as source:
            rows = sorted(_sheet_rows(source, strings), key=lambda r: r[0])
    if not rows:
        return
    header = {i: (name or "").strip() for i, name in rows[0][1].items()}
    for number, cells in rows[1:]:
        yield number, {header[i]: v for i, v in cells.items() if header.get(i)}


def _rows_of(sheet: str):
    def run(row: dict) -> Iterator[dict]:
        for number, values in read_sheet(row["content"], sheet):
            yield {"path": row["path"], "row_no": number, "values": values}

    return run


def ingest_workbooks(spark: SparkSession, folder: str, sheet: str,
                     schema: T.StructType | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """One named sheet of every workbook in ``folder`` as rows; first row is the header.

    With ``schema`` the declared columns are cast to their types (absent
    ones are null); otherwise every header name found becomes a text
    column. ``path`` and ``row_no`` say where each row came from.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    rows = map_rows(files, _rows_of(sheet), ["path", "content"], SHEET_ROW)
    if schema is None:
        names = sorted(r["k"] for r in rows.select(F.explode(F.map_keys("values")).alias("k"))
                       .distinct().collect())
        fields = [T.StructField(n, T.StringType()) for n in names]
    else:
        fields = list(schema.fields)
    cols = [F.col("values")[f.name].try_cast(f.dataType).alias(f.name) for f in fields]
    return rows.select("path", "row_no", *cols)
