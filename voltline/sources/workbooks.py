"""Reading landed ``.xlsx`` workbooks as ordered sheet rows.

Spark has no spreadsheet source, so files are read with the ``binaryFile``
source and each file's bytes are decoded inside ``mapInPandas`` (an
``.xlsx`` file is a zip archive of XML parts).  Only the requested sheet of
each workbook is decoded; rows keep the sheet's own row numbers, so blank
rows still count when blocks are located by position.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField,
                               StructType, TimestampNTZType)

from voltline.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")
_WHOLE = re.compile(r"^-?\d+\.0+$")

#: What decoding a broken workbook raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, TypeError)

SHEET_ROW_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("sheet", IntegerType(), False),
    StructField("sheet_name", StringType(), True),
    StructField("row_idx", IntegerType(), False),
    StructField("cells", ArrayType(StringType()), False),
    StructField("landed_at", TimestampNTZType(), True),
])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _number_text(v: str) -> str:
    return v.split(".")[0] if _WHOLE.match(v) else v


def decode_workbook(content: bytes, sheet: int = -1):
    """Rows of one sheet (default: the last) of an ``.xlsx`` file.

    Yields ``(sheet_position, sheet_name, row_number, cells)``; cells run
    from column A, empty strings fill gaps, shared and inline strings are
    resolved and whole numbers read as their digits.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in book.iter(f"{_MAIN}sheet")]
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in
                      ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        position = sheet if sheet >= 0 else len(sheets) + sheet
        name, rid = sheets[position]
        target = targets[rid].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(z.read(part))
    for row in root.iter(f"{_MAIN}row"):
        values = {}
        for cell in row.iter(f"{_MAIN}c"):
            ref = _REF.match(cell.get("r", ""))
            col = _column_index(ref.group(1)) if ref else len(values)
            kind = cell.get("t", "n")
            v = cell.find(f"{_MAIN}v")
            if kind == "s":
                text = shared[int(v.text)] if v is not None else ""
            elif kind == "inlineStr":
                is_node = cell.find(f"{_MAIN}is")
                text = _text(is_node) if is_node is not None else ""
            elif v is None or v.text is None:
                text = ""
            elif kind in ("str", "e", "b"):
                text = v.text
            else:
                text = _number_text(v.text)
            values[col] = text
        width = max(values) + 1 if values else 0
        yield position, name, int(row.get("r")), [values.get(i, "") for i in range(width)]


def _decode_batches(batches, sheet: int):
    """A file that is no workbook gives no rows."""
    for pdf in batches:
        out = []
        for path, content, modified in zip(pdf["path"], pdf["content"], pdf["modificationTime"]):
            try:
                rows = list(decode_workbook(bytes(content), sheet))
            except UNREADABLE:
                continue
            out += [(path, *row, modified) for row in rows]
        yield pd.DataFrame(out, columns=[f.name for f in SHEET_ROW_SCHEMA.fields])


def decode_workbooks(files: DataFrame, sheet: int = -1) -> DataFrame:
    """Decode a ``binaryFile`` DataFrame (batch or stream) into sheet rows;
    ``landed_at`` is the file's modification time."""
    ship_package(files.sparkSession)

    def run(batches):
        return _decode_batches(batches, sheet)
    return files.select("path", "content", "modificationTime").mapInPandas(run, SHEET_ROW_SCHEMA)


def read_workbooks(spark: SparkSession, landed, sheet: int = -1) -> DataFrame:
    """Sheet rows of the workbooks in a folder and its subfolders, or in a list of files."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(landed))
    return decode_workbooks(files, sheet)


def scan_workbooks(spark: SparkSession, landing_dir: str, sheet: int = -1) -> DataFrame:
    """Every ``.xlsx`` file under ``landing_dir`` (recursively), read in one
    job: one row per stored row of each workbook's chosen sheet."""
    return read_workbooks(spark, landing_dir, sheet)
