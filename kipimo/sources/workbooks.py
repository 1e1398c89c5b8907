"""Parallel ingest of spreadsheet workbooks (Office Open XML, ``.xlsx``).

Workbooks come as rows with a name and the file's bytes, from a table or from a
folder read with Spark's ``binaryFile`` source. Each executor parses its files'
first worksheet with the standard library (``zipfile`` and a streaming XML
parse): the first row is the header, every later row becomes one output row
tagged with its file and its position under the header. Cells arrive as text and
are cast to the requested schema on the JVM side, so a malformed cell becomes
NULL instead of failing the read. Numbers in cells with a date format are days
and are read as dates and times. A file that can't be opened gives one row that
says why.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kipimo.session import ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
FILES_PER_TASK = 200
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


# Number formats for dates and times that need no definition in the file.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}
DAMAGED = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, NotImplementedError)


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``B7`` or ``AA3``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - ord("A") + 1)
    return n - 1


def _text_of(elem: ElementTree.Element) -> str:
    """All ``<t>`` text below an element (rich text runs are concatenated)."""
    return "".join(t.text or "" for t in elem.iter(f"{MAIN_NS}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    """The part holding the workbook's first worksheet."""
    names = set(book.namelist())
    try:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = next(workbook.iter(f"{MAIN_NS}sheet"))
        rel_id = first.get(f"{REL_NS}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target))
                if path in names:
                    return path
    except (KeyError, StopIteration, ElementTree.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """The cell styles whose number format shows a date or a time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    dates = {str(i) for i in DATE_FORMATS}
    for fmt in root.iter(f"{MAIN_NS}numFmt"):
        shown = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        if re.search("[dmyhs]", shown, re.IGNORECASE) and shown.lower() != "general":
            dates.add(fmt.get("numFmtId", ""))
    styles = root.find(f"{MAIN_NS}cellXfs")
    return {str(i) for i, style in enumerate(styles if styles is not None else []) if style.get("numFmtId") in dates}


def _first_day(book: zipfile.ZipFile) -> datetime:
    """Day 0 of the workbook's dates."""
    later = "xl/workbook.xml" in book.namelist() and any(
        p.get("date1904") in ("1", "true") for p in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN_NS}workbookPr"))
    return datetime(1904, 1, 1) if later else datetime(1899, 12, 30)


def _cell_value(cell: ElementTree.Element, shared: list[str], dates: set[str], day_0: datetime) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{MAIN_NS}is")
        return _text_of(inline) if inline is not None else None
    v = cell.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text.strip() == "1" else "false"
    if kind == "n" and cell.get("s") in dates:
        return str(day_0 + timedelta(seconds=round(float(v.text) * 86_400)))
    return v.text


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(worksheet row number, cell texts by column) of a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared, dates, day_0 = _shared_strings(book), _date_styles(book), _first_day(book)
        with book.open(_first_sheet_path(book)) as sheet:
            for _, elem in ElementTree.iterparse(sheet, events=("end",)):
                if elem.tag != f"{MAIN_NS}row":
                    continue
                values: list[str | None] = []
                for pos, cell in enumerate(elem.iter(f"{MAIN_NS}c")):
                    col = column_index(cell.get("r", "")) if cell.get("r") else pos
                    if col >= len(values):
                        values.extend([None] * (col + 1 - len(values)))
                    values[col] = _cell_value(cell, shared, dates, day_0)
                yield int(elem.get("r", "0")), values
                elem.clear()


def _header_positions(header: list[str | None], wanted: list[str]) -> list[int | None]:
    """Where each wanted column sits in a header: exact name first, then ignoring case and spaces."""
    exact = {h: i for i, h in enumerate(header) if h is not None}
    loose = {h.strip().lower(): i for i, h in enumerate(header) if h is not None}
    return [exact.get(w, loose.get(w.strip().lower())) for w in wanted]


def _parse_files(wanted: list[str]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, problem = [], None
                try:
                    header_row, positions = None, None
                    for row_no, values in sheet_rows(content) if content else ():
                        if positions is None:
                            header_row, positions = row_no, _header_positions(values, wanted)
                        elif any(v is not None for v in values):
                            rows.append((path, row_no - header_row, None, *[
                                values[pos] if pos is not None and pos < len(values) else None for pos in positions]))
                    if positions is None:
                        problem = "the file is empty" if content else "the file is missing"
                except DAMAGED as error:
                    rows, problem = [], f"the file can't be opened: {error}"
                if problem:
                    rows = [(path, None, problem, *[None] * len(wanted))]
                if rows:
                    frame = pd.DataFrame(rows, columns=["source_file", "row_position", "problem", *[f"_c{i}" for i in range(len(wanted))]])
                    yield frame.astype({"row_position": "Int64"})
    return parse


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Cell text to a typed value; text that does not parse becomes NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        whole = F.coalesce(text.try_cast("long"), text.try_cast("decimal(38,9)").cast("long"))
        return whole.cast(dtype)
    return text.try_cast(dtype)


def parse_workbooks(files: DataFrame, schema: T.StructType, name_col: str = "path", content_col: str = "content") -> DataFrame:
    """The rows of each workbook's first tab as ``schema``, with ``source_file``, ``row_position`` and ``problem``.

    Files are dealt out to all cores; a workbook is a single zip archive, so one
    file is never split across tasks. Columns are matched to header cells by name
    (exactly, else ignoring case and surrounding spaces); a column a file lacks is
    NULL. ``row_position`` is the row's offset below the header (1 for the first
    data row); empty rows are left out. A missing, damaged or empty file has one
    row with a ``problem`` and no position, and none of its other rows is given.
    """
    spark = files.sparkSession
    ship_package(spark)
    wanted = [f.name for f in schema.fields]
    given = files.select(F.col(name_col).alias("path"), F.col(content_col).alias("content")).repartition(
        max(spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK))
    text_schema = ", ".join(["source_file string", "row_position bigint", "problem string",
                             *[f"_c{i} string" for i in range(len(wanted))]])
    cells = given.mapInPandas(_parse_files(wanted), text_schema)
    return cells.select("source_file", "row_position", "problem",
                        *[_typed(F.col(f"_c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   glob: str = "*.xlsx") -> DataFrame:
    """The rows of every readable workbook under ``path``, as ``parse_workbooks`` gives them.

    To learn which files are damaged, call ``parse_workbooks`` on the files.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                  .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return parse_workbooks(files, schema).where("problem is null").drop("problem")
