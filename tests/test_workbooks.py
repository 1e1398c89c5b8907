"""The parallel workbook reader on small workbooks built here.

The workbooks are made up for the test: shared and inline strings, a rich
text run, a boolean, empty cells, a bad number, header case that differs
between files and a column one file lacks.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import types as T

from kipimo.sources.workbooks import column_index, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def _workbook(sheet_rows: str, shared: list[str], sheet_part: str = "worksheets/data.xml") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships {PNS}><Relationship Id="rId7" Type="{REL}" Target="{sheet_part}"/>'
                   f'</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        sst += "<si><r><t>Nai</t></r><r><t>robi</t></r></si>"
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr(f"xl/{sheet_part}", f"<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return buf.getvalue()


SCHEMA = T.StructType([T.StructField("County", T.StringType()), T.StructField("Agents", T.LongType()),
                       T.StructField("Rate_pct", T.DoubleType()), T.StructField("Urban", T.StringType())])


def test_column_index():
    assert [column_index(r) for r in ("A1", "B7", "Z2", "AA3", "AB10")] == [0, 1, 25, 26, 27]


def test_reads_cells_headers_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _workbook(
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="inlineStr"><is><t>Rate_pct</t></is></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>120</v></c><c r="C2"><v>0.25</v></c>'
        '<c r="D2" t="b"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="C3"><v>84.8</v></c></row>'
        '<row r="5"><c r="B5"><v>7.0</v></c><c r="C5" t="inlineStr"><is><t>n/a</t></is></c></row>',
        ["County", "Agents", "Urban", "Mombasa"])
    second = _workbook(
        '<row r="1"><c r="A1" t="inlineStr"><is><t> county </t></is></c>'
        '<c r="B1" t="inlineStr"><is><t>AGENTS</t></is></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>Kisumu</t></is></c><c r="B2"><v>3</v></c></row>',
        [], sheet_part="worksheets/sheet1.xml")
    for name, content in (("a.xlsx", first), ("b.xlsx", second)):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, folder, SCHEMA)
    assert df.columns == ["source_file", "row_position", "County", "Agents", "Rate_pct", "Urban"]
    got = sorted((os.path.basename(r[0]), *r[1:]) for r in df.collect())
    assert got == [
        ("a.xlsx", 1, "Mombasa", 120, 0.25, "true"),
        ("a.xlsx", 2, "Nairobi", None, 84.8, None),
        ("a.xlsx", 4, None, 7, None, None),
        ("b.xlsx", 1, "Kisumu", 3, None, None),
    ]
