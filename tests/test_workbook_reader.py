"""The .xlsx decoder on a workbook assembled here from its XML parts."""

import io
import os
import tempfile
import zipfile

from voltline.sources.workbooks import decode_workbook, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>'
                   '<sheet name="Deckblatt" sheetId="1" r:id="rId7"/>'
                   '<sheet name="Daten" sheetId="2" r:id="rId3"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PKG}">'
                   '<Relationship Id="rId3" Target="/xl/worksheets/data.xml"/>'
                   '<Relationship Id="rId7" Target="worksheets/cover.xml"/>'
                   '<Relationship Id="rId9" Target="sharedStrings.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>Marken / marques</t></si>'
                   '<si><r><t>Tes</t></r><r><t>la</t></r></si></sst>')
        z.writestr("xl/worksheets/cover.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   '<is><t>decoy</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/data.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="9"><c r="A9" t="s"><v>0</v></c><c r="D9" t="inlineStr"><is><t>Feb</t></is></c></row>'
                   '<row r="10"><c r="A10" t="s"><v>1</v></c><c r="D10"><v>30.0</v></c></row>'
                   '<row r="12"><c r="B12"><v>2.5</v></c><c r="C12" t="b"><v>1</v></c></row>'
                   '<row r="13"/>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_decode_last_sheet():
    rows = list(decode_workbook(_book()))
    assert rows == [
        (1, "Daten", 9, ["Marken / marques", "", "", "Feb"]),
        (1, "Daten", 10, ["Tesla", "", "", "30"]),
        (1, "Daten", 12, ["", "2.5", "1"]),
        (1, "Daten", 13, []),
    ]
    assert list(decode_workbook(_book(), sheet=0)) == [(0, "Deckblatt", 1, ["decoy"])]


def test_scan_reads_a_folder_of_workbooks(spark):
    root = tempfile.mkdtemp(prefix="voltline-books-")
    for name in ("a/2024-01_1.xlsx", "b/2024-02_1.xlsx"):
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as f:
            f.write(_book())
    rows = scan_workbooks(spark, root).collect()
    assert len(rows) == 8
    assert {r.path.rsplit("/", 2)[-2] for r in rows} == {"a", "b"}
    assert all(r.sheet_name == "Daten" and r.landed_at is not None for r in rows)
