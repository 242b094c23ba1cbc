"""File sources and sinks on files the tests build (all content made up)."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from sparkscrub.sinks.csv_out import read_csv, write_csv

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def hand_written_xlsx() -> bytes:
    """A two-sheet workbook written by hand: shared and inline strings, a
    date-styled number, a boolean, a sparse row and a header-only sheet."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="Tickets" sheetId="1" r:id="rId1"/><sheet name="Resumen" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/><Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>ID</t></si><si><t>Fecha de creación</t></si><si><r><t>Abi</t></r><r><t>erto</t></r></si><si><t>Estado</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>3</v></c><c r="D1" t="inlineStr"><is><t>Flag</t></is></c></row>'
                   '<row r="2"><c r="A2"><v>7</v></c><c r="B2" s="1"><v>45863.5521</v></c><c r="C2" t="s"><v>2</v></c><c r="D2" t="b"><v>1</v></c></row>'
                   '<row r="4"><c r="A4"><v>12.5</v></c><c r="C4" t="inlineStr"><is><t>_x0009_tab</t></is></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Total</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def _landing(spark):
    made = {
        "/in/n/a.csv": "ID,Estado\n007,Abierto\n".encode(),
        "/in/n/b.csv": "\ufeffEstado;ID\nCerrado;7\n".encode("utf-8"),
        "/in/s/c.csv": "Estado\tID\r\n\"En\nespera\"\t9".encode(),
        "/in/s/u16.csv": "ID\n1\n".encode("utf-16"),
        "/in/s/empty.csv": b"",
        "/in/s/old.xls": b"\xd0\xcf\x11\xe0",
        "/in/s/book.xlsx": hand_written_xlsx(),
        "/in/s/sub/deep.csv": b"ID\n5\n",
        "/in/s/skip.CSV": b"ID\n6\n",
    }
    rows = [(p, p.rsplit("/", 1)[1], len(c), dt.datetime(2025, 1, 1), bytearray(c)) for p, c in made.items()]
    return spark.createDataFrame(rows, "file_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, content binary")


def test_csv_sink_round_trip(spark, scratch_dir):
    rows = [("f", 1, "a;b", None), ("f", 2, 'q"x', ""), ("f", 3, "line\r\nbreak", "  "), ("f", 4, " e ", "\\")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, v string, w string")
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
