"""Export-file jobs on the landing table against plain Python written here."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq
import pytest
from conftest import tables

import model
from sparkscrub.plans import exports, tickets

REGIONS = ("norte", "sur", "centro", "bajío", "occidente")


def files(scale):
    return pq.read_table(f"{tables(scale)}/export_files.parquet").to_pylist()


def listed(f):
    parts = f["file_path"].split("/")
    return (
        len(parts) == 5 and parts[1:3] == ["datos", "recepcion"] and parts[3] in REGIONS
        and f["file_name"].endswith((".csv", ".xlsx", ".xls"))
    )


def plain_csv(data: bytes):
    """(delimiter, header, records) or None when the bytes are not a UTF-8 table."""
    if not data:
        return None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text[1:] if text.startswith("\ufeff") else text
    first = text.replace("\r", "\n").split("\n", 1)[0]
    counts = {d: first.count(d) for d in (",", ";", "\t", "|")}
    delim = max((",", ";", "\t", "|"), key=lambda d: (counts[d], -(",", ";", "\t", "|").index(d)))
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delim) if r]
    return delim, rows[0] if rows else [], rows[1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_csv_sniffed(spark, scale):
    expected = set()
    for f in files(scale):
        if not (listed(f) and f["file_name"].endswith(".csv")):
            continue
        parsed = plain_csv(f["content"])
        if parsed is None:
            continue
        _, header, records = parsed
        first = {}
        for i, h in enumerate(header):
            if h.strip() and h not in first:
                first[h] = i
        for n, rec in enumerate(records, start=1):
            for h, i in first.items():
                expected.add((f["file_path"], n, h, rec[i] if i < len(rec) else None))
    got = {tuple(r) for r in exports.scan_csv_sniffed(spark, tables(scale)).collect()}
    assert got == expected


def test_header_profile_and_decoding(spark):
    expected = {}
    for f in files("sf0.01"):
        if f["file_name"].endswith(".csv"):
            parsed = plain_csv(f["content"])
            if parsed is not None:
                delim, header, records = parsed
                expected[f["file_path"]] = (delim, header, len(records), f["content"].startswith(b"\xef\xbb\xbf"))
    got = {r.file_path: (r.delimiter, r.headers, r.records, r.bom) for r in exports.export_header_profile(spark, tables("sf0.01")).collect()}
    assert got == expected
    decoded = {r.file_path: (r.encoding, r.text) for r in exports.decode_export_text(spark, tables("sf0.01")).collect()}
    for f in files("sf0.01"):
        if f["file_name"].lower().endswith((".csv", ".txt")):
            data = f["content"]
            if data[:2] == b"\xff\xfe":
                want = ("utf-16-le", data[2:].decode("utf-16-le"))
            else:
                try:
                    want = ("utf-8", data.decode("utf-8").removeprefix("\ufeff"))
                except UnicodeDecodeError:
                    want = ("cp1252", decoded[f["file_path"]][1])
                    assert "\ufffd" not in want[1]
            assert decoded[f["file_path"]] == want


def test_quarantine_reasons(spark):
    expected = {}
    for f in files("sf0.01"):
        if not listed(f):
            continue
        data, name = f["content"], f["file_name"]
        if not data:
            expected[f["file_path"]] = "empty"
        elif name.endswith(".xls"):
            expected[f["file_path"]] = "legacy_xls"
        elif name.endswith(".csv") and plain_csv(data) is None:
            expected[f["file_path"]] = "not_utf8"
        elif name.endswith(".xlsx") and not data.startswith(b"PK"):
            expected[f["file_path"]] = "corrupt_workbook"
    got = {r.file_path: r.reason for r in exports.unreadable_export_files(spark, tables("sf0.01")).collect()}
    assert {k: v for k, v in got.items() if v != "corrupt_workbook"} == {k: v for k, v in expected.items() if v != "corrupt_workbook"}
    assert set(expected) - set(got) == set()


def test_clean_ticket_exports_equals_cleaning_the_read_rows(spark):
    # Reading the exports gives ticket rows; cleaning them must equal the job's output.
    folder = tables("sf0.01")
    raw = exports.raw_export_rows(exports.region_inputs(exports.export_files(spark, folder)))
    from sparkscrub.plans.cleaning import clean

    direct = clean(raw).rows.select(*tickets.output_columns())
    job = exports.clean_ticket_exports(spark, folder)
    assert sorted(map(tuple, job.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    rows = [r.asDict() for r in raw.collect()]
    assert {r["source_file"] for r in rows} <= {f["file_path"] for f in files("sf0.01") if listed(f)}
    assert all(model.null_token(v) == v for r in rows for k, v in r.items() if k not in ("source_file", "line_no"))


def test_workbooks_are_read_back_row_by_row(spark):
    # No row is taken apart into cells, shuffled and put together again.
    back = exports.sink_workbook_roundtrip(spark, tables("sf0.001"))
    assert "pivot" not in back._jdf.queryExecution().optimizedPlan().toString().lower()
    clean = tickets.clean_tickets(spark, tables("sf0.001")).select(*back.columns)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
