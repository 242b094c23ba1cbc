"""Follow-up reports against plain Python over the cleaned rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import tables

import model
from sparkscrub.plans import exports, followup, tickets
from sparkscrub.plans.cleaning import clean_ticket_rows
from sparkscrub.plans.spec import CLEAN_COLUMNS, SHIPPED_SPEC


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolution_hours_and_months(spark, scale):
    rows = tickets.clean_tickets(spark, tables(scale)).collect()
    hours = defaultdict(list)
    for r in rows:
        done = r.fecha_cierre and r.fecha_creacion
        gap = (dt.datetime.fromisoformat(r.fecha_cierre) - dt.datetime.fromisoformat(r.fecha_creacion)).total_seconds() / 3600 if done else None
        hours[r.mesa_de_ayuda, r.nivel, r.prioridad].append(gap)
    got = followup.ticket_resolution_hours(spark, tables(scale)).collect()
    assert len(got) == len(hours)
    for r in got:
        gaps = hours[r.mesa_de_ayuda, r.nivel, r.prioridad]
        closed = [g for g in gaps if g is not None and g >= 0]
        assert (r.tickets, r.closed, r.closed_before_created) == (len(gaps), len(closed), sum(g is not None and g < 0 for g in gaps))
        assert r.close_p90 == (pytest.approx(float(np.percentile(closed, 90))) if closed else None)
    months = Counter()
    for r in followup.status_by_month(spark, tables(scale)).collect():
        months[r.mesa_de_ayuda, r.month] += r.tickets
    assert months == Counter((r.mesa_de_ayuda, r.fecha_creacion and r.fecha_creacion[:7]) for r in rows)


def test_late_files(spark):
    # The columns that project_mappings derives dates from, by file.
    early, filled = Counter(), Counter()
    raw = {(r.source_file, r.line_no): r.raw_fecha_de_creacion for r in tickets.ticket_rows(spark, tables("odd")).collect()}
    dates = {(r.source_file, r.line_no): r.fecha_creacion for r in tickets.project_mappings(spark, tables("odd")).collect()}
    for key, value in raw.items():
        name = key[0].rsplit("/", 1)[-1]
        period = next((p for p in name.split("_")[1:-1] if len(p) == 7 and p[4] == "-"), None)
        if period and model.null_token(value) is not None:
            filled[key[0]] += 1
            early[key[0]] += dates[key] is not None and dates[key] < period + "-01"
    expected = {f: early[f] / filled[f] for f in filled if early[f] > filled[f] / 2}
    assert {r.source_file: r.early_share for r in followup.late_export_files(spark, tables("odd")).collect()} == expected


def test_windows_1252(spark):
    for r in followup.reencode_text_to_cp1252(spark, tables("odd")).collect():
        for value in (r.asunto, r.descripcion):
            assert value is None or value.encode("cp1252").decode("cp1252") == value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history(spark, scale):
    by_id = defaultdict(list)
    for r in tickets.clean_versions(spark, tables(scale)).collect():
        if r.id not in (None, "0"):
            by_id[r.id].append(r)
    state = lambda r: (r.mesa_de_ayuda, r.nivel, r.prioridad, r.estado)
    expected = set()
    for key, rows in by_id.items():
        rows.sort(key=lambda r: (r.fecha_creacion is None, r.fecha_creacion or "", r.ingested_at, r.source_file, r.line_no))
        versions = []
        for r in rows:
            if versions and state(versions[-1][0]) == state(r):
                versions[-1].append(r)
            else:
                versions.append([r])
        ends = [v[0].fecha_creacion for v in versions[1:]] + [None]
        for k, (v, end) in enumerate(zip(versions, ends), 1):
            expected.add((key, k, *state(v[0]), v[0].fecha_creacion, end, len(v), k == len(versions)))
    got = [tuple(r) for r in followup.ticket_history(spark, tables(scale)).collect()]
    assert set(got) == expected and len(got) == len(expected)
    master = {(r.id, *state(r)) for r in tickets.merge_ticket_master(spark, tables(scale)).collect()}
    assert {(g[0], *g[2:6]) for g in got if g[-1]} <= master


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notes_find_their_tickets(spark, scale):
    master = {r.id: r for r in tickets.merge_ticket_master(spark, tables(scale)).collect() if r.id not in (None, "0")}
    refs = {r.note_id: r.ticket_ref for r in spark.read.parquet(f"{tables(scale)}/legacy_notes.parquet").select("note_id", "ticket_ref").collect()}
    rows = followup.attach_legacy_notes(spark, tables(scale)).collect()
    assert sorted(r.note_id for r in rows) == sorted(refs) and any(r.found for r in rows)
    for r in rows:
        ticket = master.get(model.strip_leading_zeros(refs[r.note_id]))
        assert r.found == (ticket is not None)
        assert (r.mesa_de_ayuda, r.estado, r.fecha_creacion) == ((ticket.mesa_de_ayuda, ticket.estado, ticket.fecha_creacion) if ticket else (None,) * 3)


def test_spec_change_shows_every_difference(spark):
    changed = SHIPPED_SPEC | {"quality": followup.CHANGED_QUALITY}
    old, new = (
        {(r.source_file, r.id): r for r in clean_ticket_rows(tickets.ticket_rows(spark, tables("odd")), spec).rows.collect()}
        for spec in (SHIPPED_SPEC, changed)
    )
    text = lambda v: None if v is None else str(v)
    expected = {
        (*key, c, text(old[key][c]), text(new[key][c]))
        for key in old for c in CLEAN_COLUMNS if c not in ("source_file", "id") and old[key][c] != new[key][c]
    }
    got = [tuple(r) for r in followup.preview_spec_change(spark, tables("odd")).collect()]
    assert old.keys() == new.keys() and expected and set(got) == expected and len(got) == len(expected)


# Made-up exports: the same text in several encodings.
EXPORT = "ID;Estado;Asunto\n007;Abierto;Teléfono sin señal\n8;Cerrado;Añadir buzón\n"


def _landing(folder: str, files: dict[str, bytes]) -> str:
    """A folder of tables with ``files`` (contents by path) as its exports."""
    columns = {
        "file_path": list(files),
        "file_name": [path.rsplit("/", 1)[-1] for path in files],
        "size_bytes": [len(data) for data in files.values()],
        "modified_at": [dt.datetime(2025, 1, 1)] * len(files),
        "content": list(files.values()),
    }
    pq.write_table(pa.table(columns), os.path.join(folder, "export_files.parquet"))
    return folder


def test_other_encodings_give_the_rows_of_utf8(spark, scratch_dir):
    encoded = {
        "cp1252": EXPORT.encode("cp1252"),
        "utf-16-le": b"\xff\xfe" + EXPORT.encode("utf-16-le") + b"\x0a",  # half a character at the end
        "utf-16-be": b"\xfe\xff" + EXPORT.encode("utf-16-be"),
        "utf-8": EXPORT.encode(),
    }
    folder = _landing(scratch_dir, {f"/datos/recepcion/norte/{k}.csv": v for k, v in encoded.items()})
    plain = sorted(tuple(r)[1:] for r in exports.clean_ticket_exports(spark, folder).collect())
    found = defaultdict(list)
    for r in exports.recover_quarantined_exports(spark, folder).collect():
        assert r.source_file.endswith(f"/{r.encoding}.csv")
        found[r.encoding].append(tuple(r)[1:-1])
    assert len(plain) == 2 and {k: sorted(v) for k, v in found.items()} == {k: plain for k in encoded if k != "utf-8"}


def test_job_on_the_inputs_of_a_spec(spark, scratch_dir):
    data = EXPORT.encode()
    paths = ["/in/a/uno.csv", "/in/a/dos.CSV", "/in/a/sub/tres.csv", "/in/b/cuatro.txt", "/in/b/cinco.csv"]
    files = spark.read.parquet(_landing(scratch_dir, {p: data for p in paths}) + "/export_files.parquet")
    out = os.path.join(scratch_dir, "out")
    spec = SHIPPED_SPEC | {"input_files": ["/in/b/cuatro.txt", "/in/none/", "/in/a/", "/in/b/cuatro.txt"], "output": {"dir": out, "format": "xlsx"}}
    with pytest.warns(UserWarning, match="/in/none/"):
        rows = exports.clean_spec_files(spark, files, spec).collect()
    assert Counter((r.source_file, r.output_name) for r in rows) == {("/in/a/uno.csv", "uno_clean.xlsx"): 2, ("/in/b/cuatro.txt", "cuatro_clean.xlsx"): 2}
    assert {n for n in os.listdir(out) if n.endswith(".xlsx")} == {"uno_clean.xlsx", "cuatro_clean.xlsx"}
