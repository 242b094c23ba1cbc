"""The cleaning job against the plain-Python model, and its golden rows."""

from __future__ import annotations

import unicodedata

import pyarrow.parquet as pq
import pytest
from conftest import tables

import model
from sparkscrub.plans import tickets
from sparkscrub.plans.cleaning import clean, with_headers
from sparkscrub.plans.spec import CLEAN_COLUMNS, SHIPPED_SPEC


#: Columns that the model leaves out; ``test_golden_rows`` and ``test_labels``
#: state their values.
GOLDEN_ONLY = ("mesa_de_ayuda", "categoria_principal", "subcategoria", "accion", "prioridad", "origen", "tipo", "asunto")

#: All labels in the tables, which hold them in any case, spacing and accents.
LABELS = {
    "prioridad": {None, "alta", "baja", "critica", "media"},
    "tipo": {None, "cambio", "incidente", "peticion", "problema"},
    "origen": {None, "chat", "correo electronico", "portal", "presencial", "telefono"},
}


def _rows(df):
    return [r.asDict() for r in df.drop(*GOLDEN_ONLY).collect()]


def _key(r):
    return (r["source_file"], r["id"] is None, r["id"] or "")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_tickets_matches_model(spark, scale):
    folder = tables(scale)
    raw = pq.read_table(f"{folder}/ticket_rows.parquet").to_pylist()
    expected = sorted(model.clean_tickets(raw), key=_key)
    got = sorted(_rows(tickets.clean_tickets(spark, folder)), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e


def test_project_mappings_matches_model(spark):
    folder = tables("odd")
    raw = pq.read_table(f"{folder}/ticket_rows.parquet").to_pylist()
    formats = model.file_formats(raw)
    expected = sorted((model.map_row(r, formats) for r in raw), key=lambda r: (r["source_file"], r["line_no"]))
    got = sorted(_rows(tickets.project_mappings(spark, folder)), key=lambda r: (r["source_file"], r["line_no"]))
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels(spark, scale):
    rows = tickets.project_mappings(spark, tables(scale)).collect()
    for column, labels in LABELS.items():
        assert {r[column] or None for r in rows} | {None} == labels
    for r in rows:
        if r.asunto:
            assert r.asunto == " ".join(r.asunto.split()) == r.asunto.lower()
            assert not any(map(unicodedata.combining, unicodedata.normalize("NFD", r.asunto)))


# Invented rows of one export file, with the traps of the shipped spec:
# 007 and 7 collide after cleaning, an undated row wins, an unknown status
# becomes otro and a missing date column gives NULL.
GOLDEN = [
    (1, "007", " Soporte  Técnico Nivel 1", "Abierto", "2025-07-25 13:15:00", "TI > Hardware > Impresión > Cambio > Tóner"),
    (2, "7", "REDES nivel2", " CERRADO ", "2025-07-26 09:00:00", "TI>Software>Correo>Alta"),
    (3, "A-01", "Atención NIVEL 3 Norte", "Cancelado", "2025-07-27 10:00:00", "TI > Hardware > Impresión > Cambio > Tóner"),
    (4, "9", "Almacén", "Abierto", "2025-07-28 08:00:00", "TI > Redes"),
    (5, "09", "Almacén", "En  Espera", "sin fecha", "TI > Redes"),
    (6, "000", "Nivel 4", None, "2025-07-29 08:00:00", "TI"),
]


def test_golden_rows(spark):
    df = spark.createDataFrame(
        [("lote.csv", *r) for r in GOLDEN],
        "source_file string, line_no bigint, ID string, `Mesa de ayuda` string, Estado string, "
        "`Fecha de creación` string, `Categoría` string",
    )
    out = clean(df, SHIPPED_SPEC).rows.select(*CLEAN_COLUMNS)
    got = {r["id"]: r.asDict() for r in out.collect()}
    assert set(got) == {"7", "A-01", "9", "0"}
    assert got["7"]["mesa_de_ayuda"] == "redes" and got["7"]["nivel"] == 2
    assert got["7"]["estado"] == "cerrado" and got["7"]["fecha_creacion"] == "2025-07-26 09:00:00"
    assert (got["7"]["categoria_principal"], got["7"]["subcategoria"], got["7"]["accion"]) == ("software", "correo", "alta")
    assert got["A-01"]["mesa_de_ayuda"] == "atencion norte" and got["A-01"]["estado"] == "otro"
    assert got["A-01"]["accion"] == "cambio > toner"
    assert got["9"]["estado"] == "en espera" and got["9"]["fecha_creacion"] is None
    assert got["9"]["subcategoria"] is None
    assert got["0"]["mesa_de_ayuda"] == "" and got["0"]["nivel"] == 4 and got["0"]["estado"] is None
    assert got["0"]["fecha_solucion"] is None and got["0"]["prioridad"] is None


def test_with_headers_renames_only_known_columns(spark):
    df = spark.createDataFrame([("f", 1, "x")], "source_file string, line_no bigint, raw_id string")
    assert with_headers(df).columns == ["source_file", "line_no", "ID"]


def test_partitioning_does_not_change_results(spark):
    folder = tables("odd")
    base = sorted(map(tuple, tickets.clean_tickets(spark, folder).collect()), key=str)
    raw = spark.read.parquet(f"{folder}/ticket_rows.parquet").repartition(7)
    from sparkscrub.plans.cleaning import clean_ticket_rows

    again = clean_ticket_rows(raw).rows.select(*CLEAN_COLUMNS)
    assert sorted(map(tuple, again.collect()), key=str) == base


def test_per_file_formats_without_broadcast(spark):
    # Force the shuffled join of per-file formats, with every file treated as
    # hot or as cold, and check the result does not change.
    folder = tables("odd")
    base = sorted(map(tuple, tickets.clean_tickets(spark, folder).collect()), key=str)
    try:
        spark.conf.set("sparkscrub.broadcast.maxRows", "1")
        for hot in ("1", "1000000000"):
            spark.conf.set("sparkscrub.hotKeyRows", hot)
            again = sorted(map(tuple, tickets.clean_tickets(spark, folder).collect()), key=str)
            assert again == base
    finally:
        spark.conf.unset("sparkscrub.broadcast.maxRows")
        spark.conf.unset("sparkscrub.hotKeyRows")


@pytest.mark.parametrize("setting,value", [("spark.sql.ansi.enabled", "false"), ("spark.sql.session.timeZone", "UTC")])
def test_session_settings_do_not_change_results(spark, setting, value):
    folder = tables("odd")
    base = sorted(map(tuple, tickets.clean_tickets(spark, folder).collect()), key=str)
    old = spark.conf.get(setting)
    try:
        spark.conf.set(setting, value)
        again = sorted(map(tuple, tickets.clean_tickets(spark, folder).collect()), key=str)
    finally:
        spark.conf.set(setting, old)
    assert again == base
