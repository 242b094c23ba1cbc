"""Reports and cleaning variants against brute-force Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from conftest import tables

import model
from sparkscrub.functions.text import normalize_text
from sparkscrub.plans import columns, notes, reports, tickets

SCALES = ["sf0.01", "odd"]
SPEC_RAW = [
    "raw_id", "raw_mesa_de_ayuda", "raw_prioridad", "raw_origen", "raw_estado", "raw_tipo",
    "raw_fecha_de_creacion", "raw_fecha_de_cierre", "raw_fecha_de_solucion", "raw_asunto", "raw_categoria",
]


def load(scale, table="ticket_rows"):
    return pq.read_table(f"{tables(scale)}/{table}.parquet").to_pylist()


def mapped_rows(raw):
    formats = model.file_formats(raw)
    return [dict(model.map_row(r, formats), ingested_at=r["ingested_at"]) for r in raw]


def pick(rows, key, rank):
    best = {}
    for m in rows:
        k = key(m)
        if k not in best or rank(m) > rank(best[k]):
            best[k] = m
    return list(best.values())


def latest_rank(m):
    return (m["fecha_creacion"] is None, m["fecha_creacion"] or "", m["line_no"])


def allowed(m):
    m = dict(m)
    if m["estado"] is not None and m["estado"] not in model.ALLOWED:
        m["estado"] = "otro"
    return m


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def as_set(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_quality_report(spark, scale):
    raw = load(scale)
    mapped = mapped_rows(raw)
    expected = {}
    for f in {r["source_file"] for r in raw}:
        rows = [r for r in raw if r["source_file"] == f]
        mp = [m for m in mapped if m["source_file"] == f]
        win = pick(mp, lambda m: m["id"], latest_rank)
        expected[f] = {
            "rows_in": len(rows),
            "repeated_rows": len(rows) - len({r["line_no"] for r in rows}),
            "duplicate_ids": len(mp) - len({m["id"] for m in mp}),
            "rows_out": len(win),
            "estado_replaced": sum(1 for w in win if w["estado"] is not None and w["estado"] not in model.ALLOWED),
            "bad_creation_dates": sum(
                1 for r, m in zip(rows, mp)
                if model.null_token(r["raw_fecha_de_creacion"]) is not None and m["fecha_creacion"] is None
            ),
            "missing_headers": sum(1 for c in SPEC_RAW if all(model.null_token(r.get(c)) is None for r in rows)),
        }
    got = {r["source_file"]: {k: r[k] for k in expected[r["source_file"]]} for r in rows_of(reports.quality_report(spark, tables(scale)))}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_cleaning_variants(spark, scale):
    raw = load(scale)
    mapped = mapped_rows(raw)
    cols = ["source_file", "id", "estado", "fecha_creacion"]
    first = [allowed(m) for m in pick(mapped, lambda m: (m["source_file"], m["id"]), lambda m: -m["line_no"])]
    assert as_set(rows_of(tickets.clean_tickets_keep_first(spark, tables(scale))), cols) == as_set(first, cols)
    dated = [allowed(m) for m in pick(
        mapped, lambda m: (m["source_file"], m["id"]),
        lambda m: (m["fecha_creacion"] is not None, m["fecha_creacion"] or "", m["line_no"]),
    )]
    assert as_set(rows_of(tickets.dedup_keep_latest_prefer_dated(spark, tables(scale))), cols) == as_set(dated, cols)
    glob = [allowed(m) for m in pick(
        mapped, lambda m: m["id"],
        lambda m: (m["fecha_creacion"] is None, m["fecha_creacion"] or "", m["source_file"], m["line_no"]),
    )]
    assert as_set(rows_of(tickets.clean_tickets_global_dedup(spark, tables(scale))), cols) == as_set(glob, cols)
    per_file = pick(mapped, lambda m: (m["source_file"], m["id"]), latest_rank)
    master = [allowed(m) for m in pick(
        per_file, lambda m: m["id"],
        lambda m: (m["fecha_creacion"] is None, m["fecha_creacion"] or "", m["ingested_at"], m["source_file"], m["line_no"]),
    )]
    assert as_set(rows_of(tickets.merge_ticket_master(spark, tables(scale))), cols) == as_set(master, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_mark(spark, scale):
    raw = load(scale)
    mapped = mapped_rows(raw)
    seen, expected = set(), []
    for m in sorted(mapped, key=lambda m: (m["source_file"], m["line_no"])):
        k = (m["source_file"], m["id"])
        expected.append((m["source_file"], m["line_no"], m["id"], k in seen))
        seen.add(k)
    got = rows_of(tickets.clean_tickets_mark(spark, tables(scale)))
    assert Counter((r["source_file"], r["line_no"], r["id"], r["duplicado"]) for r in got) == Counter(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_group_reports(spark, scale):
    raw = load(scale)
    mapped = mapped_rows(raw)
    clean = [allowed(m) for m in pick(mapped, lambda m: (m["source_file"], m["id"]), latest_rank)]
    rows = rows_of(tickets.clean_tickets(spark, tables(scale)))
    cat = Counter((c["categoria_principal"], c["subcategoria"], c["accion"]) for c in rows)
    got = {(r["categoria_principal"], r["subcategoria"], r["accion"]): r["tickets"] for r in rows_of(reports.category_hierarchy(spark, tables(scale)))}
    assert got == dict(cat)
    lv = Counter((c["mesa_de_ayuda"], c["nivel"]) for c in rows)
    got = {(r["mesa_de_ayuda"], r["nivel"]): r["tickets"] for r in rows_of(reports.help_desk_levels(spark, tables(scale)))}
    assert got == dict(lv)
    by_id = defaultdict(dict)
    for c in clean:
        if c["id"] is not None:
            by_id[c["id"]][c["source_file"]] = c["ingested_at"]
    expected = {}
    for i, files in by_id.items():
        if len(files) >= 2:
            order = sorted(files, key=lambda f: (files[f], f))
            expected[i] = (len(files), order[0], order[-1])
    got = {r["id"]: (r["files"], r["first_file"], r["last_file"]) for r in rows_of(reports.cross_file_duplicate_ids(spark, tables(scale)))}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_status_reports(spark, scale):
    raw = load(scale)
    status = [(r["source_file"], model.status(model.null_token(r["raw_estado"]))) for r in raw]
    bad = [(f, s) for f, s in status if s is not None and s not in model.ALLOWED]
    got = {r["status"]: (r["rows"], r["files"]) for r in rows_of(reports.replaced_status_values(spark, tables(scale)))}
    assert got == {s: (sum(1 for _, x in bad if x == s), len({f for f, x in bad if x == s})) for s in {x for _, x in bad}}
    counts = Counter(f for f, _ in bad)
    got = {r["source_file"]: r["replaced"] for r in rows_of(reports.allowed_values_count(spark, tables(scale)))}
    assert got == {f: counts.get(f, 0) for f, _ in status}


@pytest.mark.parametrize("scale", SCALES)
def test_date_reports(spark, scale):
    raw = load(scale)
    formats = model.file_formats(raw)
    got = {(r["source_file"], r["column_name"]): (r["fmt"], r["non_null"], r["parsed"], r["rejected"])
           for r in rows_of(reports.date_format_profile(spark, tables(scale)))}
    for (f, col), (fmt, non_null, parsed, rejected) in got.items():
        vals = [model.null_token(r[col]) for r in raw if r["source_file"] == f]
        vals = [v for v in vals if v is not None]
        file_fmt = formats.get((f, col))
        ok = sum(1 for v in vals if (model.first_fit(v) if file_fmt is None else model.parse_as(v, file_fmt)) is not None)
        assert (fmt, non_null, parsed, rejected) == (file_fmt, len(vals), ok, len(vals) - ok)
    checks = {(r["source_file"], r["column_name"]): (r["checked"], r["failed"]) for r in rows_of(reports.schema_validate(spark, tables(scale)))}
    mapped = mapped_rows(raw)
    for (f, col), (checked, failed) in checks.items():
        src = reports.DECLARED_TYPES[col][1]
        pairs = [(model.null_token(r[src]), m[col]) for r, m in zip(raw, mapped) if r["source_file"] == f]
        assert checked == sum(1 for s, _ in pairs if s is not None)
        assert failed == sum(1 for s, t in pairs if s is not None and t is None)


def plain_decode(body, encoding):
    """The note decoding rule written out: the declared codec (UTF-16 when
    none; its byte-order mark picks the byte order, little-endian without
    one), undecodable bytes dropped, then anything UTF-8 cannot hold dropped."""
    if body is None:
        return None
    name = (encoding or "utf-16").lower()
    if name == "utf-16":
        if body[:2] == b"\xff\xfe":
            text = body[2:].decode("utf-16-le", "ignore")
        elif body[:2] == b"\xfe\xff":
            text = body[2:].decode("utf-16-be", "ignore")
        else:
            text = body.decode("utf-16-le", "ignore")
    else:
        text = body.decode(name, "ignore")
    return text.encode("utf-8", "ignore").decode("utf-8")


@pytest.mark.parametrize("scale", SCALES)
def test_legacy_notes(spark, scale):
    notes_rows = load(scale, "legacy_notes")
    got = {r["note_id"]: r["text"] for r in rows_of(columns.reencode(spark, tables(scale)))}
    assert got == {n["note_id"]: plain_decode(n["body"], n["encoding"]) for n in notes_rows}
    best = pick(
        [dict(n, ticket=model.strip_leading_zeros(n["ticket_ref"])) for n in notes_rows],
        lambda n: n["ticket"], lambda n: (n["created_at"], n["note_id"]),
    )
    # Decoding is checked above, normalising in the tests of its function.
    texts = spark.createDataFrame([(n["ticket"], n["note_id"], plain_decode(n["body"], n["encoding"])) for n in best], "ticket string, note_id long, text string")
    expected = {r["ticket"]: (r["note_id"], r["text"]) for r in rows_of(texts.withColumn("text", normalize_text("text")))}
    got = {r["ticket"]: (r["note_id"], r["text"]) for r in rows_of(notes.clean_legacy_notes(spark, tables(scale)))}
    assert got == expected


#: What normalising gives for the documents, whose only odd white space is plain.
NORMALIZED_DOCUMENTS_SQL = r"""
SELECT doc_id, strip_accents(lower(trim(regexp_replace(text, '\s+', ' ', 'g')))) AS norm,
       strip_accents(trim(regexp_replace(text, '\s+', ' ', 'g'))) AS keep_case,
       lower(trim(regexp_replace(text, '\s+', ' ', 'g'))) AS keep_accents,
       strip_accents(lower(text)) AS no_trim
FROM read_parquet(?)
"""


def test_documents_normalized(spark):
    expected = duckdb.execute(NORMALIZED_DOCUMENTS_SQL, [f"{tables('sf0.01')}/documents.parquet"]).fetchall()
    got = {r["doc_id"]: r["norm"] for r in rows_of(columns.normalize_text(spark, tables("sf0.01")))}
    opts = {r["doc_id"]: r for r in rows_of(columns.normalize_text_options(spark, tables("sf0.01")))}
    assert len(expected) == len(got) == len(opts)
    for k, norm, *others in expected:
        assert got[k] == norm and [opts[k][c] for c in ("keep_case", "keep_accents", "no_trim")] == others
