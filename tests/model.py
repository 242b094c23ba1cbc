"""Plain-Python statements of the cleaning rules, one value or row at a time.

These are slow, obvious versions of what the library computes with Spark
expressions; tests compare the two on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import takewhile

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def null_token(x):
    return None if x is None or x in NULL_TOKENS else x


def status(x):
    """The clean text of a raw status; none of them has accents."""
    return None if x is None else " ".join(x.lower().split())


def level(x):
    """The number after the word ``nivel`` in the name of a help desk."""
    after = (x or "").lower().partition("nivel")[2].split()
    digits = "".join(takewhile(str.isdigit, after[0])) if after else ""
    return int(digits) if digits else None


def trim(x):
    return None if x is None else str(x).strip()


def strip_leading_zeros(x):
    if x is None:
        return None
    s = str(x)
    return str(int(s)) if re.fullmatch(r"[0-9]+", s) else s


_NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def to_long(x):
    if x is None:
        return None
    t = str(x).strip()
    if not _NUM.fullmatch(t):
        return None
    from decimal import Decimal

    d = Decimal(t)
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def to_double(x):
    if x is None:
        return None
    t = str(x).strip()
    return float(t) if _NUM.fullmatch(t) else None


# ---- dates -------------------------------------------------------------

_ISO = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:([ T])([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?")
_NUMERIC = re.compile(r"([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?")


def _make(y, m, d, hh, mi, ss, fr):
    try:
        if ss is not None and int(ss) >= 60:
            return None
        return dt.datetime(
            int(y), int(m), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
            int((fr or "0").ljust(6, "0")),
        )
    except ValueError:
        return None


def candidates(v):
    """[(strftime name, timestamp)] of the candidate formats that parse v, in order."""
    out = []
    m = _ISO.fullmatch(v)
    if m:
        y, mo, d, sep, hh, mi, ss, fr = m.groups()
        name = "%Y-%m-%d"
        if sep:
            name += sep + "%H:%M"
            if ss:
                name += ":%S"
                if fr:
                    name += ".%f"
        ts = _make(y, mo, d, hh, mi, ss, fr)
        if ts:
            out.append((name, ts))
    m = _NUMERIC.fullmatch(v)
    if m:
        a, sep, b, y, hh, mi, ss = m.groups()
        tail = (" %H:%M" if hh else "") + (":%S" if ss else "")
        for name, mo, d in ((f"%m{sep}%d{sep}%Y" + tail, a, b), (f"%d{sep}%m{sep}%Y" + tail, b, a)):
            ts = _make(y, mo, d, hh, mi, ss, None)
            if ts:
                out.append((name, ts))
    return out


def first_fit(v):
    if v is None:
        return None
    c = candidates(v)
    return c[0][1] if c else None


def parse_as(v, fmt):
    if v is None:
        return None
    for name, ts in candidates(v):
        if name == fmt:
            return ts
    return None


def iso(ts):
    if ts is None:
        return None
    return ts.isoformat(sep=" ")


# ---- the cleaning job --------------------------------------------------

RAW = {"mesa": "raw_mesa_de_ayuda", "estado": "raw_estado", "id": "raw_id"}
ALLOWED = {"abierto", "cerrado", "en espera", "otro"}
DATE_RAW = ["raw_fecha_de_creacion", "raw_fecha_de_cierre", "raw_fecha_de_solucion"]


def file_formats(rows):
    """{(file, column): format of the first non-NULL value in line order}."""
    firsts = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        for c in DATE_RAW:
            v = null_token(r.get(c))
            if v is not None and (r["source_file"], c) not in firsts:
                cands = candidates(v)
                firsts[(r["source_file"], c)] = cands[0][0] if cands else None
    return firsts


def map_row(r, formats):
    g = {k: null_token(r.get(v)) for k, v in RAW.items()}

    def date(col):
        v = null_token(r.get(col))
        fmt = formats.get((r["source_file"], col))
        return iso(first_fit(v) if fmt is None else parse_as(v, fmt))

    return {
        "source_file": r["source_file"],
        "line_no": r["line_no"],
        "nivel": level(g["mesa"]),
        "estado": status(g["estado"]),
        "fecha_creacion": date("raw_fecha_de_creacion"),
        "fecha_cierre": date("raw_fecha_de_cierre"),
        "fecha_solucion": date("raw_fecha_de_solucion"),
        "id": strip_leading_zeros(g["id"]),
    }


def clean_tickets(rows):
    formats = file_formats(rows)
    mapped = [map_row(r, formats) for r in rows]
    best = {}
    for m in mapped:
        key = (m["source_file"], m["id"])
        rank = (m["fecha_creacion"] is None, m["fecha_creacion"] or "", m["line_no"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, m)
    out = []
    for _, m in best.values():
        m = dict(m)
        if m["estado"] is not None and m["estado"] not in ALLOWED:
            m["estado"] = "otro"
        del m["line_no"]
        out.append(m)
    return out
