"""The heavier transforms as session-scoped SQL functions.

White space handling, accent stripping and date parsing are long expressions.
Building them through the Python Column API costs hundreds of calls into the
JVM per use, so they are defined once per session as temporary SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN <expression>``).  Spark inlines their
bodies into the calling plan, so they run exactly like hand-written
expressions inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.unicode import WHITESPACE_CHARS, WS, accent_tables, java_char_class_body

PREFIX = "sparkscrub_"


def sql_str(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?\z"
_NUMERIC = r"^[0-9]{1,2}([/-])[0-9]{1,2}\1[0-9]{4}(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?\z"


def _cover(codepoints: list[int], gap: int = 0x1000) -> list[tuple[int, int]]:
    """Few ranges covering ``codepoints``, merging neighbours closer than ``gap``."""
    out: list[tuple[int, int]] = []
    for cp in sorted(codepoints):
        if out and cp - out[-1][1] <= gap:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def _definitions() -> list[tuple[str, str, str, str]]:
    """(name, parameters, return type, body) of every function, in dependency order."""
    _, _, expand, _ = accent_tables()

    # Characters whose decomposition leaves several base characters (Hangul
    # syllables, a few Indic vowel signs, musical symbols; at most three).
    # Three translates give, at every position, the 1st, 2nd and 3rd
    # character of the result (a placeholder where there is none; other
    # characters map to themselves); arrays_zip lines them up and one
    # regexp_replace joins each triple back: an unchanged character collapses
    # to itself, an expanded one to its two or three characters.  Every step
    # compiles to plain code, and only rows holding such a character run it.
    hard = sorted(expand)
    if any(len(expand[h]) > 3 for h in hard):
        raise AssertionError("a decomposition longer than three characters")

    def split_chars(x: str) -> str:
        return f"split({x}, '')"

    hard_var = f"{PREFIX}hard_chars"
    zipped = (
        f"arrays_zip({split_chars(f'translate(t, {hard_var}, {PREFIX}hard_first)')}, "
        f"{split_chars(f'translate(t, {hard_var}, {PREFIX}hard_second)')}, "
        f"{split_chars(f'translate(t, {hard_var}, {PREFIX}hard_third)')})"
    )
    joined = f"array_join(CAST({zipped} AS ARRAY<STRING>), '')"
    triple = r"(?s)\{(.), \1, \1\}|\{(.), (.), \x{E000}\}|\{(.), (.), (.)\}"
    expand_body = f"regexp_replace({joined}, {sql_str(triple)}, '$1$2$3$4$5$6')"
    hard_class = "[" + java_char_class_body([ord(h) for h in hard]) + "]"
    # A cheap first test (a few ranges) keeps ordinary text off the exact class.
    coarse = "[" + "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in _cover([ord(h) for h in hard])) + "]"

    def ts(y: str, m: str, d: str, hh: str, mi: str, ss: str, fr: str | None) -> str:
        def num(x: str) -> str:
            return f"coalesce(try_cast({x} AS INT), 0)"

        micros = f"coalesce(try_cast({ss} AS BIGINT), 0) * 1000000"
        if fr is not None:
            micros += f" + coalesce(try_cast(rpad({fr}, 6, '0') AS BIGINT), 0)"
        sec = f"CAST(CAST({micros} AS DECIMAL(16,0)) / 1000000 AS DECIMAL(16,6))"
        return (
            f"CASE WHEN {num(ss)} < 60 AND {num(y)} >= 1 THEN try_make_timestamp_ntz("
            f"{num(y)}, {num(m)}, {num(d)}, {num(hh)}, {num(mi)}, {sec}) END"
        )

    def at(i: int) -> str:
        return f"try_element_at(f, {i})"

    def opt(i: int) -> str:
        return f"CASE WHEN size(f) >= {i} THEN try_element_at(f, {i}) END"

    # Timestamp from the numeric fields ``f`` of a value, read as
    # year-month-day (0), month/day/year (1) or day/month/year (2).
    ts_by_order = [
        ts(at(1), at(2), at(3), opt(4), opt(5), opt(6), opt(7)),
        ts(at(3), at(1), at(2), opt(4), opt(5), opt(6), None),
        ts(at(3), at(2), at(1), opt(4), opt(5), opt(6), None),
    ]
    # strftime name of value ``s`` (fields ``f``, separators ``k``) in each reading.
    time_part = "CASE WHEN size(f) > 3 THEN ' %H:%M' ELSE '' END, CASE WHEN size(f) > 5 THEN ':%S' ELSE '' END"
    fmt_by_order = [
        "concat('%Y-%m-%d', CASE WHEN size(f) > 3 THEN concat(substring(k, 3, 1), '%H:%M') ELSE '' END, "
        "CASE WHEN size(f) > 5 THEN ':%S' ELSE '' END, CASE WHEN size(f) > 6 THEN '.%f' ELSE '' END)",
        f"concat('%m', substring(k, 1, 1), '%d', substring(k, 1, 1), '%Y', {time_part})",
        f"concat('%d', substring(k, 1, 1), '%m', substring(k, 1, 1), '%Y', {time_part})",
    ]
    fields = "split(s, '[^0-9]+')"
    skeleton = "translate(s, '0123456789', '')"
    iso = f"s RLIKE {sql_str(_ISO)}"
    num = f"s RLIKE {sql_str(_NUMERIC)}"
    p = PREFIX
    return [
        ("trim", "s STRING", "STRING", f"trim(BOTH {sql_str(WHITESPACE_CHARS)} FROM s)"),
        ("squish", "s STRING", "STRING", f"trim(regexp_replace(s, {sql_str(WS + '+')}, ' '))"),
        (
            "strip_accents",
            "s STRING",
            "STRING",
            # Pure ASCII text (as many bytes as characters) has nothing to strip.
            "CASE WHEN length(s) <> octet_length(s) THEN "
            f"{p}expand_multi(translate(s, {p}accent_from, {p}accent_to)) ELSE s END",
        ),
        (
            "expand_multi",
            "t STRING",
            "STRING",
            f"CASE WHEN t RLIKE {sql_str(coarse)} AND t RLIKE {sql_str(hard_class)} THEN {expand_body} ELSE t END",
        ),
        ("ts0", "f ARRAY<STRING>", "TIMESTAMP_NTZ", ts_by_order[0]),
        ("fmt0", "k STRING, f ARRAY<STRING>", "STRING", fmt_by_order[0]),
        ("ts1", "f ARRAY<STRING>", "TIMESTAMP_NTZ", ts_by_order[1]),
        ("fmt1", "k STRING, f ARRAY<STRING>", "STRING", fmt_by_order[1]),
        ("ts2", "f ARRAY<STRING>", "TIMESTAMP_NTZ", ts_by_order[2]),
        ("fmt2", "k STRING, f ARRAY<STRING>", "STRING", fmt_by_order[2]),
        # The three readings of one value, each computed once: SQL function
        # arguments are bound once, so the pieces are passed down as arguments.
        (
            "pick_format",
            "iso BOOLEAN, num BOOLEAN, t0 TIMESTAMP_NTZ, t1 TIMESTAMP_NTZ, t2 TIMESTAMP_NTZ, "
            "n0 STRING, n1 STRING, n2 STRING",
            "STRING",
            "CASE WHEN iso AND t0 IS NOT NULL THEN n0 WHEN num AND t1 IS NOT NULL THEN n1 "
            "WHEN num AND t2 IS NOT NULL THEN n2 END",
        ),
        (
            "pick_time",
            "iso BOOLEAN, num BOOLEAN, fmt STRING, t0 TIMESTAMP_NTZ, t1 TIMESTAMP_NTZ, t2 TIMESTAMP_NTZ, "
            "n0 STRING, n1 STRING, n2 STRING",
            "TIMESTAMP_NTZ",
            "CASE WHEN fmt IS NULL THEN CASE WHEN iso THEN t0 WHEN num THEN coalesce(t1, t2) END "
            "WHEN iso AND n0 = fmt THEN t0 WHEN num AND n1 = fmt THEN t1 WHEN num AND n2 = fmt THEN t2 END",
        ),
        (
            "readings_format",
            "s STRING, f ARRAY<STRING>",
            "STRING",
            f"{p}pick_format({iso}, {num}, {p}ts0(f), {p}ts1(f), {p}ts2(f), "
            f"{p}fmt0({skeleton}, f), {p}fmt1({skeleton}, f), {p}fmt2({skeleton}, f))",
        ),
        (
            "readings_time",
            "s STRING, f ARRAY<STRING>, fmt STRING",
            "TIMESTAMP_NTZ",
            f"{p}pick_time({iso}, {num}, fmt, {p}ts0(f), {p}ts1(f), {p}ts2(f), "
            f"{p}fmt0({skeleton}, f), {p}fmt1({skeleton}, f), {p}fmt2({skeleton}, f))",
        ),
        ("candidate_format", "s STRING", "STRING", f"{p}readings_format(s, {fields})"),
        # Parse under a candidate format; a NULL format means: each value by
        # its own first fitting candidate.
        ("parse_candidate", "s STRING, fmt STRING", "TIMESTAMP_NTZ", f"{p}readings_time(s, {fields}, fmt)"),
    ]


def _variables() -> dict[str, str]:
    """Large literal tables, held in session variables so that every call of
    a function does not carry (and re-parse) them."""
    frm, to, expand, _ = accent_tables()
    hard = sorted(expand)
    pad = "\ue000"
    return {
        "accent_from": frm,
        "accent_to": to,
        "hard_chars": "".join(hard),
        "hard_first": "".join(expand[h][0] for h in hard),
        "hard_second": "".join(expand[h][1] for h in hard),
        "hard_third": "".join(expand[h][2] if len(expand[h]) > 2 else pad for h in hard),
    }


_READY: set[tuple[int, int]] = set()


def _ready(spark: SparkSession) -> bool:
    """Whether the functions and their tables resolve in ``spark`` (a cloned
    session, as a streaming batch gets, may have the functions but not the
    variables)."""
    from pyspark.errors import AnalysisException

    try:
        spark.sql(f"SELECT {PREFIX}hard_third IS NULL, {PREFIX}parse_candidate('', NULL) IS NULL")
    except AnalysisException:
        return False
    return True


def ensure(spark: SparkSession | None = None) -> SparkSession:
    """Define the functions and their tables in ``spark`` (the active session
    by default) unless they already resolve there."""
    # The active session is per thread; fall back to the process's session.
    spark = spark or SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    key = (id(spark), id(spark._jsparkSession))
    if key in _READY or _ready(spark):
        _READY.add(key)
        return spark
    for name, value in _variables().items():
        spark.sql(f"DECLARE OR REPLACE VARIABLE {PREFIX}{name} STRING DEFAULT {sql_str(value)}")
    defs = _definitions()
    early = (
        "expand_multi", "ts0", "ts1", "ts2", "fmt0", "fmt1", "fmt2",
        "pick_format", "pick_time", "readings_format", "readings_time",
    )
    order = sorted(defs, key=lambda d: early.index(d[0]) if d[0] in early else len(early))
    for name, params, returns, body in order:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {PREFIX}{name}({params}) RETURNS {returns} RETURN {body}"
        )
    _READY.add(key)
    return spark


def call(name: str, *cols: Column) -> Column:
    """Call one of the functions (defining them in the active session first)."""
    ensure()
    return F.call_function(PREFIX + name, *cols)
