"""Text transforms as Spark ``Column`` builders.

Every function takes a ``Column`` (or a column name) and returns a ``Column``
built only from Spark SQL expressions, so it runs inside whole-stage code
generation on the executors.  NULL in gives NULL out.

White space everywhere means Python's notion of it (see
:mod:`sparkscrub.functions.unicode`), not Spark's ``trim`` (which only
removes U+0020).
"""

from __future__ import annotations

import codecs
from functools import lru_cache
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkscrub.functions import regex as rx
from sparkscrub.functions import sqlfuncs
from sparkscrub.functions.unicode import WHITESPACE_CHARS, WS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: ColumnOrName) -> Column:
    """Stringify any input, as the transforms do before working on text."""
    return _col(c).cast("string")


def trim(c: ColumnOrName) -> Column:
    """Strip white space at both ends; inner spacing, case and accents stay."""
    return sqlfuncs.call("trim", as_text(c))


def squish(c: ColumnOrName) -> Column:
    """Trim, then turn every run of white space into one U+0020."""
    return sqlfuncs.call("squish", as_text(c))


def strip_accents(c: ColumnOrName) -> Column:
    """Canonical decomposition (NFD) with every nonspacing mark removed.

    Nothing is recomposed: ``ñ`` becomes ``n`` while ``ß``, ``ø``, ``ł`` stay.
    Pure ASCII text is returned as is.  Otherwise single-character results
    go through one ``translate``; the rare characters that decompose into
    several base characters (Hangul syllables, a few Indic vowel signs) take
    a path that only rows containing them pay for.  Nonspacing marks are
    deleted by the same ``translate``.  See
    :mod:`sparkscrub.functions.sqlfuncs` for the expression.
    """
    return sqlfuncs.call("strip_accents", as_text(c))


def normalize_text(
    c: ColumnOrName, lowercase: bool = True, strip_accents: bool = True, trim: bool = True
) -> Column:
    """Collapse white space, lower-case and strip accents, in that order.

    Each step can be switched off.  The result of the default settings has
    no upper-case letter, no nonspacing mark and no leading, trailing or
    doubled space, and applying it twice changes nothing.
    """
    s = as_text(c)
    if trim:
        s = squish(s)
    if lowercase:
        s = F.lower(s)
    if strip_accents:
        s = _strip_accents(s)
    return s


_strip_accents = strip_accents


def remove_pattern(c: ColumnOrName, pattern: str, collapse: bool = True) -> Column:
    """Delete every case-insensitive match of ``pattern`` (a Python regex).

    With ``collapse`` (the default) white space is then squished; without it
    the remaining text is left exactly as it was.
    """
    s = F.regexp_replace(as_text(c), rx.to_java(pattern, ignore_case=True), "")
    return squish(s) if collapse else s


def regex_extract(
    c: ColumnOrName, pattern: str, group: int | str = 1, as_type: str | None = None
) -> Column:
    """A capture group of the leftmost case-insensitive match, NULL if none.

    ``group`` is a number or the name of a ``(?P<name>...)`` group.  With
    ``as_type='int'`` the text becomes a 64-bit integer (any Unicode decimal
    digits; NULL when it does not parse or does not fit).
    """
    java = rx.to_java(pattern, ignore_case=True)
    index = rx.group_index(pattern, group)
    s = as_text(c)
    extracted = F.when(s.rlike(java), F.regexp_extract(s, java, index))
    if as_type == "int":
        return to_long_digits(extracted)
    return extracted


def to_long_digits(c: ColumnOrName) -> Column:
    """Digits of any script as a 64-bit integer; NULL on junk or overflow."""
    from sparkscrub.functions.unicode import decimal_digit_tables

    frm, to = decimal_digit_tables()
    return F.translate(_col(c), frm, to).try_cast("bigint")


def strip_leading_zeros(c: ColumnOrName) -> Column:
    """Drop leading zeros of an all-ASCII-digit value, keeping one digit.

    ``007`` -> ``7``, ``000`` -> ``0``; ``-007``, ``007.0``, `` 007`` and any
    other text are left alone.  Works on digit strings of any length.
    """
    return F.regexp_replace(as_text(c), r"^0+(?=[0-9]+\z)", "")


def _segments(c: ColumnOrName, delimiter: str) -> Column:
    """Split on the literal ``delimiter`` and trim every segment."""
    if delimiter == "":
        raise ValueError("split delimiter must not be empty")
    quoted = re.escape(delimiter)
    s = as_text(c)
    if any(ch in WHITESPACE_CHARS for ch in delimiter):
        return F.transform(F.split(s, quoted, -1), lambda x: trim(x))
    # Trimming each segment is the same as removing white space around every
    # delimiter and at both ends; this keeps the work in plain expressions.
    tidy = trim(F.regexp_replace(s, WS + "*" + quoted + WS + "*", rx.java_replacement(delimiter)))
    return F.split(tidy, quoted, -1)


def split_by(c: ColumnOrName, delimiter: str = ">", index: int = 0) -> Column:
    """The trimmed segment at 0-based ``index`` (negative counts from the end).

    Empty segments count; an index past either end gives NULL.
    """
    parts = _segments(c, delimiter)
    pos = index + 1 if index >= 0 else index
    return F.try_element_at(parts, F.lit(pos))


def split_by_rest(
    c: ColumnOrName, delimiter: str = ">", start_index: int = 2, join_with: str = " > "
) -> Column:
    """Trimmed segments from ``start_index`` on, joined by ``join_with``.

    NULL when there are no segments from that index on.
    """
    parts = _segments(c, delimiter)
    n = F.size(parts)
    if start_index >= 0:
        start = F.lit(start_index + 1)
        has_rest = n > start_index
    else:
        start = F.greatest(n + start_index + 1, F.lit(1))
        has_rest = n > 0
    return F.when(has_rest, F.array_join(F.slice(parts, start, n - start + 1), join_with))


_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_WHOLE = r"^([+-]?[0-9]+)\.0*\z"
_EXPONENT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+\z"


def to_double(c: ColumnOrName) -> Column:
    """The value of a decimal number written as text (surrounding white space
    allowed), else NULL.  ``inf``, ``nan``, ``1d`` and the empty text are junk."""
    t = trim(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def to_long(c: ColumnOrName) -> Column:
    """A whole decimal number written as text, as a 64-bit integer.

    ``7``, `` 7 ``, ``7.0`` and ``1e3`` parse; ``1.5``, ``0012-A``, ``inf``,
    the empty text and values outside the 64-bit range give NULL.
    """
    t = trim(c)
    dec = t.try_cast("decimal(38,18)")
    # The decimal has 18 places; a value that it rounds is not whole.
    exact = dec.cast("double") == t.try_cast("double")
    return (
        F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
        .when(t.rlike(_WHOLE), F.regexp_extract(t, _WHOLE, 1).try_cast("bigint"))
        .when(t.rlike(_EXPONENT) & exact & (dec == F.floor(dec)), dec.try_cast("bigint"))
    )


def cast_type(c: ColumnOrName, to: str = "string") -> Column:
    """Cast to ``string``, ``int`` (64-bit) or ``float`` (double); junk is NULL.

    Any other target leaves the column unchanged.
    """
    if to == "string":
        return as_text(c)
    if to == "int":
        return to_long(as_text(c))
    if to == "float":
        return to_double(as_text(c))
    return _col(c)


def keep_latin1(c: ColumnOrName) -> Column:
    """Remove every character outside U+0000-U+00FF; the rest is unchanged."""
    return F.regexp_replace(as_text(c), r"[^\x{0}-\x{FF}]", "")


@lru_cache(maxsize=32)
def _outside(encoding: str) -> str | None:
    """A pattern for characters that an encoding cannot hold; None if it holds
    all, or is not known."""
    try:
        name = codecs.lookup(encoding).name
    except LookupError:
        return None
    if name.startswith("utf"):
        return None
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    held = sorted(set(map(ord, every.encode(name, errors="ignore").decode(name, errors="ignore"))))
    starts = [a for a, b in zip(held, [-2, *held]) if a != b + 1]
    ends = [a for a, b in zip(held, [*held[1:], -2]) if b != a + 1]
    return "[^" + "".join(rf"\x{{{a:X}}}-\x{{{b:X}}}" for a, b in zip(starts, ends)) + "]"


def keep_encodable(c: ColumnOrName, encoding: str) -> Column:
    """Drop the characters ``encoding`` (any codec name) cannot hold, as an
    expression.  An unknown encoding leaves the text unchanged."""
    pattern = _outside(encoding)
    return as_text(c) if pattern is None else F.regexp_replace(as_text(c), pattern, "")


#: Texts that spreadsheet and CSV readers treat as a missing value, exactly
#: as written (case-sensitive, no surrounding spaces).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_tokens_to_null(c: ColumnOrName, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL where the whole text is one of the missing-value tokens."""
    col = as_text(c)
    return F.when(~col.isin(*tokens) | col.isNull(), col)


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL where the text is empty or only white space."""
    col = _col(c)
    return F.when(trim(col) != "", col)
