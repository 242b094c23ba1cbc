"""Date-time parsing and rendering as Spark ``Column`` builders.

Values are parsed into ``TIMESTAMP_NTZ`` (wall-clock time, no zone), so no
session time zone or daylight-saving gap can move or reject a value.

Two parsing modes:

* an explicit strftime format (``%Y %m %d %H %M %S %f`` and literal text);
  the whole text must fit and the date must exist;
* the candidate formats a spec gets when it gives none: ISO year-month-day
  with optional time (space or ``T``, minutes, optional seconds and
  fraction), then month/day/year, then day/month/year, the last two also
  with ``-`` and an optional ``hour:minute[:second]``.

:func:`candidate_format` names the first candidate that parses a value, as a
strftime pattern; :func:`parse_with_candidate` parses a value under such a
name (the value must have exactly that shape); :func:`parse_first_fit`
parses each value by its own first fitting candidate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkscrub.functions import sqlfuncs
from sparkscrub.functions.text import ColumnOrName, as_text

#: strftime fields this module understands: directive -> (regex, field name).
_DIRECTIVES = {
    "Y": ("([0-9]{4})", "year"),
    "m": ("([0-9]{1,2})", "month"),
    "d": ("([0-9]{1,2})", "day"),
    "H": ("([0-9]{1,2})", "hour"),
    "M": ("([0-9]{2})", "minute"),
    "S": ("([0-9]{2})", "second"),
    "f": ("([0-9]{1,6})", "fraction"),
}


def _timestamp(year, month, day, hour=None, minute=None, second=None, fraction=None) -> Column:
    """``try_make_timestamp_ntz`` from text fields; NULL for impossible values."""

    def num(x):
        # Absent time fields are zero; the shape regexes guarantee the date fields.
        return F.lit(0) if x is None else F.coalesce(x.try_cast("int"), F.lit(0))

    micros = num(second).cast("bigint") * 1000000
    if fraction is not None:
        micros = micros + F.coalesce(F.rpad(fraction, 6, "0").try_cast("bigint"), F.lit(0))
    sec = (micros.cast("decimal(16,0)") / F.lit(1000000)).cast("decimal(16,6)")
    # make_timestamp would roll a 60th second over into the next minute, and
    # year 0 is not a calendar year for date-time text.
    valid = (num(second) < 60) & (num(year) >= 1)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(num(year), num(month), num(day), num(hour), num(minute), sec),
    )


def strftime_regex(fmt: str) -> tuple[str, list[str]]:
    """A Java regex for ``fmt`` and the field captured by each group."""
    pattern, fields = ["^"], []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            d = fmt[i + 1]
            if d == "%":
                pattern.append("%")
            elif d in _DIRECTIVES:
                rx, name = _DIRECTIVES[d]
                if name in fields:
                    raise ValueError(f"field %{d} twice in format {fmt!r}")
                pattern.append(rx)
                fields.append(name)
            else:
                raise ValueError(f"unsupported directive %{d} in format {fmt!r}")
            i += 2
        else:
            pattern.append(re.escape(ch))
            i += 1
    pattern.append(r"\z")
    if not {"year", "month", "day"} <= set(fields):
        raise ValueError(f"format {fmt!r} needs %Y, %m and %d")
    return "".join(pattern), fields


def parse_datetime(c: ColumnOrName, fmt: str) -> Column:
    """Parse text with one strftime format; text that does not fit is NULL."""
    pattern, fields = strftime_regex(fmt)
    s = as_text(c)
    groups = {name: F.regexp_extract(s, pattern, i + 1) for i, name in enumerate(fields)}
    return F.when(s.rlike(pattern), _timestamp(**groups))


def candidate_format(c: ColumnOrName) -> Column:
    """The strftime name of the first candidate format that parses the value."""
    return sqlfuncs.call("candidate_format", as_text(c))


def parse_with_candidate(c: ColumnOrName, fmt: ColumnOrName) -> Column:
    """Parse with a candidate format given per row (as :func:`candidate_format`
    names it).  The value must have exactly that format's fields and
    separators; impossible dates are NULL."""
    f = F.col(fmt) if isinstance(fmt, str) else fmt
    return sqlfuncs.call("parse_candidate", as_text(c), f)


def fitting_formats(c: ColumnOrName) -> Column:
    """The strftime names of all candidate formats that parse the value: none,
    one, or two where the text can be read with the month or the day first."""
    first = candidate_format(c)
    swapped = F.regexp_replace(first, "^%m(.)%d", "%d$1%m")
    also = F.when((swapped != first) & parse_with_candidate(c, swapped).isNotNull(), swapped)
    return F.array_compact(F.array(first, also))


def parse_first_fit(c: ColumnOrName) -> Column:
    """Parse each value alone with the first candidate format that fits it."""
    return sqlfuncs.call("parse_candidate", as_text(c), F.lit(None).cast("string"))


def parse_inferred_value(c: ColumnOrName, fmt: ColumnOrName) -> Column:
    """Parse with a file's inferred format, or, where the format is NULL
    (the file's first value fit no candidate), by the value's own first
    fitting candidate."""
    f = F.col(fmt) if isinstance(fmt, str) else fmt
    return sqlfuncs.call("parse_candidate", as_text(c), f)


def to_isoformat(c: ColumnOrName) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when microseconds are non-zero."""
    col = F.col(c) if isinstance(c, str) else c
    s = col.cast("timestamp_ntz").cast("string")
    return F.when(F.length(s) > 19, F.rpad(s, 26, "0")).otherwise(s)
