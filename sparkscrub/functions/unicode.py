"""Unicode tables that the text transforms need, derived from ``unicodedata``.

Spark has no Unicode normalisation function, so canonical decomposition
followed by the removal of nonspacing marks is rebuilt from three pieces,
all generated by rule at import time (never typed in by hand):

* translate tables: every character whose decomposition, once its
  nonspacing marks are dropped, is a single other character (``é`` ->
  ``e``), and, to be deleted, every nonspacing mark (category Mn) and every
  character that decomposes into marks only.  Used with ``translate``,
  which costs one lookup per character.
* ``EXPAND``: the few characters whose decomposition leaves several
  characters (Hangul syllables, some Indic vowel signs).  Used only on rows
  that contain one of them.

White space follows Python's ``str.isspace``: the Unicode white space
characters plus U+001C-U+001F and U+0085.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

# Characters Python treats as white space in str.strip / str.split / re's \s.
WHITESPACE_CHARS = "".join(
    chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace()
)


def _java_class_escape(cp: int) -> str:
    return "\\x{%X}" % cp


def _ranges(codepoints: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in sorted(codepoints):
        if out and cp == out[-1][1] + 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def java_char_class_body(codepoints: list[int]) -> str:
    """The inside of a Java regex character class matching ``codepoints``."""
    parts = []
    for lo, hi in _ranges(codepoints):
        if lo == hi:
            parts.append(_java_class_escape(lo))
        else:
            parts.append(_java_class_escape(lo) + "-" + _java_class_escape(hi))
    return "".join(parts)


#: Inside of a character class for white space (usable inside ``[...]``).
#: Unicode's White_Space property plus U+001C-U+001F is exactly Python's set
#: (checked by the tests); a property test is one lookup per character.
WS_BODY = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
#: Java regex matching one white space character.
WS = "[" + WS_BODY + "]"
#: Java regex matching one non-white-space character.
NOT_WS = "[^" + WS_BODY + "]"


def _strip_marks(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


@lru_cache(maxsize=1)
def accent_tables() -> tuple[str, str, dict[str, str], str]:
    """(translate-from, translate-to, multi-character expansions, Java class of the marks)."""
    singles_from, singles_to, deletions = [], [], []
    expand: dict[str, str] = {}
    mn: list[int] = []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        cat = unicodedata.category(ch)
        if cat == "Mn":
            mn.append(cp)
            deletions.append(ch)
            continue
        if unicodedata.decomposition(ch) == "" and not (0xAC00 <= cp <= 0xD7A3):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        kept = _strip_marks(ch)
        if len(kept) == 1:
            if kept != ch:
                singles_from.append(ch)
                singles_to.append(kept)
        elif len(kept) == 0:
            deletions.append(ch)
        else:
            expand[ch] = kept
    # translate() deletes characters of `from` that have no partner in `to`,
    # so the deletions go last.
    frm = "".join(singles_from) + "".join(deletions)
    to = "".join(singles_to)
    return frm, to, expand, "[" + java_char_class_body(mn) + "]"


@lru_cache(maxsize=1)
def decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, for ``translate``."""
    frm, to = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF or cp < 128:
            continue
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            frm.append(ch)
            to.append(str(unicodedata.decimal(ch)))
    return "".join(frm), "".join(to)
