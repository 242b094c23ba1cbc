"""Python regular expressions, as specs write them, for Spark's Java regex engine.

Specs are written with Python's ``re`` syntax.  Java's engine agrees on most
of it; the differences that change results are rewritten here:

* ``\\s``/``\\S`` use Python's white space set (Java's lacks U+001C-U+001F),
* ``\\d``/``\\D`` mean any Unicode decimal digit and ``\\w``/``\\W`` any letter,
  digit or underscore, as in Python 3,
* ``\\Z`` (end of text in Python) becomes ``\\z``,
* only ``\\n`` ends a line for ``.``, ``^`` and ``$`` (Java also stops at
  ``\\r``, U+0085, U+2028 and U+2029 by default),
* named groups ``(?P<name>...)`` become plain groups (Java does not accept
  the ``P`` form or underscores in names) and ``(?P=name)`` a numbered
  back-reference; :func:`group_index` maps a name to its number.

Matching is Unicode-aware and, where asked, case-insensitive with Unicode
case folding.  Patterns are validated with Python's own compiler first.
"""

from __future__ import annotations

import re

from sparkscrub.functions.unicode import WS_BODY

_DIGIT = r"\p{Nd}"
_WORD = r"\p{L}\p{N}_"


def validate(pattern: str) -> re.Pattern:
    """Compile with Python's ``re``; raises ``re.error`` on a bad pattern."""
    return re.compile(pattern)


def group_index(pattern: str, group: int | str) -> int:
    """The number of a capture group given by number or by name."""
    compiled = validate(pattern)
    if isinstance(group, str) and not group.isdigit():
        if group not in compiled.groupindex:
            raise ValueError(f"pattern has no group named {group!r}: {pattern!r}")
        return compiled.groupindex[group]
    index = int(group)
    if index < 0 or index > compiled.groups:
        raise ValueError(f"pattern has {compiled.groups} groups, not {index}: {pattern!r}")
    return index


def to_java(pattern: str, ignore_case: bool = False) -> str:
    """Rewrite a Python pattern so Java's engine matches the same text."""
    compiled = validate(pattern)
    names = compiled.groupindex
    out: list[str] = []
    i, n = 0, len(pattern)
    in_class = False
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            if nxt == "s":
                out.append(WS_BODY if in_class else "[" + WS_BODY + "]")
            elif nxt == "S":
                if in_class:
                    raise ValueError(r"\S inside a character class is not supported")
                out.append("[^" + WS_BODY + "]")
            elif nxt == "d":
                out.append(_DIGIT)
            elif nxt == "D":
                out.append(r"\P{Nd}")
            elif nxt == "w":
                out.append(_WORD if in_class else "[" + _WORD + "]")
            elif nxt == "W":
                if in_class:
                    raise ValueError(r"\W inside a character class is not supported")
                out.append("[^" + _WORD + "]")
            elif nxt == "Z":
                out.append(r"\z")
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if in_class:
            if ch == "]" and not (out and out[-1] in ("[", "[^")):
                in_class = False
            elif ch == "[":
                # A literal '[' inside a class needs escaping in Java.
                out.append("\\[")
                i += 1
                continue
            out.append(ch)
            i += 1
            continue
        if ch == "[":
            in_class = True
            if pattern.startswith("[^", i):
                out.append("[^")
                i += 2
            else:
                out.append("[")
                i += 1
            if i < n and pattern[i] == "]":
                out.append("\\]")
                i += 1
            continue
        if pattern.startswith("(?P<", i):
            end = pattern.index(">", i)
            out.append("(")
            i = end + 1
            continue
        if pattern.startswith("(?P=", i):
            end = pattern.index(")", i)
            out.append("\\" + str(names[pattern[i + 4 : end]]))
            i = end + 1
            continue
        out.append(ch)
        i += 1
    # d: only \n ends a line for '.', '^' and '$', as in Python.
    flags = "(?iUd)" if ignore_case else "(?Ud)"
    return flags + "".join(out)


def java_replacement(text: str) -> str:
    """Quote literal text for use as a Java regex replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")
