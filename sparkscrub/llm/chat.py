"""Reading chat transcripts back into turns with roles.

A transcript is plain text in which a line may name its speaker ("User:",
"### Assistant:", "Marta:") or not.  A hidden Markov model walks the lines:
its states say who speaks and whether the line begins a turn, its observations
are the speaker marker and the line's shape.  The most likely path gives the
turns, also where markers are missing or only names are given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkscrub.llm.common import id_and_text
from sparkscrub.session import ship_package

ROLES = ("system", "user", "assistant")

#: Words that name a role when they stand before a colon.
ROLE_WORDS = {
    "system": ("system", "instructions", "context", "prompt"),
    "user": ("user", "human", "customer", "question", "q", "me", "client"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "agent", "model", "answer", "a", "gpt"),
}
_ROLE_OF = {word: k for k, role in enumerate(ROLES) for word in ROLE_WORDS[role]}

_MARKER = re.compile(r"\s*(?:#{1,6}\s*|\*\*|\[|<)?([^\W\d_][\w .-]{0,30}?)(?:\*\*|\]|>)?\s*:(?:\*\*)?(?:\s+|$)")

#: Probability of who speaks next, by who spoke last (rows and columns in the
#: order of ROLES), and of who speaks first.
NEXT = np.array([[0.02, 0.90, 0.08], [0.01, 0.07, 0.92], [0.01, 0.92, 0.07]])
FIRST = np.array([0.25, 0.70, 0.05])

#: Probability that a line of a role's turn is short (up to 80 characters),
#: medium (up to 400) or long, and that a line ends in a question mark.
LENGTHS = np.array([[0.45, 0.45, 0.10], [0.40, 0.45, 0.15], [0.20, 0.35, 0.45]])
QUESTION = np.array([0.02, 0.30, 0.05])


def _observe(lines: list[str]) -> tuple[list[str | None], list[str]]:
    """The speaker marker of each line (lower case, None without) and the rest
    of the line.  Unknown names count as markers if they come at least twice."""
    found = [_MARKER.match(line) for line in lines]
    names = [m[1].strip().lower() if m else None for m in found]
    markers = [n if n in _ROLE_OF or n is not None and names.count(n) > 1 else None for n in names] if len(lines) < 1000 else _frequent(names)
    return markers, [line[m.end() :] if n is not None else line for line, m, n in zip(lines, found, markers)]


def _frequent(names: list[str | None]) -> list[str | None]:
    counts: dict[str | None, int] = {}
    for n in names:
        counts[n] = counts.get(n, 0) + 1
    return [n if n in _ROLE_OF or n is not None and counts[n] > 1 else None for n in names]


def _walk(begin: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely state of each line, role + 3 if it begins a
    turn.  Given are log-likelihoods ``(lines, roles)`` of both kinds."""
    score = np.r_[np.full(3, -np.inf), np.log(FIRST) + begin[0]]
    back = np.zeros((len(begin), 6), np.int8)
    change = np.log(NEXT)
    roles = np.arange(3)
    for t in range(1, len(begin)):
        best = np.maximum(score[:3], score[3:])
        which = np.where(score[3:] >= score[:3], roles + 3, roles)
        new = best[:, None] + change
        frm = new.argmax(0)
        back[t] = np.r_[which, which[frm]]
        score = np.r_[best + inside[t], new[frm, roles] + begin[t]]
    path = np.empty(len(begin), np.int8)
    path[-1] = score.argmax()
    for t in range(len(begin) - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def parse_transcript(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn; none for a blank text."""
    lines = text.split("\n")
    markers, rests = _observe(lines)
    filled = [k for k, (m, r) in enumerate(zip(markers, rests)) if m is not None or r.strip()]
    if not filled:
        return []
    after_gap = np.array([k == 0 or not lines[k - 1].strip() for k in filled])
    marked = np.array([markers[k] is not None for k in filled])
    sizes = np.digitize([len(rests[k]) for k in filled], [80.5, 400.5])
    asks = np.array([rests[k].rstrip().endswith("?") for k in filled])
    shape = np.log(LENGTHS[:, sizes].T) + np.where(asks[:, None], np.log(QUESTION), np.log(1 - QUESTION))
    # A new turn mostly has a marker, or else follows an empty line.
    begin = shape + np.log(np.where(marked, 0.9, np.where(after_gap, 0.09, 0.0005)))[:, None]
    inside = shape + np.log(np.where(marked, 0.0005, np.where(after_gap, 0.05, 0.9)))[:, None]
    names = sorted({markers[k] for k in filled if markers[k] is not None})
    spoken = np.array([names.index(markers[k]) if markers[k] is not None else len(names) for k in filled])
    belief = np.ones((len(names) + 1, 3))
    for n, name in enumerate(names):
        belief[n] = [0.98 if _ROLE_OF.get(name) == r else 0.01 for r in range(3)] if name in _ROLE_OF else 1 / 3
    path = np.empty(0)
    for _ in range(4):  # what a name stands for is learnt from the path before
        path = _walk(begin + np.log(belief)[spoken], inside)
        for n, name in enumerate(names):
            if name not in _ROLE_OF:
                counts = np.bincount(path[spoken == n] % 3, minlength=3) + 0.2
                belief[n] = counts / counts.sum()
    turns: list[tuple[str, list[str]]] = []
    for before, k, state in zip([-1, *filled], filled, path):
        if state >= 3:
            turns.append((ROLES[state - 3], [rests[k]]))
        else:  # blank lines within a turn belong to its text
            turns[-1][1].extend(rests[before + 1 : k + 1])
    return [(role, "\n".join(parts).strip()) for role, parts in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in one canonical form.  Turns of one role in a row are joined; a
    text cannot forge a marker, as "<|" in it becomes "< |"."""
    joined = [(role, "\n".join(t for _, t in group)) for role, group in groupby(turns, key=lambda t: t[0])]
    return "".join(f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n" for role, text in joined)


def format_chats(transcripts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """A row per row of ``transcripts``: the id column, ``turns`` (array of
    ``role`` and ``text``), ``n_turns`` and ``chat`` (the turns rendered).

    NULL and blank transcripts have no turns and an empty chat."""
    ship_package(transcripts.sparkSession)
    rows = id_and_text(transcripts, id_col, text_col)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse_transcript(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "turns": pa.array([[{"role": r, "text": t} for r, t in turns] for turns in parsed], pa.list_(turn)),
                "n_turns": pa.array([len(turns) for turns in parsed], pa.int32()),
                "chat": pa.array([render(turns) for turns in parsed], pa.string()),
            })

    schema = f"id {rows.schema['id'].dataType.simpleString()}, turns array<struct<role: string, text: string>>, n_turns int, chat string"
    return rows.mapInArrow(parse, schema).withColumnRenamed("id", id_col)
