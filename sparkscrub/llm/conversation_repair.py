"""Repairing conversations whose turns are missing, doubled, cut off or misnamed.

A sound conversation is an optional system turn and then user and assistant turns
by turns, or nothing.  The cheapest edits that make one sound are found from the
costs that remain after each turn, one for each state that the turns so far can be
in.  Costs that differ by a constant are alike, so only a few vectors exist.  For
every vector and every possible block of turns, a table holds the vector before
the block (the method of the Four Russians): a conversation is walked from its end
block by block.  To read off the edits, each block is then opened up again
backwards, which gives exact costs at every turn, so that ties can be decided.

Turns are kept in ranges of the whole table, and a long conversation lies in
several.  Only a letter for each turn is brought together per conversation, never
the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.session import saved, ship_package

#: Costs of the edits.  A turn that ends without a full stop costs one more if it stays.
DELETE, INSERT, RENAME, UNFINISHED = 3, 2, 2, 1

#: Turns in a block of the tables.
BLOCK = 4

ROLES = "sua"  # initials of the roles; a fourth kind stands for all others
FAULTS = ("", "blank", "duplicate", "truncated")
_SOUND_PAIRS = {"su", "ua", "au"}

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = {0: 2, 1: 2, 2: 3, 3: 2}  # by adding the turn that has to follow
_KEPT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}  # by keeping a turn of a role
_AT_END = (0, 2 * INSERT, INSERT, 0)

#: Kinds of turns: four roles, finished or not, and turns that have to go.
_GONE, KINDS = 8, 9


def kind_of(role: int, fault: int) -> int:
    return _GONE if FAULTS[fault] in ("blank", "duplicate") else 2 * role + (FAULTS[fault] == "truncated")


def _choices(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of all that can be done with one turn."""
    yield "D", DELETE, state
    if kind != _GONE:
        if (state, kind // 2) in _KEPT:
            yield "K", kind % 2 * UNFINISHED, _KEPT[state, kind // 2]
        yield "R", RENAME + kind % 2 * UNFINISHED, _NEXT[state]


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Remaining costs before a turn, from those after it."""
    costs = [min(cost + after[then] for _, cost, then in _choices(kind, state)) for state in range(4)]
    for _ in range(3):  # turns may be inserted before it
        costs = [min(costs[state], INSERT + costs[_NEXT[state]]) for state in range(4)]
    return tuple(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]], np.ndarray, np.ndarray]:
    """All vectors of remaining costs, less their minimum; for each vector after a
    turn of each kind, the one before it and the change of the minimum; and both
    for each block of turns, as a number with the first turn as highest digit."""
    vectors, then, lift = [_AT_END], [], []
    for vector in vectors:  # grows on the way
        then.append([])
        lift.append([])
        for kind in range(KINDS):
            costs = _before(kind, vector)
            plain = tuple(c - min(costs) for c in costs)
            if plain not in vectors:
                vectors.append(plain)
            then[-1].append(vectors.index(plain))
            lift[-1].append(min(costs))
    one, raised = np.array(then), np.array(lift)
    many, total = one, raised
    for _ in range(BLOCK - 1):  # one more turn in front
        total = (total[:, None, :] + raised[many].transpose(0, 2, 1)).reshape(len(vectors), -1)
        many = one[many].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, then, lift, many, total


@cache
def _opened(kinds: tuple[int, ...], after: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of a block, one text for each turn, and the state after it.  Of
    edits that cost the same, the first in the alphabet is taken."""
    costs = [tables()[0][after]]
    for kind in reversed(kinds):
        costs.append(_before(kind, costs[-1]))
    costs.reverse()
    edits = []
    for k, kind in enumerate(kinds):
        edit = ""
        while True:
            options = [(letter, costs[k + 1][then] + cost, then) for letter, cost, then in _choices(kind, state)]
            options.append(("I", INSERT + costs[k][_NEXT[state]], _NEXT[state]))
            letter, _, then = min(o for o in options if o[1] == costs[k][state])
            role = "" if letter == "D" else "-sua"[then]
            edit, state = edit + letter + role, then
            if letter != "I":
                break
        edits.append(edit)
    return tuple(edits), state


def cheapest_edits(kinds: list[int]) -> tuple[list[str], int]:
    """The edits of each turn of a conversation, and what all of them cost.

    A turn's edits are ``K`` (keep), ``R`` (rename) or ``D`` (delete), after an
    ``I`` for each turn inserted before it; what follows the last turn stands at
    its end.  All but ``D`` are followed by the initial of the resulting role."""
    _, then, lift, many, total = tables()
    first = len(kinds) % BLOCK
    blocks = np.array(kinds[first:], int).reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK - 1, -1, -1)
    vector, cost, after = 0, 0, []
    for block in blocks[::-1].tolist():
        after.append(vector)
        vector, cost = int(many[vector, block]), cost + int(total[vector, block])
    starts = range(first, len(kinds), BLOCK)
    if first:
        after.append(vector)
        starts = [0, *starts]
        for kind in reversed(kinds[:first]):
            vector, cost = then[vector][kind], cost + lift[vector][kind]
    cost += tables()[0][vector][0]
    edits, state = [], 0
    for start, vector in zip(starts, reversed(after)):
        found, state = _opened(tuple(kinds[start : start + BLOCK if start or not first else first]), vector, state)
        edits += found
    while edits and state in (1, 2):
        state = _NEXT[state]
        edits[-1] += "I" + "-sua"[state]
    return edits, cost


class Repair(NamedTuple):
    """``report`` has a row per conversation: its id, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours in the wrong order), ``cost`` and ``audit`` (initials of all
    edits).  ``turns`` has a row per edit: the id, ``place`` (sorts the turns of
    a conversation), ``edit``, ``role`` and ``text``, both NULL if deleted."""

    report: DataFrame
    turns: DataFrame


def _ends_sentence(text: Column) -> Column:
    return F.rtrim(F.translate(text, "\t\n\x0b\f\r", " " * 5)).rlike("[.!?]\\z")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find the faults of every conversation and the cheapest repair.

    Turns are taken by number, those without one first, and by role and a hash of
    the text where numbers are equal.  A turn is blank if it has no text,
    duplicate if an earlier one has its role and text, else truncated if it does
    not end in ``.``, ``!`` or ``?``; the first that applies counts.  Blank and
    duplicate turns have to go.  A NULL role or text counts as one space, and rows
    without a conversation id belong to one conversation."""
    spark = turns.sparkSession
    ship_package(spark)
    column = lambda name: F.coalesce(F.col(name), F.lit(" "))
    # Within a struct, a NULL id equals itself, also in joins.
    rows = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), column(role_col).alias("role"), column(text_col).alias("text"))
    rows = rows.withColumn("key", F.md5(F.concat_ws("\0", "role", "text")))
    order = ["conv", F.asc_nulls_first("turn"), "role", "key", "row"]
    rows = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).drop("row"), "turns")

    earlier = rows.groupBy("conv", "key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    text = F.col("text")
    # White space is what separates words in plain ASCII text.
    fault = F.when(~text.rlike("[^ \\t-\\r]"), 1).when(F.col("at") != F.col("first"), 2).when(~_ends_sentence(text), 3).otherwise(0)
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.left("role", F.lit(1))), F.lit(0))
    role = F.when(role == 0, 3).otherwise(role - 1)
    letters = rows.join(earlier, ["conv", "key"], "left").select("conv", "part", "at", F.char((65 + 4 * role + fault).cast("long")).alias("letter"))
    parts = letters.groupBy("conv", "part").agg(F.min("at").alias("first"), F.expr("listagg(letter) within group (order by at)").alias("letters"))
    whole = parts.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "first", "letters"))).alias("parts"))
    kind = whole.schema["conv"].dataType.simpleString()
    lists = "parts array<int>, firsts array<long>, edits array<array<string>>"
    found = saved(whole.mapInArrow(_repaired, f"conv {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, {lists}"), "repairs")

    numbers = rows.where("turn is not null").groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("long").alias("gaps"))
    report = found.drop("parts", "firsts", "edits").join(gaps, "conv", "left")
    report = report.select(F.col("conv.id").alias(conv_col), F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    pieces = found.select("conv", F.explode(F.arrays_zip("parts", "firsts", "edits")).alias("piece")).selectExpr("conv", "piece.parts part", "piece.firsts first", "piece.edits edits")
    rows = rows.join(pieces, ["conv", "part"]).select("conv", "at", "role", "text", F.posexplode(F.expr("regexp_extract_all(edits[cast(at - first as int)], '(D|[IKR][sua])', 1)")))
    edit, new = F.left("col", F.lit(1)), F.substr("col", F.lit(2))
    role = F.when(edit == "K", F.col("role")).when(new == "u", "user").when(new == "a", "assistant")
    text = F.when(edit == "I", "").when(edit != "D", F.col("text"))
    return Repair(report, rows.select(F.col("conv.id").alias(conv_col), F.struct("at", "pos").alias("place"), edit.alias("edit"), role.alias("role"), text.alias("text")))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {name: [] for name in (*FAULTS[1:], "illegal", "cost", "audit", "parts", "firsts", "edits")}
        for parts in batch.column("parts").to_pylist():
            codes = np.frombuffer("".join(p["letters"] for p in parts).encode(), np.uint8) - 65
            roles, faults = codes // 4, codes % 4
            pairs = roles[:-1] * 4 + roles[1:]
            sound = [ROLES.index(a) * 4 + ROLES.index(b) for a, b in _SOUND_PAIRS]
            edits, cost = cheapest_edits(_KINDS[codes].tolist())
            for k, fault in enumerate(FAULTS[1:], 1):
                out[fault].append(int((faults == k).sum()))
            out["illegal"].append(int((~np.isin(pairs, sound)).sum()))
            out["cost"].append(cost)
            out["audit"].append("".join(edits).translate(_WITHOUT_ROLES))
            ends = np.cumsum([0, *(len(p["letters"]) for p in parts)]).tolist()
            out["parts"].append([p["part"] for p in parts])
            out["firsts"].append([p["first"] for p in parts])
            out["edits"].append([edits[a:b] for a, b in zip(ends, ends[1:])])
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), *map(pa.array, out.values(), kinds)], ["conv", *out])


_KINDS = np.array([kind_of(code // 4, code % 4) for code in range(16)])
_WITHOUT_ROLES = str.maketrans("", "", ROLES)


def repaired_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``repaired_sha256`` of each conversation: the SHA-256 of its repaired turns
    as lines ``role:text``.  Conversations of which nothing is left have no row.

    The turns stream past in order, so a task never holds a whole conversation."""
    ship_package(turns.sparkSession)
    kept = turns.where("edit <> 'D'").select(F.struct(F.col(conv_col).alias("id")).alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = kept.schema["conv"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, None
        result = lambda: pa.RecordBatch.from_arrays([last, pa.array([found.hexdigest()])], ["conv", "repaired_sha256"])
        for batch in batches:
            convs = batch.column("conv")
            for k, (conv, line) in enumerate(zip(convs, batch.column("line"))):
                if found is None or conv != last[0]:
                    if found:
                        yield result()
                    last, found = convs.slice(k, 1), hashlib.sha256()
                else:
                    found.update(b"\n")
                found.update(line.as_py().encode())
        if found:
            yield result()

    rows = kept.repartition("conv").sortWithinPartitions("conv", "place")
    return rows.mapInArrow(digest, f"conv {kind}, repaired_sha256 string").select(F.col("conv.id").alias(conv_col), "repaired_sha256")
