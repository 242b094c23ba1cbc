"""Conversation repair against a search through all edits.  All turns are made
up here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from sparkscrub.llm import conversation_repair
from sparkscrub.llm.conversation_repair import repair_conversations, repaired_digests

NAMES = {"u": "user", "a": "assistant"}


def search(rows: list[tuple[str, str]]) -> tuple[str, int, str]:
    """The edits of least cost and then first in the alphabet that turn rows of
    (role initial, fault) into a sound conversation: their initials, their cost
    and the initials of the roles that result."""
    queue, best, found = [(0, "", 0, "")], {}, []
    while queue:
        cost, audit, i, out = heapq.heappop(queue)
        if found and cost > found[0][1]:
            break
        if not re.fullmatch("s?(ua)*u?", out) or best.setdefault((i, out[-1:]), cost) < cost:
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            found.append((audit, cost, out))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", i, out + role))
        if i < len(rows):
            role, fault = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, out))
            if fault in ("", "truncated"):
                left = cost + (fault == "truncated")
                heapq.heappush(queue, (left, audit + "K", i + 1, out + (role or "-")))
                for new in "ua":
                    heapq.heappush(queue, (left + 2, audit + "R", i + 1, out + new))
    return min(found)


def expected(turns: list[tuple]) -> dict[str, object]:
    """All results for the turns (number, role, text) of one conversation."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    key = lambda row: hashlib.md5(f"{row[1]}\0{row[2]}".encode()).hexdigest()
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], key(row)))
    seen, faults = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    audit, cost, out = search(list(zip(initials, faults)))
    lines, left, roles = [], iter(rows), iter(out)
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            role = next(roles)
            lines.append(f"{row[1] if edit == 'K' else NAMES[role]}:{row[2] if row else ''}")
    numbers = {turn for turn, *_ in rows if turn is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "lines": lines,
    }


def test_cheapest_edits_equal_a_search():
    rng = random.Random(2)
    for _ in range(1500):
        rows = [(rng.choice("suuaaax"), rng.choice(["", "", "", *conversation_repair.FAULTS[1:]])) for _ in range(rng.randrange(10))]
        kinds = [conversation_repair.kind_of("suax".index(role), conversation_repair.FAULTS.index(fault)) for role, fault in rows]
        edits, cost = conversation_repair.cheapest_edits(kinds)
        together = "".join(edits)
        assert (re.sub("[sua]", "", together), cost, "".join(re.findall("[IKR](.)", together))) == search(rows)


def test_tables_do_not_depend_on_the_block(monkeypatch):
    rng = random.Random(3)
    kinds = [[rng.randrange(conversation_repair.KINDS) for _ in range(rng.randrange(40))] for _ in range(50)]
    found = [conversation_repair.cheapest_edits(k) for k in kinds]
    monkeypatch.setattr(conversation_repair, "BLOCK", 1)
    conversation_repair.tables.cache_clear()
    assert [conversation_repair.cheapest_edits(k) for k in kinds] == found
    conversation_repair.tables.cache_clear()


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(9)
    text = lambda: rng.choice(["Hola.", "¿Qué tal?", "sin punto", "", " \t\n", None, "Vale!  \n", "\xa0", "fin.\x0b", "fin.\x85", "a\nb."])
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
    made = {k: [(rng.choice([None, *range(9)]), role(), text()) for _ in range(rng.randrange(1, 9))] for k in range(120)}
    made[None] = [(0, "user", "Sin id."), (1, "assistant", "Sí.")]
    made[500] = [(0, "user", "Otra vez.")] * 30 + [(1, "assistant", "Ya.")]
    made[501] = [(k, ("user", "assistant")[k % 2], f"Turno {k}.") for k in range(400) if k != 77]
    return made


def test_repair_equals_a_search(spark, conversations):
    rows = [(k, *row, 1, "x") for k, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "c long, n long, role string, text string, part int, edit string")
    repair = repair_conversations(turns, "c", "n")
    report = {r.c: r.asDict() for r in repair.report.collect()}
    edits = sorted(repair.turns.collect(), key=lambda r: r.place)
    digests = {r.c: r.repaired_sha256 for r in repaired_digests(repair.turns, "c").collect()}
    assert report.keys() == conversations.keys()
    for k, found in conversations.items():
        wanted = expected(found)
        lines = wanted.pop("lines")
        assert report[k] == {"c": k, **wanted}
        assert [f"{r.role}:{r.text}" for r in edits if r.c == k and r.edit != "D"] == lines
        assert "".join(r.edit for r in edits if r.c == k) == wanted["audit"]
        assert digests.get(k) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.count() == repair.turns.count() == repaired_digests(repair.turns).count() == 0
