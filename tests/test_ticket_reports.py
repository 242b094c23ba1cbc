"""Reports on dates, backlogs, distinct tickets and repeated texts, worked out
again in plain Python from the tables and the cleaned rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import tables

from sparkscrub.plans import followup, tickets, token_reports
from sparkscrub.sources.tables import read_table

DATES = {"fecha_creacion": "raw_fecha_de_creacion", "fecha_cierre": "raw_fecha_de_cierre", "fecha_solucion": "raw_fecha_de_solucion"}
TIMES = ("", " %H:%M", " %H:%M:%S", "T%H:%M", "T%H:%M:%S")
FORMATS = [d + t for d in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y") for t in TIMES if "T" not in t or d == "%Y-%m-%d"]


def read(text: str, fmt: str) -> str | None:
    try:
        return str(dt.datetime.strptime(text, fmt)) if not re.search(r"\s\s|^\s|\s$", text) else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_misread_dates(spark, scale):
    raw = {(r.source_file, r.line_no): r for r in tickets.null_tokens_to_null(spark, tables(scale)).collect()}
    mapped = {(r.source_file, r.line_no): r for r in tickets.project_mappings(spark, tables(scale)).collect()}
    fits = defaultdict(Counter)
    for (file, _), row in raw.items():
        for column in DATES.values():
            fits[file].update(f for f in FORMATS if row[column] and read(row[column], f))
    expected = set()
    for key, row in raw.items():
        best = fits[key[0]].most_common(2)
        if not best or len(best) == 2 and best[0][1] == best[1][1]:
            continue
        for target, column in DATES.items():
            after = read(row[column], best[0][0]) if row[column] else None
            if after and after != mapped[key][target]:
                expected.add((*key, target, row[column], mapped[key][target], after, best[0][0]))
    rows = followup.repair_misread_dates(spark, tables(scale)).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_distinct_tickets_to_date(spark):
    ids, files = defaultdict(set), defaultdict(set)
    for r in tickets.project_mappings(spark, tables("sf0.01")).select("source_file", "id").collect():
        if month := re.search(r"_(\d{4}-(?:0[1-9]|1[0-2]))_[^/]*$", r.source_file):
            files[month[1]].add(r.source_file)
            ids[month[1]] |= {r.id} - {None, "0"}
    rows = {r.month: r for r in followup.distinct_tickets_to_date(spark, tables("sf0.01")).collect()}
    assert rows.keys() == files.keys()
    for month, r in rows.items():
        total = len(set().union(*(ids[m] for m in ids if m <= month)))
        assert r.files == len(files[month])
        assert abs(r.tickets - len(ids[month])) <= 0.02 * len(ids[month]) and abs(r.tickets_to_date - total) <= 0.02 * total


def test_open_tickets_by_day(spark):
    master = {r.id: r for r in tickets.merge_ticket_master(spark, tables("sf0.01")).collect() if r.id not in (None, "0")}
    before = {(r.source_file, r.id, r.fecha_creacion, r.fecha_cierre, r.asunto): r.estado for r in tickets.project_mappings(spark, tables("sf0.01")).collect()}
    days = defaultdict(lambda: [0, 0])
    for r in master.values():
        status = before[r.source_file, r.id, r.fecha_creacion, r.fecha_cierre, r.asunto]
        unknown = status in ("cerrado", "resuelto", "cancelado") if r.fecha_cierre is None else r.fecha_cierre < (r.fecha_creacion or "")
        if r.fecha_creacion and not unknown:
            days[r.mesa_de_ayuda, r.fecha_creacion[:10]][0] += 1
            if r.fecha_cierre:
                days[r.mesa_de_ayuda, r.fecha_cierre[:10]][1] += 1
    rows = followup.open_tickets_by_day(spark, tables("sf0.01")).collect()
    assert {(r.mesa_de_ayuda, str(r.day)): [r.opened, r.closed] for r in rows} == days
    open_now = Counter()
    for r in sorted(rows, key=lambda r: r.day):
        open_now[r.mesa_de_ayuda] += r.opened - r.closed
        assert r.open_tickets == open_now[r.mesa_de_ayuda] >= 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repeated_text_cost(spark, scale):
    cells = defaultdict(Counter)
    for r in token_reports.flatten_cells(spark, tables(scale)).collect():
        cells[r.column_name][r.text] += 1
    models = {r.model: r for r in read_table(spark, tables(scale), "model_catalog").collect()}
    tokens = {(r.column_name, r.model): r.tokens for r in token_reports.token_totals_by_column(spark, tables(scale)).collect()}
    rows = token_reports.repeated_text_cost(spark, tables(scale)).collect()
    assert {(r.column_name, r.model) for r in rows} == tokens.keys() and len(rows) == len(tokens)
    for r in rows:
        assert (r.cells, r.distinct_texts, r.tokens) == (cells[r.column_name].total(), len(cells[r.column_name]), tokens[r.column_name, r.model])
        price = Decimal(str(models[r.model].usd_per_1k_input or 0))
        assert r.cost_saved == ((r.tokens - r.tokens_once) * price / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.tokens_once <= r.tokens
        if set(cells[r.column_name].values()) == {1}:
            assert r.tokens_once == r.tokens
