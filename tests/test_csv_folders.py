"""Loading folders of CSV files with different layouts."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa

from sparkscrub.plans.exports import load_ticket_folders
from sparkscrub.sources import csv_folders
from sparkscrub.sources.csv_folders import ends_inside, read_csv_folders

# Small exports made up for these tests.
FILES = {
    "norte/a {1}[b].csv": '﻿x;"y"\r\n1;"a\nb"\r\n;""\r\n3\r\n',
    "sur/b.csv": 'y,x,,y\n" ""q"" , ;",7,8,9\n',
    "sur/más/c.csv": "z|x\n \t|" + "k" * 200_000 + "\n",
    "sur/only header.csv": "x\ty\n",
    "sur/empty.csv": "",
    "sur/d.txt": "x;y\n5;6\n",
}


def _write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_layouts_and_odd_names(spark, scratch_dir):
    _write(scratch_dir, FILES)
    rows = read_csv_folders(spark, [scratch_dir], ["y", "x", "z"]).drop("file_path").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, rows), key=key) == sorted(
        [(1, "a\nb", "1", None), (2, "", None, None), (3, None, "3", None), (1, ' "q" , ;', "7", None), (1, None, "k" * 200_000, " \t")],
        key=key,
    )


def test_no_records(spark, scratch_dir):
    _write(scratch_dir, {"n/empty.csv": ""})
    rows = read_csv_folders(spark, [scratch_dir], ["x"])
    assert rows.columns == ["file_path", "line_no", "x"] and rows.count() == 0


def test_layout_does_not_change_tickets(spark, scratch_dir):
    one = {"a.csv": "ID;Estado;Asunto\n007;Abierto;a,b\n8;NA;\"c;d\"\n"}
    two = {"a.csv": "Asunto,ID,Estado\n\"a,b\",007,Abierto\nc;d,8,NA\n"}
    found = []
    for name, files in (("one", one), ("two", two)):
        _write(os.path.join(scratch_dir, name), files)
        rows = load_ticket_folders(spark, [os.path.join(scratch_dir, name)])
        found.append(sorted((r.line_no, r.raw_id, r.raw_estado, r.raw_asunto, r.raw_tipo) for r in rows.collect()))
    assert found[0] == found[1] == [(1, "007", "Abierto", "a,b", None), (2, "8", None, "c;d", None)]


TEXT = 'x;"y\nz"\r\n1;"a\r\nb;""c"""\n\n5" ;d"e\r\n"";"\n\n"\n"""";\n7;"last'


def records_of(parts: list[list[str]]) -> list[tuple[int, str]]:
    """Numbered records of a file that tasks read as ``parts``, lists of lines."""
    batch = lambda k, extra: pa.RecordBatch.from_pylist([{"file_path": "f", "part": k, "delimiter": ";", "line": line, **extra} for line in parts[k]])
    facts = pd.concat([b.to_pandas() for k in range(len(parts)) if parts[k] for b in csv_folders._parts(iter([batch(k, {})]))])
    starts = {r.part: {"inside": r.inside, "number": r.number} for r in csv_folders._starts(facts).itertuples()}
    rows = [r for k in starts for b in csv_folders._records(iter([batch(k, starts[k])])) for r in b.to_pylist()]
    found = {r["line_no"]: r["record"] for r in rows if r["whole"]}
    for r in sorted((r for r in rows if not r["whole"]), key=lambda r: r["part"]):
        found[r["line_no"]] = found[r["line_no"]] + "\n" + r["record"] if r["line_no"] in found else r["record"]
    return sorted(found.items())


def test_lines_dealt_out_in_any_way_give_the_same_records():
    lines = TEXT.split("\n")
    expected = ['x;"y\nz"', '1;"a\r\nb;""c"""', '5" ;d"e', '"";"\n\n"', '"""";', '7;"last']
    for cuts in range(2 ** (len(lines) - 1)):
        parts = [[lines[0]]]
        for k, line in enumerate(lines[1:]):
            parts[-1].append(line) if cuts >> k & 1 else parts.append([line])
        assert records_of(parts) == list(enumerate(expected))


def test_a_file_read_by_many_tasks(spark, scratch_dir):
    _write(scratch_dir, {"a.csv": TEXT, "b.csv": "﻿\"y\nz\",x\n\"ñ,\",2\n"})
    wanted = [("a.csv", 1, "1", 'a\r\nb;"c"'), ("a.csv", 2, '5" ', 'd"e'), ("a.csv", 3, "", "\n\n"), ("a.csv", 4, '"', None), ("b.csv", 1, "2", "ñ,")]
    settings = {"spark.sql.files.maxPartitionBytes": 24, "spark.sql.files.openCostInBytes": 0}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = read_csv_folders(spark, [scratch_dir], ["x", "y\nz"]).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    found = sorted((os.path.basename(r[0]), *r[1:]) for r in rows)
    assert [r for r in found if r[2] != "7"] == wanted
    assert [r[3].strip('"') for r in found if r[2] == "7"] == ["last"]  # quotes left open


def test_quotes_open_only_at_the_start_of_a_field():
    for line, inside, expected in [("a", False, False), ('a"b', False, False), ('"a', False, True), ('a;"b', False, True), ('b"', True, False), ('b""', True, True), ('b"";"', True, False), ('";"c', True, True), ('"a""";"', False, True)]:
        assert ends_inside(line, inside, ";") is expected, line
