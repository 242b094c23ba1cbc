"""The stored master table: partial rewrites, withdrawn files and its change feed."""

from __future__ import annotations

import os

import pytest
from conftest import tables

from sparkscrub.plans import followup, master, master_changes, tickets
from sparkscrub.plans.master import ChangeFeed, merge_into_master, read_master

SCHEMA = "id string, fecha_creacion string, estado string, ingested_at timestamp_ntz, source_file string, line_no long"


def key(row):
    """How a version of a ticket ranks in the master table."""
    return (row.fecha_creacion is None, row.fecha_creacion or "", row.ingested_at, row.source_file, row.line_no)


def test_a_merge_leaves_other_partitions_alone(spark, scratch_dir):
    # Tickets made up for this test.
    path = os.path.join(scratch_dir, "master")
    row = lambda i, day: (i, f"2024-01-{day:02d} 00:00:00", "abierto", None, "a.csv", 1)
    empty = merge_into_master(spark, path, spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns == ["id", "fecha_creacion", "estado", "ingested_at", "source_file", "line_no"]
    merge_into_master(spark, path, spark.createDataFrame([row(str(k), 1) for k in range(40)] + [row(None, 1)], SCHEMA))
    files = lambda: {os.path.relpath(os.path.join(at, n), path) for at, _, names in os.walk(path) for n in names if n.endswith(".parquet")}
    before = files()
    merge_into_master(spark, path, spark.createDataFrame([row("7", 2)], SCHEMA))
    assert len({f.split("/")[0] for f in before ^ files()}) == 1
    found = {r.id: r.fecha_creacion[8:10] for r in read_master(spark, path).collect()}
    assert found == {**{str(k): "01" for k in range(40)}, "7": "02", None: "01"}


@pytest.mark.parametrize("scale", ["odd"])
def test_feed_and_withdrawal(spark, scale, scratch_dir, monkeypatch):
    rows = tickets.clean_versions(spark, tables(scale)).collect()
    arrived: dict = {}
    for r in tickets.ticket_rows(spark, tables(scale)).select("source_file", "ingested_at").collect():
        arrived[r.source_file] = max(arrived.get(r.source_file, r.ingested_at), r.ingested_at)
    now, expected = {}, set()
    for file in sorted(arrived, key=lambda f: (arrived[f], f)):
        for r in (r for r in rows if r.source_file == file):
            if r.id not in now or key(r) > key(now[r.id]):
                expected.add(("update" if r.id in now else "insert", r.id, file))
                now[r.id] = r
    feed = master_changes.ticket_change_feed(spark, tables(scale)).collect()
    assert {(r.change, r.id, r.source_file) for r in feed} == expected and len(feed) == len(expected)

    gone = {r.source_file for r in followup.late_export_files(spark, tables(scale)).collect()}
    rest: dict = {}
    for r in (r for r in rows if r.source_file not in gone):
        rest[r.id] = max(rest.get(r.id, r), r, key=key)
    wanted = {(i, "restored" if i in rest else "removed", r.source_file, rest[i].source_file if i in rest else None) for i, r in now.items() if r.source_file in gone}
    changes = master_changes.withdraw_exports(spark, tables(scale)).collect()
    assert {(r.id, r.change, r.withdrawn_file, r.source_file) for r in changes} == wanted and len(changes) == len(wanted) > 0

    # The same on a stored table that stops before it changes, and then goes on.
    path, listed = os.path.join(scratch_dir, "master"), os.path.join(scratch_dir, "list")
    versions = tickets.clean_versions(spark, tables(scale))
    merge_into_master(spark, path, versions)
    late = followup.late_export_files(spark, tables(scale))
    replace = master._replace
    monkeypatch.setattr(master, "_replace", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        master.withdraw_files(spark, path, listed, versions, late)
    monkeypatch.setattr(master, "_replace", replace)
    for _ in range(2):
        assert master.withdraw_files(spark, path, listed, versions, late).count() == len(wanted)
        assert {(r.id, r.source_file) for r in read_master(spark, path).collect()} == {(i, r.source_file) for i, r in rest.items()}


def test_feed_goes_on_after_a_stop(spark, scratch_dir, monkeypatch):
    rows = [("1", "2024-01-01 00:00:00", "a", None, "a.csv", 1), ("1", "2024-01-02 00:00:00", "b", None, "b.csv", 1), ("2", None, "c", None, "b.csv", 2)]
    versions = spark.createDataFrame(rows, SCHEMA)
    arrivals = spark.createDataFrame([("a.csv", 1), ("b.csv", 2), ("none.csv", 3)], "source_file string, arrived_at int")
    feed = ChangeFeed(scratch_dir)
    feed.run(versions, arrivals.where("arrived_at = 1"))
    monkeypatch.setattr(feed, "_merge", lambda *_: None)  # stops before the table changes
    feed.run(versions, arrivals)
    feed = ChangeFeed(scratch_dir)
    feed.run(versions, arrivals)
    assert sorted((r.change, r.id, r.source_file) for r in feed.changes(spark).collect()) == [("insert", "1", "a.csv"), ("insert", "2", "b.csv"), ("update", "1", "b.csv")]
    assert {(r.id, r.estado) for r in read_master(spark, feed.master).collect()} == {("1", "b"), ("2", "c")}
