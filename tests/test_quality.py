"""Duplicate rules, allowed values, spec validation and the master merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkscrub.operators import quality as q
from sparkscrub.plans.master import merge_into_master, read_master
from sparkscrub.plans.spec import SHIPPED_SPEC, validate_spec

# Invented rows: key, value and line of one file.
ROWS = [(7, 5, 1), (8, 9, 2), (7, 3, 3), (9, 1, 4), (8, 2, 5), (7, 4, 6), (9, 6, 7)]


@pytest.fixture()
def keyed(spark):
    return spark.createDataFrame([("f", *r) for r in ROWS], "source_file string, key long, val long, line_no long")


def test_duplicate_actions(keyed):
    rows, counts = q.handle_duplicates(keyed, "key", "keep_latest", "val", scope=["source_file"])
    assert sorted(r.val for r in rows.collect()) == [5, 6, 9]
    assert counts.first().duplicates == 4
    rows, _ = q.handle_duplicates(keyed, "key", "drop", scope=["source_file"])
    assert sorted((r.key, r.val) for r in rows.collect()) == [(7, 5), (8, 9), (9, 1)]
    rows, _ = q.handle_duplicates(keyed, "key", "mark", scope=["source_file"])
    assert sorted(r.line_no for r in rows.collect() if r.duplicado) == [3, 5, 6, 7]
    same, counts = q.handle_duplicates(keyed, "missing", "drop", scope=["source_file"])
    assert same.count() == 7 and counts.first().duplicates == 0
    same, counts = q.handle_duplicates(keyed, "key", "unknown", scope=["source_file"])
    assert same.count() == 7 and counts.first().duplicates == 4


def test_null_keys_and_undated_rows(spark):
    # NULL keys form one group; an undated row beats dated ones unless dated rows are preferred.
    df = spark.createDataFrame(
        [("f", None, "2025-01-01", 1), ("f", None, None, 2), ("f", None, "2025-02-01", 3), ("f", "a", "2025-03-01", 4)],
        "source_file string, id string, fecha string, line_no long",
    )
    latest = q.keep_latest(df, ["source_file", "id"], "fecha")
    assert sorted((r.id or "", r.line_no) for r in latest.collect()) == [("", 2), ("a", 4)]
    dated = q.keep_latest(df, ["source_file", "id"], "fecha", prefer_dated=True)
    assert sorted((r.id or "", r.line_no) for r in dated.collect()) == [("", 3), ("a", 4)]
    counts = q.duplicate_count(df, ["source_file"], "id").first()
    assert (counts.rows, counts.duplicates) == (4, 2)


def test_mark_repeats_with_copies(spark):
    # A retried load repeats a row exactly: only its first copy is unflagged.
    df = spark.createDataFrame(
        [("f", "x", 1), ("f", "x", 1), ("f", "x", 2), ("f", None, 3), ("f", None, 4), ("g", "x", 1)],
        "source_file string, id string, line_no long",
    )
    marked = q.mark_repeats(df, ["source_file", "id"], "line_no")
    flags = sorted((r.source_file, r.id or "", r.line_no, r.duplicado) for r in marked.collect())
    assert flags == [
        ("f", "", 3, False), ("f", "", 4, True), ("f", "x", 1, False), ("f", "x", 1, True),
        ("f", "x", 2, True), ("g", "x", 1, False),
    ]


def test_allowed_values(spark):
    # Statuses made up for this test, in two files.
    rows = [("norte", "cerrado"), ("norte", "CERRADO"), ("norte", "en espera"), ("sur", None), ("sur", "otro"), ("sur", "cerrado"), ("sur", " ")]
    df = spark.createDataFrame(rows, "source_file string, estado string")
    kept, counts = q.enforce_allowed_values(df, "estado", ["cerrado", None], scope=["source_file"])
    assert [r.estado for r in kept.collect()] == ["cerrado", "otro", "otro", None, "otro", "cerrado", "otro"]
    assert {r.source_file: r.replaced for r in counts.collect()} == {"norte": 2, "sur": 2}
    untouched, _ = q.enforce_allowed_values(df, "prioridad", ["alta"], scope=["source_file"])
    assert sorted(map(str, untouched.collect())) == sorted(map(str, df.collect()))


def test_blank_strings_to_null(spark):
    df = spark.createDataFrame([("a", " ", 1.0), ("", "x", float("nan"))], "s string, t string, d double")
    out = q.blank_strings_to_null(df).collect()
    assert [tuple(r) for r in out] == [("a", None, 1.0), (None, "x", None)]


def test_spec_validation():
    assert validate_spec(SHIPPED_SPEC) == []
    bad = {
        "input_files": [],
        "mappings": {
            "a": {"source": "A", "transforms": [{"name": "nope"}]},
            "b": {"source": "B", "transforms": [{"name": "regex_extract", "pattern": "(x", "group": 1}]},
            "c": {"source": "C", "transforms": [{"name": "split_by", "delimiter": ""}]},
            "d": {"source": "D", "transforms": [{"name": "trim", "extra": 1}]},
            "e": {"source": "E", "transforms": [{"name": "regex_extract", "pattern": "(x)", "group": 3}]},
        },
        "quality": {"duplicates": {"key": "zz", "action": "explode"}},
    }
    paths = {p["path"] for p in validate_spec(bad)}
    assert {"input_files", "output", "mappings.a.transforms[0]", "mappings.b.transforms[0]",
            "mappings.c.transforms[0]", "mappings.d.transforms[0]", "mappings.e.transforms[0]",
            "quality.duplicates.action", "quality.duplicates.key"} <= paths


def test_master_merge_is_order_free_and_idempotent(spark, scratch_dir):
    cols = "source_file string, line_no long, ingested_at timestamp_ntz, id string, fecha_creacion string"
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    a = spark.createDataFrame([("a.csv", 1, t1, "1", "2025-01-01 00:00:00"), ("a.csv", 2, t1, "2", None)], cols)
    b = spark.createDataFrame([("b.csv", 1, t2, "1", "2025-01-01 00:00:00"), ("b.csv", 2, t2, "2", "2025-05-01 00:00:00")], cols)
    import os

    one, two = os.path.join(scratch_dir, "m1"), os.path.join(scratch_dir, "m2")
    merge_into_master(spark, one, a)
    merge_into_master(spark, one, b)
    merge_into_master(spark, one, b)
    merge_into_master(spark, two, b)
    merge_into_master(spark, two, a)
    first = sorted(tuple(r) for r in read_master(spark, one).collect())
    assert first == sorted(tuple(r) for r in read_master(spark, two).collect())
    winners = {r.id: r.source_file for r in read_master(spark, one).collect()}
    assert winners == {"1": "b.csv", "2": "a.csv"}
    assert read_master(spark, one).filter(F.col("id") == "1").count() == 1
