"""Outputs that appear all at once.  All contents are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sparkscrub.plans import exports
from sparkscrub.streaming.exports import start_export_stream

ROWS = [("/a/x.csv", "2", 2), ("/a/x.csv", "1", None), ("/b/y.xlsx", None, 4), ("/b/y.xlsx", 'a;"b"\n', 5), ("/b/y.xlsx", "", 6)]
SCHEMA = "source_file string, id string, nivel bigint"
COLUMNS = ["id", "nivel"]


def listing(spark, files: dict[str, str], minute: int = 0):
    at = dt.datetime(2025, 1, 1, 0, minute)
    rows = [(p, p.rsplit("/", 1)[1], len(t), at, bytearray(t.encode())) for p, t in files.items()]
    return spark.createDataFrame(rows, "file_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, content binary")


def files_in(folder: str) -> list[str]:
    return sorted(os.path.relpath(os.path.join(at, n), folder) for at, _, names in os.walk(folder) for n in names if not n.endswith(".crc"))


def test_stream_keeps_outputs_of_equal_names(spark, scratch_dir):
    landing, root, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "out", "checkpoint"))
    for minute, files in enumerate([{"/in/a/x.csv": "ID\n1\n", "/in/c/x.csv": "ID\n3\n"}, {"/in/b/x.csv": "ID\n2\n", "/in/b/x.xlsx": ""}]):
        arrived = listing(spark, files, minute)
        arrived.write.mode("append").parquet(landing)
        query, job = start_export_stream(spark.readStream.schema(arrived.schema).parquet(landing), root, checkpoint)
        query.awaitTermination()
    outputs = [f for f in files_in(job.outputs) if f.endswith(".xlsx")]
    assert outputs == [f"batch_id={k}/in/{folder}/x.csv/x_clean.xlsx" for k, folder in ((0, "a"), (0, "c"), (1, "b"))]
    assert {r.id for r in job.current(spark).collect()} == {"1", "2", "3"}
    # A batch that is repeated leaves its outputs alone.
    job.process_batch(listing(spark, {"/in/b/x.csv": "ID\n2\n", "/in/b/x.xlsx": ""}), 1)
    assert [f for f in files_in(job.outputs) if f.endswith(".xlsx")] == outputs and job.current(spark).count() == 3


def test_every_listed_file_is_accounted_for(spark):
    from conftest import tables

    files = exports.export_files(spark, tables("sf0.01"))
    rows = {r.file_path: r for r in exports.publish_clean_exports(spark, tables("sf0.01")).collect()}
    assert rows.keys() == {r.file_path for r in files.select("file_path").collect()}
    cleaned = {r.source_file: r["count"] for r in exports.clean_ticket_exports(spark, tables("sf0.01")).groupBy("source_file").count().collect()}
    reasons = {r.file_path: r.reason for r in exports.exports.quarantine(exports.region_inputs(files)).collect()}
    taken = {r.file_path for r in exports.region_inputs(files).select("file_path").collect()}
    for path, r in rows.items():
        assert r.status == ("skipped" if path not in taken else "quarantined" if path in reasons else "published")
        assert r.reason == reasons.get(path)
        if r.status == "published":
            stem = path.rsplit("/", 1)[1].rsplit(".", 1)[0]
            assert (r.output_name, r.rows_out) == (f"{stem}_clean.xlsx", cleaned.get(path, 0)) and r.rows_out <= r.rows_in
        else:
            assert r.output_name is None and r.rows_in is None and r.rows_out is None
