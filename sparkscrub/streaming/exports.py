"""Cleaning export files as they land, each file once.

The landing folder is watched as a stream of file rows (``file_path``,
``file_name``, ``modified_at``, ``content``: a ``binaryFile`` stream or a
landing table replayed in ``modified_at`` order).  Each micro-batch reads and
cleans the qualifying files it brings (cleaning is per file), writes their
rows and the quarantine list to ``batch_id`` partitions with dynamic
overwrite, and publishes one output file per readable input in a folder of the
batch.  There each output lies under the full path of its input, so inputs of
equal names never share one.  A replayed batch rewrites the same partitions and
leaves outputs that are there, so every file is cleaned, published and
quarantined exactly once in the result, across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkscrub.functions import sqlfuncs
from sparkscrub.plans.cleaning import clean, nulls_from_tokens, output_columns
from sparkscrub.plans.exports import job_inputs, region_inputs, spec_headers
from sparkscrub.plans.spec import SHIPPED_SPEC
from sparkscrub.sinks.per_source import publish, stem
from sparkscrub.sources import exports
from sparkscrub.streaming.incremental import _exists, _write_batch, clean_schema


class ExportStream:
    def __init__(self, root: str, spec: dict = SHIPPED_SPEC, landing_root: str | None = None):
        self.root = root
        self.spec = spec
        self.landing_root = landing_root
        self.clean = os.path.join(root, "clean")
        self.quarantine = os.path.join(root, "quarantine")
        self.outputs = os.path.join(root, "outputs")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A batch runs in its own session: make the cleaning functions resolve there.
        sqlfuncs.ensure(batch.sparkSession)
        # Under a landing root, the files directly in its region folders count.
        chosen = region_inputs(batch, self.landing_root) if self.landing_root else job_inputs(batch)
        headers = spec_headers(self.spec)
        scanned = exports.scan_exports(chosen, headers).persist()
        inputs = exports.file_results(scanned)
        rows = clean(nulls_from_tokens(exports.data_rows(scanned), headers), self.spec).rows
        rows = rows.select(*output_columns(self.spec)).persist()
        _write_batch(rows, self.clean, batch_id)
        _write_batch(inputs.where("reason is not null").drop("records"), self.quarantine, batch_id)
        outputs = os.path.join(self.outputs, f"batch_id={batch_id}")
        if not _exists(batch.sparkSession, outputs):  # else an earlier attempt published all of them
            sources = inputs.where("reason is null").select(F.col("file_path").alias("source_file"))
            names = sources.withColumn("output_name", F.concat(F.ltrim("source_file", F.lit("/")), F.lit("/"), stem(), F.lit("_clean.xlsx")))
            columns = [c for c in output_columns(self.spec) if c != "source_file"]
            publish(rows, names, outputs, columns, "Sheet1", order_by=["id"])
        rows.unpersist()
        scanned.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        if not _exists(spark, self.clean):
            return spark.createDataFrame([], clean_schema(spark))
        return spark.read.parquet(self.clean).select(*output_columns(self.spec))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine).select("file_path", "reason")


def start_export_stream(
    stream: DataFrame, root: str, checkpoint: str, spec: dict = SHIPPED_SPEC, available_now: bool = True,
    landing_root: str | None = None,
) -> tuple[StreamingQuery, ExportStream]:
    job = ExportStream(root, spec, landing_root)
    writer = stream.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), job


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A ``binaryFile`` stream of a landing folder tree, as landing rows."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(
        F.regexp_replace("path", "^file:", "").alias("file_path"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
