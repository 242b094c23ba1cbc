"""Keeping cleaned tickets and token totals current as raw rows stream in.

Both jobs are Structured Streaming queries with a checkpoint; every
micro-batch is handled in ``foreachBatch`` and written to folders
partitioned by ``batch_id`` with *dynamic partition overwrite*.  A batch that
is replayed after a failure or restart therefore rewrites exactly the same
partitions: nothing is lost and nothing counts twice.

Cleaning is per source file (date formats and duplicates are per file), so a
batch re-cleans only the files it touches, from all of their rows seen so
far (found through a small file index, reading only the batches that hold
those files).  The current table keeps, for every file, the rows cleaned in
the latest batch that touched it.

Token totals are sums, so each batch stores the totals of its own rows and
the current table is their sum; a late row of a file simply adds to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkscrub.functions import sqlfuncs
from sparkscrub.operators import tokens as tk
from sparkscrub.plans.cleaning import clean_ticket_rows, output_columns
from sparkscrub.plans.spec import RAW_COLUMNS, SHIPPED_SPEC


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class IncrementalClean:
    """Tables of an incrementally maintained cleaning run under ``root``:
    ``raw`` (rows as they arrived), ``files`` (which batch held which file)
    and ``clean`` (cleaned rows per batch)."""

    def __init__(self, root: str, spec: dict = SHIPPED_SPEC):
        self.root = root
        self.spec = spec
        self.raw = os.path.join(root, "raw")
        self.files = os.path.join(root, "files")
        self.clean = os.path.join(root, "clean")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch runs in its own session: make the cleaning functions resolve there.
        sqlfuncs.ensure(spark)
        _write_batch(batch, self.raw, batch_id)
        _write_batch(batch.select("source_file").distinct(), self.files, batch_id)
        index = spark.read.parquet(self.files)
        touched = index.where(F.col("batch_id") == batch_id).select("source_file")
        holding = index.join(touched, "source_file", "left_semi").select("batch_id").distinct()
        batches = sorted({r.batch_id for r in holding.collect()} | {batch_id})
        rows = (
            spark.read.parquet(self.raw)
            .filter(F.col("batch_id").isin(*batches))
            .join(F.broadcast(touched) if touched.count() <= 100_000 else touched, "source_file", "left_semi")
            .drop("batch_id")
        )
        cleaned = clean_ticket_rows(rows, self.spec).rows.select(*output_columns(self.spec))
        _write_batch(cleaned, self.clean, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The cleaned table as of the last finished batch."""
        if not _exists(spark, self.clean):
            return spark.createDataFrame([], clean_schema(spark))
        latest = spark.read.parquet(self.files).groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
        clean = spark.read.parquet(self.clean)
        return clean.join(latest, ["source_file", "batch_id"], "left_semi").select(*output_columns(self.spec))


def clean_schema(spark: SparkSession):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    return StructType(
        [StructField(c, LongType() if c == "nivel" else StringType()) for c in output_columns()]
    )


def start_incremental_clean(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    spec: dict = SHIPPED_SPEC,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming cleaning job over a stream of raw ticket rows."""
    job = IncrementalClean(root, spec)
    writer = stream.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class StreamTokenTotals:
    """Per-file token totals of raw ticket cells, kept under ``root/partials``."""

    def __init__(self, root: str, catalog: DataFrame):
        self.root = root
        self.partials = os.path.join(root, "partials")
        self.catalog = catalog
        self.vocabs = tk.vocabularies(catalog)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        cells = tk.flatten_cells(batch, ["source_file", "line_no"], RAW_COLUMNS)
        counted = tk.count_by_vocabulary(cells, "text", self.vocabs)
        totals = tk.totals_by_vocabulary(counted, ["source_file"], self.vocabs)
        _write_batch(totals, self.partials, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """``(source_file, model, tokens)`` as of the last finished batch."""
        sums = (
            spark.read.parquet(self.partials)
            .groupBy("source_file", "vocabulary")
            .agg(F.sum("tokens").alias("tokens"))
        )
        return tk.per_model(sums, self.catalog).select("source_file", "model", "tokens")


def start_token_totals(
    stream: DataFrame, root: str, checkpoint: str, catalog: DataFrame, available_now: bool = True
) -> tuple[StreamingQuery, StreamTokenTotals]:
    job = StreamTokenTotals(root, catalog)
    writer = stream.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), job
