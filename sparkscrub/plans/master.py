"""A master ticket table: one row per ticket id over all source files.

The winner per id is the greatest ``fecha_creacion`` (NULL counting as the
latest), ties going to the later ``ingested_at``, then the greater
``source_file``, then the larger ``line_no``.  Choosing a maximum is
associative, commutative and idempotent, so merging files one by one in any
order, or merging the same rows twice, gives the same table.

The table lies on storage in partitions by a hash of the id.  A change reads and
replaces only the partitions of its ids.  If it stops half way, some of them are
new and some old; running it again completes it.  A ticket that is taken out
leaves a row that is not ``live``, so that its partition is replaced too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.operators.quality import keep_latest
from sparkscrub.session import saved

MASTER_ORDER = ["ingested_at", "source_file", "line_no"]

#: Partitions of the stored table.
PARTITIONS = 64


def _partition() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(PARTITIONS)).cast("int")


def master_from_clean_rows(clean_rows: DataFrame) -> DataFrame:
    """Latest version per id of cleaned rows carrying ``ingested_at`` and ``line_no``."""
    return keep_latest(clean_rows, ["id"], "fecha_creacion", order_by=MASTER_ORDER)


def _found(spark: SparkSession, pattern: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return len(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []) > 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    return _found(spark, os.path.join(path, "_SUCCESS"))


def read_master(spark: SparkSession, master_path: str, ids: DataFrame | None = None) -> DataFrame | None:
    """The master table, or None if there is none yet.  With ``ids``, only the
    partitions that may hold them are read."""
    if not _found(spark, os.path.join(master_path, "part=*")):
        return None
    table = spark.read.parquet(master_path)
    if ids is not None:
        table = table.where(F.col("part").isin([r[0] for r in ids.select(_partition()).distinct().collect()]))
    return table.where("live").drop("part", "live")


def _replace(rows: DataFrame, master_path: str) -> None:
    """Write the partitions that ``rows`` belong to.  Rows are stored first, as
    some may come from the partitions that they replace."""
    rows = saved(rows.withColumn("part", _partition()), "master_changes").repartition("part")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(master_path)


def merge_into_master(spark: SparkSession, master_path: str, updates: DataFrame) -> DataFrame:
    """Upsert cleaned rows (with ``ingested_at`` and ``line_no``) into the
    master table at ``master_path`` and return it."""
    current = read_master(spark, master_path, updates)
    rows = updates if current is None else current.unionByName(updates.select(*current.columns))
    rows = master_from_clean_rows(rows).withColumn("live", F.lit(True))
    if current is None:  # one row that is not live, so that even an empty table has its columns
        rows = rows.unionAll(spark.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in updates.dtypes), F.lit(False).alias("live")))
    _replace(rows, master_path)
    return read_master(spark, master_path)


def withdraw_files(spark: SparkSession, master_path: str, list_path: str, versions: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Take the files in ``withdrawn`` (``source_file``) out of the master table.

    ``versions`` holds the cleaned rows of all files.  Returns, for each ticket that
    came from a withdrawn file, ``id``, ``change``, ``withdrawn_file`` and the
    version that takes its place (``restored``) or NULLs (``removed``).  That list
    is stored at ``list_path`` before the table changes; a run that finds it there
    goes on with it."""
    if not is_complete(spark, list_path):
        gone = withdrawn.select("source_file").distinct()
        out = read_master(spark, master_path).join(gone, "source_file", "left_semi").select(F.struct("id").alias("key"), F.col("source_file").alias("withdrawn_file"))
        rest = versions.join(gone, "source_file", "left_anti").withColumn("key", F.struct("id"))
        rest = master_from_clean_rows(rest.join(out, "key", "left_semi").drop("key")).withColumn("key", F.struct("id"))
        change = F.when(F.col("source_file").isNull(), "removed").otherwise("restored")
        rows = out.join(rest.drop("id"), "key", "left").withColumn("change", change).withColumn("id", F.col("key.id"))
        rows.drop("key").write.mode("overwrite").parquet(list_path)
    changes = spark.read.parquet(list_path)
    if not changes.isEmpty():
        current = read_master(spark, master_path, changes)
        others = current.withColumn("key", F.struct("id")).join(changes.select(F.struct("id").alias("key")), "key", "left_anti").drop("key")
        new = changes.select(*current.columns, (F.col("change") == "restored").alias("live"))
        _replace(others.withColumn("live", F.lit(True)).unionByName(new), master_path)
    return changes


class ChangeFeed:
    """A master table and, in step with it, the list of all its changes.

    Each run takes up the files that no earlier run did.  Its changes are stored as
    one batch, which counts once it is complete, and are then merged into the
    table.  A run that stops in between leaves a batch that the next run merges
    again, which changes nothing if it had been merged."""

    def __init__(self, root: str):
        self.master, self.batches = os.path.join(root, "master"), os.path.join(root, "batches")

    def _batch(self, kind: str, number: int) -> str:
        return os.path.join(self.batches, kind, f"batch={number:06d}")

    def run(self, versions: DataFrame, arrivals: DataFrame) -> None:
        """Take up new files: ``arrivals`` has ``source_file`` and ``arrived_at`` of
        each file, ``versions`` their cleaned rows."""
        spark, number = versions.sparkSession, 0
        while is_complete(spark, self._batch("changes", number)):
            number += 1
        if number:
            self._merge(spark, number - 1)
            done = spark.read.parquet(*(self._batch("files", k) for k in range(number)))
            arrivals = arrivals.join(done, "source_file", "left_anti")
        arrivals.select("source_file", "arrived_at").write.mode("overwrite").parquet(self._batch("files", number))
        rows = versions.join(spark.read.parquet(self._batch("files", number)), "source_file").withColumn("known", F.lit(False))
        current = read_master(spark, self.master, rows)
        if current is not None:
            before = current.join(rows.select("id").distinct().withColumnRenamed("id", "other"), F.col("id").eqNullSafe(F.col("other")), "left_semi")
            rows = rows.unionByName(before.withColumn("known", F.lit(True)), allowMissingColumns=True)
        # An id has at most one row per file, which bounds what a window holds.
        rank = F.struct(F.col("fecha_creacion").isNull(), "fecha_creacion", *MASTER_ORDER)
        by_arrival = Window.partitionBy("id").orderBy(F.desc("known"), "arrived_at", "source_file")
        best = F.max(rank).over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("rank", rank).withColumn("best", best).where("not known and (best is null or rank > best)")
        change = F.when(F.col("best").isNull(), "insert").otherwise("update")
        rows.withColumn("change", change).drop("rank", "best", "known").write.mode("overwrite").parquet(self._batch("changes", number))
        self._merge(spark, number)

    def _merge(self, spark: SparkSession, number: int) -> None:
        merge_into_master(spark, self.master, spark.read.parquet(self._batch("changes", number)).drop("change", "arrived_at"))

    def changes(self, spark: SparkSession) -> DataFrame:
        """All changes so far."""
        return spark.read.parquet(os.path.join(self.batches, "changes")).drop("batch")
