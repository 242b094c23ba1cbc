"""Spreading small-but-heavy inputs over all cores.

A parquet file of a single row group is read as one partition, so the
CPU-heavy text work that follows would run in one task.  When a scan yields
fewer partitions than the cluster has cores, its rows are hash-partitioned
on a row key first (deterministic, so a retried task sees the same rows).
Large inputs already have many partitions and are left alone, so no extra
shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df``, hash-partitioned on ``keys`` over the default parallelism when
    it has fewer partitions than that."""
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    cols = [F.col(k) for k in keys] or [F.col(c) for c in df.columns[:2]]
    return df.repartition(n, *cols)
