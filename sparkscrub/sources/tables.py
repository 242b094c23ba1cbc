"""Reading the parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (column pruning and
    filter pushdown are left to Spark)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
