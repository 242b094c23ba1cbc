"""Semicolon CSV output, written by Spark's own CSV writer on the executors.

Options keep every text intact on a round trip: values holding the
separator, a quote or a line break are quoted with quotes doubled, edge
white space is kept, NULL is an empty unquoted field and the empty text is
``""``.  Reading distinguishes the two by giving Spark's reader a
``nullValue`` no real cell holds, so only an unquoted empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "sep": ";",
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# What Spark's reader maps to NULL: only an unquoted empty field produces it.
_NULL_MARK = "\u0000\ufffe<unquoted-empty-field>\ufffe\u0000"

READ_OPTIONS = {
    "sep": ";",
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as semicolon CSV files under ``path``."""
    writer = df.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read semicolon CSV written by :func:`write_csv` with a known schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
