"""Small helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of at most so many rows are sent to all executors.
BROADCAST_ROWS = 2_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """``table``, to be sent to all executors if it has few enough rows; else
    joins with it are shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as two columns, ``id`` and ``text``, with NULL text as ''.

    Other columns are left behind, so their names cannot clash with the names
    an operator uses."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def fold(id_col: str, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that an id falls in: CRC-32 of the id as
    text.  A NULL id has no fold."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def is_fold(id_col: str, folds: int, which: int) -> Column:
    """Whether an id falls in fold ``which``; false for a NULL id."""
    return F.coalesce(fold(id_col, folds) == which, F.lit(False))
