"""Labelled documents for fitting a classifier, within a stated bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, use: Column | None, per_label: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_label`` documents of
    each label, picked by a hash of the id; all of them if there are fewer.

    ``use`` limits which rows of ``labels`` may be learnt from.  Rows without
    an id or a label are left out; an id with several labels counts as 1 if
    any of them is."""
    rows = labels.where(use) if use is not None else labels
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    rows = rows.groupBy("id").agg(F.max("label").alias("label"))
    picked = [rows.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_label) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(picked[0].unionAll(picked[1]), "id").select("text", "label")
