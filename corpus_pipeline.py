"""From raw documents to token ids of a clean training corpus.

``STAGES`` holds the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last return the columns of ``docs``.
``run`` applies them to the table ``documents``, writing each stage's result to
the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.llm.bpe import encode_documents
from sparkscrub.llm.common import is_fold, sent_if_small
from sparkscrub.llm.decontaminate import without_leaks
from sparkscrub.llm.line_templates import drop_recurring_lines
from sparkscrub.llm.quality import fit_quality, keep_good
from sparkscrub.llm.queries import THRESHOLD, VOCABULARY
from sparkscrub.llm.simhash import near_duplicates
from sparkscrub.session import saved
from sparkscrub.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, learnt from ``labels``, do not reject."""
    labels = read_table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels, use=~is_fold("doc_id", 5, 0))
    return keep_good(docs, model, THRESHOLD)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them.  A document that had
    nothing but such lines goes; ``n_chars`` follows the text."""
    rows = drop_recurring_lines(docs)
    rows = rows.where((F.size("dropped_lines") == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.size("dropped_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return rows.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and of
    repeated rows only one.  Rows are told apart by their place in the stored
    table ``docs``."""
    place = F.monotonically_increasing_id().alias("place")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", place)
    groups = near_duplicates(docs.select(order.alias("doc_id"), "text"))
    others = saved(groups.where("doc_id <> component_id").select("doc_id.place"), "near_duplicates")
    rows = docs.select(F.struct(*docs.columns).alias("row"), place).join(sent_if_small(others), "place", "left_anti")
    return rows.select("row.*")


def not_in_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("decontamination", not_in_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
