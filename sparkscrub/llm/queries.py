"""The training-data operators over the tables of one folder.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns
one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.llm.alignment import alignment_scores
from sparkscrub.llm.bpe import encode_documents
from sparkscrub.llm.common import is_fold
from sparkscrub.llm.decontaminate import leaks
from sparkscrub.llm.language_model import score_documents
from sparkscrub.llm.licenses import license_scan
from sparkscrub.llm.line_templates import drop_recurring_lines
from sparkscrub.llm.quality import fit_quality, score_quality
from sparkscrub.llm.sentence_pieces import encode_pieces
from sparkscrub.llm.simhash import near_duplicates
from sparkscrub.llm.toxicity import fit_toxicity, score_toxicity
from sparkscrub.sources.tables import read_table

#: Scores from here on count as label 1.
THRESHOLD = 0.3

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", is_fold("doc_id", folds, held_out).alias("held_out"), "score", predicted.alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    net = fit_toxicity(docs, labels, use=~is_fold("doc_id", 4, 2))
    return _judged(score_toxicity(docs, net), 4, 2)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the
    vocabulary in ``tokenizers_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, tables_dir, "documents"), path, with_ids=False)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Piece counts and digests of every document, encoded and decoded with the
    SentencePiece model in ``tokenizers_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], PIECES)
    return encode_pieces(read_table(spark, tables_dir, "documents"), path, with_pieces=False)


def document_alignment(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies in ``tokenizers_dir`` (default:
    TOKENIZER_DIR) line up in every document."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return alignment_scores(docs, os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))


def lines_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return license_scan(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document, learnt from four fifths of them."""
    scores = score_documents(read_table(spark, tables_dir, "documents"), use=~is_fold("doc_id", 5, 1))
    return scores.select("doc_id", is_fold("doc_id", 5, 1).alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return _judged(score_quality(docs, fit_quality(docs, labels, use=~is_fold("doc_id", 5, 0))), 5, 0)
