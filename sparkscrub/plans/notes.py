"""Legacy ticket notes: decode, normalize, keep the latest per ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.encoding import reencode
from sparkscrub.functions.text import normalize_text, strip_leading_zeros
from sparkscrub.operators.quality import keep_latest
from sparkscrub.sources.tables import read_table


def clean_legacy_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest note per canonical ticket number (NULL being one ticket),
    ties to the greater note id, with its text decoded and normalized.

    Only the kept notes are decoded: the latest-note choice needs no text,
    so the Python decoding runs once per ticket, not once per note.
    """
    notes = read_table(spark, tables_dir, "legacy_notes").select(
        strip_leading_zeros(F.col("ticket_ref")).alias("ticket"), "note_id", "created_at", "encoding", "body"
    )
    latest = keep_latest(notes.drop("body", "encoding"), ["ticket"], "created_at", order_by="note_id")
    kept = notes.join(latest.select("note_id"), "note_id", "left_semi")
    return kept.select(
        "ticket", "note_id", "created_at", normalize_text(reencode(F.col("body"), F.col("encoding"))).alias("text")
    )
