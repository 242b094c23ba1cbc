"""Jobs over the raw help-desk ticket table (``ticket_rows``).

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
caller decides the action (``write``, ``collect``, ``count``).  Cleaning
follows the shipped spec (:data:`sparkscrub.plans.spec.SHIPPED_SPEC`) with
the source file as the scope of date inference and duplicate handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.operators import quality as q
from sparkscrub.plans.cleaning import CleanResult, clean_ticket_rows, nulls_from_tokens, output_columns
from sparkscrub.plans.master import merge_into_master, read_master
from sparkscrub.plans.spec import SHIPPED_SPEC
from sparkscrub.operators.partitioning import spread
from sparkscrub.session import fresh_dir, saved
from sparkscrub.sources.tables import read_table

ALLOWED_ESTADO = SHIPPED_SPEC["quality"]["allowed_values"]["estado"]


def ticket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ticket table, spread over all cores when it is small."""
    return spread(read_table(spark, tables_dir, "ticket_rows"), "source_file", "line_no")


def _clean(spark: SparkSession, tables_dir: str, **kw) -> CleanResult:
    return clean_ticket_rows(ticket_rows(spark, tables_dir), SHIPPED_SPEC, **kw)


def _spec_with_action(action: str) -> dict:
    spec = dict(SHIPPED_SPEC)
    quality = dict(spec["quality"])
    quality["duplicates"] = dict(quality["duplicates"], action=action)
    spec["quality"] = quality
    return spec


def clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped cleaning job: 14 mapped columns, the latest row per ticket
    id within each file, unknown statuses forced to ``otro``."""
    return _clean(spark, tables_dir).rows.select(*output_columns())


def clean_tickets_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with duplicate action ``drop``: the first row per id in file order."""
    res = clean_ticket_rows(ticket_rows(spark, tables_dir), _spec_with_action("drop"))
    return res.rows.select(*output_columns())


def clean_tickets_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with duplicate action ``mark``: every row kept, repeats of an
    id within a file flagged in ``duplicado``."""
    res = clean_ticket_rows(ticket_rows(spark, tables_dir), _spec_with_action("mark"))
    return res.rows.select(*output_columns(), "line_no", "duplicado")


def clean_tickets_global_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with duplicates looked for across all files (ties to the
    greater file name, then the later line)."""
    res = _clean(spark, tables_dir, dedup_scope=[], order_by=["source_file", "line_no"])
    return res.rows.select(*output_columns())


def dedup_keep_latest_prefer_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning where an undated row wins only when its id has no dated row."""
    return _clean(spark, tables_dir, prefer_dated=True).rows.select(*output_columns())


def clean_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets of every file with what ranks the versions of one ticket."""
    return _clean(spark, tables_dir, carry=("source_file", "line_no", "ingested_at")).rows


def merge_ticket_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master row per ticket id over all files: the latest version by
    creation date, ties to the later ingestion, file name, then line.

    The files are merged into the stored master table in two batches, the
    second replacing older versions that the first left there."""
    master = fresh_dir(spark, "ticket_master")
    rows = saved(clean_versions(spark, tables_dir), "ticket_versions")
    for batch in range(2):
        merge_into_master(spark, master, rows.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == batch))
    return read_master(spark, master).select(*output_columns())


def project_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 mapped columns for every raw row, before any quality rule."""
    return _clean(spark, tables_dir).mapped


def null_handling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with blank text made an explicit NULL."""
    return q.blank_strings_to_null(clean_tickets(spark, tables_dir))


def null_tokens_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with spreadsheet/CSV null tokens turned into NULL."""
    from sparkscrub.plans.spec import RAW_COLUMNS

    return nulls_from_tokens(ticket_rows(spark, tables_dir)).select("source_file", "line_no", *RAW_COLUMNS)


# ---- Reference SQL (DuckDB over the same tables, as views) ---------------

NULL_TOKENS_TO_NULL_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"CASE WHEN {c} IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    f"'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE {c} END AS {c}"
    for c in [
        "raw_id", "raw_mesa_de_ayuda", "raw_prioridad", "raw_origen", "raw_estado", "raw_tipo",
        "raw_fecha_de_creacion", "raw_fecha_de_cierre", "raw_fecha_de_solucion", "raw_asunto",
        "raw_categoria", "raw_descripcion",
    ]
) + " FROM ticket_rows"
