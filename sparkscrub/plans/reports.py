"""Steward reports over raw and cleaned tickets.

All reports are aggregates that combine partially on the map side, so a
file or key holding a large share of the rows does not end up in one task.
Per-file tables are joined to each other only after aggregation, when they
hold one row per file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.text import normalize_text, null_tokens_to_null, strip_leading_zeros
from sparkscrub.operators import quality as q
from sparkscrub.operators.mapping import parse_inferred
from sparkscrub.plans.cleaning import clean_ticket_rows, nulls_from_tokens
from sparkscrub.plans.spec import SHIPPED_SPEC, TICKET_HEADERS
from sparkscrub.plans.tickets import ALLOWED_ESTADO, ticket_rows
from sparkscrub.sources.tables import read_table

DATE_COLUMNS = ["raw_fecha_de_creacion", "raw_fecha_de_cierre", "raw_fecha_de_solucion"]


def _status(raw: DataFrame) -> DataFrame:
    """Normalized ticket status per raw row, after null tokens."""
    nulled = nulls_from_tokens(raw.select("source_file", "line_no", "raw_estado"))
    return nulled.select("source_file", "line_no", normalize_text(F.col("raw_estado")).alias("estado"))


def allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's normalized status, forced to ``otro`` when not allowed."""
    rows, _ = q.enforce_allowed_values(_status(ticket_rows(spark, tables_dir)), "estado", ALLOWED_ESTADO)
    return rows


def allowed_values_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, how many statuses the allowed-values rule replaces."""
    _, counts = q.enforce_allowed_values(
        _status(ticket_rows(spark, tables_dir)), "estado", ALLOWED_ESTADO, scope=["source_file"]
    )
    return counts


def replaced_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which statuses become ``otro``, in how many rows and files."""
    status = _status(ticket_rows(spark, tables_dir))
    bad = status.filter(q.not_allowed(F.col("estado"), ALLOWED_ESTADO))
    return bad.groupBy(F.col("estado").alias("status")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    )


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows and rows minus distinct raw ticket numbers."""
    raw = ticket_rows(spark, tables_dir)
    return q.duplicate_count(raw, ["source_file"], "raw_id")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of every raw ticket number in each file."""
    raw = ticket_rows(spark, tables_dir)
    return raw.groupBy("source_file", "raw_id").agg(F.min("line_no").alias("line_no"))


def dedup_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, flagged when its raw ticket number already appeared
    earlier in the same file."""
    raw = ticket_rows(spark, tables_dir).select("source_file", "line_no", "raw_id")
    return q.mark_repeats(raw, ["source_file", "raw_id"], "line_no")


def dedup_keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest legacy note per ticket reference (ties to the greater note id)."""
    notes = read_table(spark, tables_dir, "legacy_notes").select("ticket_ref", "note_id", "created_at")
    return q.keep_latest(notes, ["ticket_ref"], "created_at", order_by="note_id")


def duplicate_rate_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact rows, an estimate of distinct ticket numbers
    (HyperLogLog++, 1% relative standard deviation) and the duplicate rate."""
    raw = ticket_rows(spark, tables_dir)
    agg = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("raw_id", 0.01).cast("double").alias("approx_distinct_ids"),
    )
    return agg.withColumn("duplicate_rate", 1 - F.col("approx_distinct_ids") / F.col("rows"))


def id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket numbers typed differently in one file that canonicalise to one id."""
    raw = nulls_from_tokens(ticket_rows(spark, tables_dir).select("source_file", "line_no", "raw_id"))
    forms = (
        raw.withColumn("id", strip_leading_zeros(F.col("raw_id")))
        .filter(F.col("id").isNotNull())
        .groupBy("source_file", "id", "raw_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = forms.groupBy("source_file", "id").agg(
        F.sort_array(F.collect_list("raw_id")).alias("raw_forms"), F.sum("n").alias("rows")
    )
    return grouped.filter(F.size("raw_forms") >= 2)


def _clean_with(spark: SparkSession, tables_dir: str, carry=("source_file", "line_no", "ingested_at")):
    return clean_ticket_rows(ticket_rows(spark, tables_dir), SHIPPED_SPEC, carry=carry)


def category_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets per category path (main, sub, action)."""
    rows = _clean_with(spark, tables_dir, ("source_file", "line_no")).rows
    return rows.groupBy("categoria_principal", "subcategoria", "accion").agg(
        F.count(F.lit(1)).alias("tickets")
    )


def help_desk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tickets per help-desk queue and support level."""
    rows = _clean_with(spark, tables_dir, ("source_file", "line_no")).rows
    return rows.groupBy("mesa_de_ayuda", "nivel").agg(F.count(F.lit(1)).alias("tickets"))


def cross_file_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ids present in several files, with the first and last file by ingestion."""
    rows = _clean_with(spark, tables_dir).rows.filter(F.col("id").isNotNull())
    when = F.struct("ingested_at", "source_file")
    # Cleaned rows are unique per (file, id), so rows per id are files per id.
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("files"),
        F.min_by("source_file", when).alias("first_file"),
        F.max_by("source_file", when).alias("last_file"),
    )
    return agg.filter(F.col("files") >= 2)


def parse_datetime_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three raw date columns parsed with one inferred format per file and column."""
    raw = nulls_from_tokens(ticket_rows(spark, tables_dir).select("source_file", "line_no", *DATE_COLUMNS))
    parsed = parse_inferred(raw, DATE_COLUMNS, ("source_file",), "line_no")
    return parsed.select(
        "source_file",
        "line_no",
        F.col("raw_fecha_de_creacion").alias("creacion"),
        F.col("raw_fecha_de_cierre").alias("cierre"),
        F.col("raw_fecha_de_solucion").alias("solucion"),
    )


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and date column: the inferred format and how many values it rejected."""
    raw = nulls_from_tokens(ticket_rows(spark, tables_dir).select("source_file", "line_no", *DATE_COLUMNS))
    parsed = parse_inferred(raw.select("source_file", "line_no", *[F.col(c).alias(f"p_{c}") for c in DATE_COLUMNS], *DATE_COLUMNS), [f"p_{c}" for c in DATE_COLUMNS], ("source_file",), "line_no", keep_formats=True)
    counts = parsed.groupBy("source_file").agg(
        *[F.max(f"__fmt_p_{c}").alias(f"fmt_{c}") for c in DATE_COLUMNS],
        *[F.count(c).alias(f"nn_{c}") for c in DATE_COLUMNS],
        *[F.count(f"p_{c}").alias(f"ok_{c}") for c in DATE_COLUMNS],
    )
    per_col = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"fmt_{c}").alias("fmt"),
            F.col(f"nn_{c}").alias("non_null"),
            F.col(f"ok_{c}").alias("parsed"),
            (F.col(f"nn_{c}") - F.col(f"ok_{c}")).alias("rejected"),
        )
        for c in DATE_COLUMNS
    ]
    return counts.select("source_file", F.inline(F.array(*per_col)))


#: Declared non-text targets of the shipped spec: target -> (type, raw column).
DECLARED_TYPES = {
    "nivel": ("int", "raw_mesa_de_ayuda"),
    "fecha_creacion": ("datetime", "raw_fecha_de_creacion"),
    "fecha_cierre": ("datetime", "raw_fecha_de_cierre"),
    "fecha_solucion": ("datetime", "raw_fecha_de_solucion"),
}


def schema_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and declared non-text column: values checked and values that
    failed to convert (non-NULL source, NULL mapped value)."""
    header = {v: k for k, v in TICKET_HEADERS.items()}
    res = clean_ticket_rows(
        ticket_rows(spark, tables_dir),
        SHIPPED_SPEC,
        carry=("source_file", "line_no", *[header[src] for _, src in DECLARED_TYPES.values()]),
    )
    m = res.mapped
    aggs = []
    for target, (_, src) in DECLARED_TYPES.items():
        source = F.col(f"`{header[src]}`")
        aggs.append(F.count_if(source.isNotNull()).alias(f"checked_{target}"))
        aggs.append(F.count_if(source.isNotNull() & F.col(target).isNull()).alias(f"failed_{target}"))
    counts = m.groupBy("source_file").agg(*aggs)
    per_col = [
        F.struct(
            F.lit(target).alias("column_name"),
            F.lit(kind).alias("declared_type"),
            F.col(f"checked_{target}").alias("checked"),
            F.col(f"failed_{target}").alias("failed"),
        )
        for target, (kind, _) in DECLARED_TYPES.items()
    ]
    return counts.select("source_file", F.inline(F.array(*per_col)))


SPEC_SOURCES = sorted({rule["source"] for rule in SHIPPED_SPEC["mappings"].values()})


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the counts a data steward checks after a cleaning run.

    One pass maps the rows and aggregates them per (file, cleaned id) —
    row count, the surviving row's status, date failures and non-NULL raw
    cells — and then per file; a second, narrow aggregate per (file, line)
    finds repeated rows.  Both combine on the map side.
    """
    raw = ticket_rows(spark, tables_dir)
    spec_raw = [TICKET_HEADERS[s] for s in SPEC_SOURCES if TICKET_HEADERS.get(s) in raw.columns]
    absent = len([s for s in SPEC_SOURCES if TICKET_HEADERS.get(s) not in raw.columns])
    # Null-token-cleaned copies of the raw cells ride along under their own names.
    cells = raw.select(
        *raw.columns, *[null_tokens_to_null(F.col(c)).alias(f"__cell_{i}") for i, c in enumerate(spec_raw)]
    )
    carry = ("source_file", "line_no", *[f"__cell_{i}" for i in range(len(spec_raw))])
    m = clean_ticket_rows(cells, SHIPPED_SPEC, carry=carry).mapped
    created = F.col(f"__cell_{spec_raw.index('raw_fecha_de_creacion')}")
    ordering = F.struct(F.col("fecha_creacion").isNull(), F.col("fecha_creacion"), F.col("line_no"))
    per_id = m.groupBy("source_file", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(created.isNotNull() & F.col("fecha_creacion").isNull()).alias("bad_dates"),
        F.max_by(F.col("estado"), ordering).alias("estado"),
        *[F.count(F.col(f"__cell_{i}")).alias(f"nn_{i}") for i in range(len(spec_raw))],
    )
    replaced = q.not_allowed(F.col("estado"), ALLOWED_ESTADO)
    per_file = per_id.groupBy("source_file").agg(
        F.sum("n").alias("rows_in"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_ids"),
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(replaced).alias("estado_replaced"),
        F.sum("bad_dates").alias("bad_creation_dates"),
        *[F.sum(f"nn_{i}").alias(f"nn_{i}") for i in range(len(spec_raw))],
    )
    lines = (
        raw.groupBy("source_file", "line_no")
        .agg(F.lit(1).alias("x"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    missing = reduce(lambda a, b: a + b, [F.when(F.col(f"nn_{i}") == 0, 1).otherwise(0) for i in range(len(spec_raw))], F.lit(absent))
    return per_file.join(lines, "source_file").select(
        "source_file",
        F.col("rows_in").cast("bigint"),
        (F.col("rows_in") - F.col("lines")).cast("bigint").alias("repeated_rows"),
        F.col("duplicate_ids").cast("bigint"),
        F.col("rows_out").cast("bigint"),
        F.col("estado_replaced").cast("bigint"),
        F.col("bad_creation_dates").cast("bigint"),
        missing.cast("bigint").alias("missing_headers"),
    )


# ---- Reference SQL (DuckDB over the same tables, as views) ---------------
# Statements of what some reports return, used by the tests as an
# independent check of the Spark plans.

DUPLICATE_COUNT_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) - count(DISTINCT raw_id) - max(CASE WHEN raw_id IS NULL THEN 1 ELSE 0 END) AS duplicates
FROM ticket_rows GROUP BY source_file
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT source_file, raw_id, min(line_no) AS line_no FROM ticket_rows GROUP BY source_file, raw_id
"""

DEDUP_MARK_SQL = """
SELECT source_file, line_no, raw_id,
       row_number() OVER (PARTITION BY source_file, raw_id ORDER BY line_no) > 1 AS duplicado
FROM ticket_rows
"""

DEDUP_KEEP_LATEST_SQL = """
SELECT ticket_ref, note_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_ref ORDER BY created_at DESC, note_id DESC) AS rn
  FROM legacy_notes) WHERE rn = 1
"""

ID_COLLISIONS_SQL = """
WITH t AS (
  SELECT source_file,
         CASE WHEN raw_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                              '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE raw_id END AS raw_id
  FROM ticket_rows),
c AS (
  SELECT source_file, raw_id,
         CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN coalesce(nullif(ltrim(raw_id, '0'), ''), '0')
              ELSE raw_id END AS id
  FROM t WHERE raw_id IS NOT NULL)
SELECT source_file, id, list_sort(list(DISTINCT raw_id)) AS raw_forms, count(*) AS rows
FROM c GROUP BY source_file, id HAVING count(DISTINCT raw_id) >= 2
"""
