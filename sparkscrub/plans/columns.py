"""Single-transform jobs: one transform applied to one column of a table.

They expose each transform on real data (ticket cells, documents, notes)
so its behaviour can be inspected and checked at scale.  Each job takes
``(spark, tables_dir)`` and returns a lazy DataFrame with the row's keys and
the transformed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions import dates, text
from sparkscrub.functions.encoding import reencode as reencode_bytes
from sparkscrub.operators.mapping import TRANSFORMS, apply_transforms, register_transform
from sparkscrub.operators.partitioning import spread
from sparkscrub.plans.cleaning import nulls_from_tokens, prepare_ticket_rows
from sparkscrub.plans.spec import SHIPPED_SPEC, validate_spec
from sparkscrub.plans.tickets import ticket_rows
from sparkscrub.sources.tables import read_table

LEVEL_PATTERN = r"nivel\s*\d+"
LEVEL_GROUP_PATTERN = r"nivel\s*(\d+)"
NAMED_LEVEL_PATTERN = r"(?P<mesa>.+?)\s*nivel\s*(?P<lvl>\d+)"


def _rows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return ticket_rows(spark, tables_dir).select("source_file", "line_no", *cols)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text normalized (white space, case, accents)."""
    docs = spread(read_table(spark, tables_dir, "documents"), "doc_id")
    return docs.select("doc_id", text.normalize_text(F.col("text")).alias("norm"))


def normalize_text_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents normalized with each option switched off in turn."""
    docs = spread(read_table(spark, tables_dir, "documents"), "doc_id")
    t = F.col("text")
    return docs.select(
        "doc_id",
        text.normalize_text(t, lowercase=False).alias("keep_case"),
        text.normalize_text(t, strip_accents=False).alias("keep_accents"),
        text.normalize_text(t, trim=False).alias("no_trim"),
    )


def normalize_ticket_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long free-text ticket descriptions normalized."""
    rows = _rows(spark, tables_dir, "raw_descripcion")
    return rows.select("source_file", "line_no", text.normalize_text(F.col("raw_descripcion")).alias("descripcion"))


def remove_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue names without their level suffix, white space tidied."""
    rows = _rows(spark, tables_dir, "raw_mesa_de_ayuda")
    return rows.select(
        "source_file", "line_no", text.remove_pattern(F.col("raw_mesa_de_ayuda"), LEVEL_PATTERN).alias("queue")
    )


def remove_pattern_keep_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue names without their level suffix, spacing left as it was."""
    rows = _rows(spark, tables_dir, "raw_mesa_de_ayuda")
    return rows.select(
        "source_file",
        "line_no",
        text.remove_pattern(F.col("raw_mesa_de_ayuda"), LEVEL_PATTERN, collapse=False).alias("queue"),
    )


def regex_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The support level digits of each queue name, as text."""
    rows = _rows(spark, tables_dir, "raw_mesa_de_ayuda")
    return rows.select(
        "source_file",
        "line_no",
        text.regex_extract(F.col("raw_mesa_de_ayuda"), LEVEL_GROUP_PATTERN, 1).alias("level_text"),
    )


def regex_extract_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The support level of each queue name, as a 64-bit integer."""
    rows = _rows(spark, tables_dir, "raw_mesa_de_ayuda")
    return rows.select(
        "source_file",
        "line_no",
        text.regex_extract(F.col("raw_mesa_de_ayuda"), LEVEL_GROUP_PATTERN, 1, as_type="int").alias("nivel"),
    )


def regex_extract_named_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue and level taken from named groups of one pattern."""
    rows = _rows(spark, tables_dir, "raw_mesa_de_ayuda")
    c = F.col("raw_mesa_de_ayuda")
    return rows.select(
        "source_file",
        "line_no",
        text.regex_extract(c, NAMED_LEVEL_PATTERN, "mesa").alias("mesa"),
        text.regex_extract(c, NAMED_LEVEL_PATTERN, "lvl").alias("lvl"),
    )


def parse_datetime_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation dates parsed with the explicit format ``%d/%m/%Y %H:%M``."""
    rows = _rows(spark, tables_dir, "raw_fecha_de_creacion")
    return rows.select(
        "source_file",
        "line_no",
        dates.parse_datetime(F.col("raw_fecha_de_creacion"), "%d/%m/%Y %H:%M").alias("created"),
    )


def parse_datetime_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation dates parsed value by value with the first fitting candidate."""
    rows = nulls_from_tokens(_rows(spark, tables_dir, "raw_fecha_de_creacion"))
    return rows.select(
        "source_file", "line_no", dates.parse_first_fit(F.col("raw_fecha_de_creacion")).alias("created")
    )


def to_isoformat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion times rendered as ISO text."""
    rows = _rows(spark, tables_dir, "ingested_at")
    return rows.select("source_file", "line_no", dates.to_isoformat(F.col("ingested_at")).alias("ingested"))


def trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with white space stripped at both ends."""
    rows = _rows(spark, tables_dir, "raw_asunto")
    return rows.select("source_file", "line_no", text.trim(F.col("raw_asunto")).alias("asunto"))


def cast_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticket numbers cast to string, 64-bit integer and double."""
    rows = _rows(spark, tables_dir, "raw_id")
    c = F.col("raw_id")
    return rows.select(
        "source_file",
        "line_no",
        text.cast_type(c, "string").alias("as_string"),
        text.cast_type(c, "int").alias("as_long"),
        text.cast_type(c, "float").alias("as_double"),
    )


def strip_leading_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticket numbers with leading zeros dropped from all-digit values."""
    rows = _rows(spark, tables_dir, "raw_id")
    return rows.select("source_file", "line_no", text.strip_leading_zeros(F.col("raw_id")).alias("id"))


def split_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category path segments 0, 1, 2 and the last one."""
    rows = _rows(spark, tables_dir, "raw_categoria")
    c = F.col("raw_categoria")
    return rows.select(
        "source_file",
        "line_no",
        text.split_by(c, ">", 0).alias("level0"),
        text.split_by(c, ">", 1).alias("level1"),
        text.split_by(c, ">", 2).alias("level2"),
        text.split_by(c, ">", -1).alias("last"),
    )


def split_by_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category path tails: from segment 3 joined by ' > ', from 1 joined by '|'."""
    rows = _rows(spark, tables_dir, "raw_categoria")
    c = F.col("raw_categoria")
    return rows.select(
        "source_file",
        "line_no",
        text.split_by_rest(c, ">", 3, " > ").alias("rest3"),
        text.split_by_rest(c, ">", 1, "|").alias("rest1_pipe"),
    )


def reencode_to_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions reduced to what Latin-1 can represent."""
    rows = _rows(spark, tables_dir, "raw_descripcion")
    return rows.select("source_file", "line_no", text.keep_latin1(F.col("raw_descripcion")).alias("descripcion"))


def reencode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy note bytes decoded from their declared encoding."""
    notes = spread(read_table(spark, tables_dir, "legacy_notes"), "note_id")
    return notes.select("note_id", reencode_bytes(F.col("body"), F.col("encoding")).alias("text"))


def ticket_key(c, prefix_pattern: str = r"^(?:INC|REQ)-?") -> F.Column:
    """An example caller transform: a ticket number without its system prefix
    (``INC-0001234`` -> ``0001234``), case-insensitive."""
    from sparkscrub.functions.regex import to_java

    return F.regexp_replace(text.trim(c), to_java(prefix_pattern, ignore_case=True), "")


def transform_chain_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A spec mixing a caller-registered transform (``ticket_key``) with
    built-in ones: ticket numbers without system prefix and leading zeros,
    next to the normalized queue and status."""
    registry = dict(TRANSFORMS)
    register_transform("ticket_key", ticket_key, registry)
    spec = {
        "mappings": {
            "ticket": {
                "source": "ID",
                "transforms": [{"name": "ticket_key"}, {"name": "strip_leading_zeros"}],
            },
            "mesa_de_ayuda": SHIPPED_SPEC["mappings"]["mesa_de_ayuda"],
            "estado": SHIPPED_SPEC["mappings"]["estado"],
        }
    }
    headed = prepare_ticket_rows(ticket_rows(spark, tables_dir))
    return apply_transforms(headed, spec, registry=registry)


def validate_cleaning_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the shipped spec before a run, against the ticket table it will read.

    One row per mapping target: its source header, whether the table has
    that column and how many non-NULL cells it holds there, and the spec
    problems found for that target (an empty list when there are none).
    Problems outside the mappings are reported on a row with target NULL.
    """
    from sparkscrub.plans.spec import TICKET_HEADERS

    problems = validate_spec(SHIPPED_SPEC)
    raw = nulls_from_tokens(ticket_rows(spark, tables_dir))
    sources = {t: r["source"] for t, r in SHIPPED_SPEC["mappings"].items()}
    present = {h: TICKET_HEADERS.get(h) in raw.columns for h in set(sources.values())}
    counts = raw.agg(
        *[
            F.count(F.col(TICKET_HEADERS[h])).alias(f"n{i}")
            for i, h in enumerate(sorted(sources.values()))
            if present[h]
        ]
    )
    index = {h: i for i, h in enumerate(sorted(sources.values()))}
    rows = []
    for target, header in sources.items():
        found = [p["problem"] for p in problems if p["path"].startswith(f"mappings.{target}.")]
        count = F.col(f"n{index[header]}") if present[header] else F.lit(0).cast("bigint")
        rows.append(
            F.struct(
                F.lit(target).alias("target"),
                F.lit(header).alias("source"),
                F.lit(present[header]).alias("source_present"),
                count.alias("non_null_cells"),
                F.array(*[F.lit(p) for p in found]).cast("array<string>").alias("problems"),
            )
        )
    other = [p["path"] + ": " + p["problem"] for p in problems if not p["path"].startswith("mappings.")]
    rows.append(
        F.struct(
            F.lit(None).cast("string").alias("target"),
            F.lit(None).cast("string").alias("source"),
            F.lit(None).cast("boolean").alias("source_present"),
            F.lit(None).cast("bigint").alias("non_null_cells"),
            F.array(*[F.lit(p) for p in other]).cast("array<string>").alias("problems"),
        )
    )
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---- Reference SQL (DuckDB over the same tables, as views) ---------------
# White space is Python's set, written out for DuckDB's RE2 engine; \p{Nd}
# is any decimal digit.
_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WS_CHARS = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)"
    " || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)"
    " || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288)"
)

STRIP_LEADING_ZEROS_SQL = """
SELECT source_file, line_no,
       CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN coalesce(nullif(ltrim(raw_id, '0'), ''), '0')
            ELSE raw_id END AS id
FROM ticket_rows
"""

TO_ISOFORMAT_SQL = """
SELECT source_file, line_no,
       strftime(ingested_at, '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN microsecond(ingested_at) % 1000000 <> 0
            THEN '.' || lpad(CAST(microsecond(ingested_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS ingested
FROM ticket_rows
"""

TRIM_SQL = f"""
SELECT source_file, line_no, trim(raw_asunto, {_WS_CHARS}) AS asunto FROM ticket_rows
"""

REMOVE_PATTERN_KEEP_SPACING_SQL = f"""
SELECT source_file, line_no,
       regexp_replace(raw_mesa_de_ayuda, '(?i)nivel{_WS}*\\p{{Nd}}+', '', 'g') AS queue
FROM ticket_rows
"""

REMOVE_PATTERN_SQL = f"""
SELECT source_file, line_no,
       trim(regexp_replace(regexp_replace(raw_mesa_de_ayuda, '(?i)nivel{_WS}*\\p{{Nd}}+', '', 'g'),
                           '{_WS}+', ' ', 'g'), ' ') AS queue
FROM ticket_rows
"""

REGEX_EXTRACT_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN regexp_matches(raw_mesa_de_ayuda, '(?i)nivel{_WS}*(\\p{{Nd}}+)')
            THEN regexp_extract(raw_mesa_de_ayuda, '(?i)nivel{_WS}*(\\p{{Nd}}+)', 1) END AS level_text
FROM ticket_rows
"""

REGEX_EXTRACT_NAMED_GROUP_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN regexp_matches(raw_mesa_de_ayuda, '(?i)(.+?){_WS}*nivel{_WS}*(\\p{{Nd}}+)')
            THEN regexp_extract(raw_mesa_de_ayuda, '(?i)(.+?){_WS}*nivel{_WS}*(\\p{{Nd}}+)', 1) END AS mesa,
       CASE WHEN regexp_matches(raw_mesa_de_ayuda, '(?i)(.+?){_WS}*nivel{_WS}*(\\p{{Nd}}+)')
            THEN regexp_extract(raw_mesa_de_ayuda, '(?i)(.+?){_WS}*nivel{_WS}*(\\p{{Nd}}+)', 2) END AS lvl
FROM ticket_rows
"""

SPLIT_BY_SQL = f"""
WITH p AS (
  SELECT source_file, line_no,
         list_transform(string_split(raw_categoria, '>'), lambda x: trim(x, {_WS_CHARS})) AS parts
  FROM ticket_rows)
SELECT source_file, line_no, parts[1] AS level0, parts[2] AS level1, parts[3] AS level2, parts[-1] AS last FROM p
"""

SPLIT_BY_REST_SQL = f"""
WITH p AS (
  SELECT source_file, line_no,
         list_transform(string_split(raw_categoria, '>'), lambda x: trim(x, {_WS_CHARS})) AS parts
  FROM ticket_rows)
SELECT source_file, line_no,
       CASE WHEN len(parts) > 3 THEN array_to_string(parts[4:], ' > ') END AS rest3,
       CASE WHEN len(parts) > 1 THEN array_to_string(parts[2:], '|') END AS rest1_pipe
FROM p
"""

REENCODE_TO_LATIN1_SQL = """
SELECT source_file, line_no, regexp_replace(raw_descripcion, '[^\\x{00}-\\x{ff}]', '', 'g') AS descripcion
FROM ticket_rows
"""

_NUMBER_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

CAST_TYPE_SQL = f"""
WITH t AS (SELECT source_file, line_no, raw_id, trim(raw_id, {_WS_CHARS}) AS v FROM ticket_rows)
SELECT source_file, line_no, raw_id AS as_string,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT)
            WHEN regexp_full_match(v, '{_NUMBER_RE}')
                 AND TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE))
                 AND abs(TRY_CAST(v AS DOUBLE)) < 9.2e18
            THEN CAST(TRY_CAST(v AS DOUBLE) AS BIGINT) END AS as_long,
       CASE WHEN regexp_full_match(v, '{_NUMBER_RE}') THEN TRY_CAST(v AS DOUBLE) END AS as_double
FROM t
"""
