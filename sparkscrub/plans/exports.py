"""Jobs over landing files: listing, reading, quarantining, cleaning, writing.

The landing table (``export_files``) holds one row per file found under the
landing root: ``file_path``, ``file_name``, ``size_bytes``, ``modified_at``
and the bytes in ``content`` (:func:`sparkscrub.sources.landing.read_landing`
builds the same rows from real folders).  Region folders sit directly under
the root; a run reads the files lying directly in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.encoding import decode_text_file, reencode
from sparkscrub.plans.cleaning import clean, nulls_from_tokens, output_columns
from sparkscrub.plans.spec import SHIPPED_SPEC, TICKET_HEADERS
from sparkscrub.session import fresh_dir, saved
from sparkscrub.sinks import csv_out
from sparkscrub.sinks.per_source import output_names, publish, published_files, write_csv_per_source, write_workbooks_per_source
from sparkscrub.sources import csv_files, exports, landing, workbooks
from sparkscrub.sources.csv_folders import read_csv_folders
from sparkscrub.sources.tables import read_table

#: Where exports land, one folder per region.
LANDING_ROOT = "/datos/recepcion/"
#: The input folders of the listing job: the five regions and one path that
#: is not there (it is reported and skipped).
INPUT_PATHS = [
    LANDING_ROOT + "norte/",
    LANDING_ROOT + "sur/",
    LANDING_ROOT + "centro/",
    LANDING_ROOT + "bajío/",
    LANDING_ROOT + "occidente/",
    LANDING_ROOT + "archivo/",
]


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def _region_folders(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Files lying directly in a ``<root><region>/`` folder."""
    pattern = "^" + root.replace(".", r"\.") + "[^/]+/[^/]+$"
    return files.filter(F.col("file_path").rlike(pattern))


def region_inputs(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """What a cleaning run reads: ``.csv``/``.xlsx``/``.xls`` files (exact
    case) directly in every region folder, with their reader."""
    name = F.col("file_name")
    qualifies = landing.reduce_or([name.endswith(ext) for ext in landing.EXTENSIONS])
    return _region_folders(files, root).filter(qualifies).withColumn("reader", landing.reader_of())


def scan_multi_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a run would read from the input folders, with their reader."""
    return landing.list_inputs(export_files(spark, tables_dir), INPUT_PATHS)


def unreadable_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files that yield no table, with the reason."""
    selected = landing.select_inputs(export_files(spark, tables_dir), INPUT_PATHS, warn=False)
    return exports.quarantine(selected)


def decode_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every ``.csv``/``.txt`` export (any case), decoded by byte-order
    mark, UTF-8 validity or Windows-1252."""
    files = export_files(spark, tables_dir)
    lower = F.lower(F.col("file_name"))
    return csv_files.decoded_texts(files.filter(lower.endswith(".csv") | lower.endswith(".txt")))


def export_header_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimiter, header order, record count and BOM of every readable ``.csv``."""
    files = export_files(spark, tables_dir).filter(F.col("file_name").endswith(".csv"))
    prof = csv_files.csv_profiles(files)
    return prof.filter(F.col("error").isNull()).select("file_path", "delimiter", "headers", "records", "bom")


def scan_csv_sniffed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed CSV export as one long (file, record, header, value) table."""
    selected = landing.select_inputs(export_files(spark, tables_dir), INPUT_PATHS, warn=False)
    cells = csv_files.csv_cells(selected.filter(F.col("reader") == "csv"))
    return cells.filter(F.col("error").isNull()).select("file_path", "line_no", "header", "value")


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sheet of every listed workbook as a long (file, row, header, value) table."""
    selected = landing.select_inputs(export_files(spark, tables_dir), INPUT_PATHS, warn=False)
    cells = workbooks.workbook_tables(selected.filter(F.col("reader") == "workbook"))
    return cells.filter(F.col("error").isNull()).select("file_path", "line_no", "header", "value")


def region_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook files (any case of ``.xlsx``/``.xls``) in the region folders."""
    lower = F.lower(F.col("file_name"))
    return _region_folders(export_files(spark, tables_dir)).filter(lower.endswith(".xlsx") | lower.endswith(".xls"))


def scan_workbook_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every sheet of every workbook in a region folder (any
    case of ``.xlsx``/``.xls``), as the token report reads them, plus one
    error row per unreadable workbook."""
    cells = workbooks.workbook_cells(region_workbooks(spark, tables_dir))
    return cells.select(
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        "sheet",
        "row_no",
        "col_no",
        "text",
        "error",
    )


def spec_headers(spec: dict) -> list[str]:
    """The source headers that a spec reads."""
    return sorted({rule["source"] for rule in spec["mappings"].values()})


def job_inputs(files: DataFrame) -> DataFrame:
    """The files of a listing that a run reads, with their reader: every
    ``.csv``, ``.xlsx`` and ``.xls`` file.  A listing that has readers already,
    as :func:`sparkscrub.sources.landing.select_inputs` returns it for the
    paths under a spec's ``input_files``, is taken as it is."""
    if "reader" in files.columns:
        return files
    qualifies = landing.reduce_or([F.col("file_name").endswith(ext) for ext in landing.EXTENSIONS])
    return files.filter(qualifies).withColumn("reader", landing.reader_of())


def raw_export_rows(files: DataFrame, spec: dict = SHIPPED_SPEC) -> DataFrame:
    """Raw ticket rows of every readable export a run reads, cells named by
    header, null tokens applied."""
    headers = spec_headers(spec)
    wide = exports.read_exports(job_inputs(files), headers)
    return nulls_from_tokens(wide, headers)


def load_ticket_folders(spark: SparkSession, folders: list[str], pattern: str = "*.csv") -> DataFrame:
    """Raw ticket rows of every CSV export named as ``pattern`` in or below ``folders``, whatever
    its delimiter, column order and size: ``file_path``, ``line_no`` and the raw
    ticket columns, null tokens applied."""
    rows = read_csv_folders(spark, folders, list(TICKET_HEADERS), pattern)
    return nulls_from_tokens(rows.withColumnsRenamed(TICKET_HEADERS))


def clean_exports(files: DataFrame, spec: dict = SHIPPED_SPEC):
    """The cleaning job over landing files; returns the clean result."""
    return clean(raw_export_rows(files, spec), spec)


def run_cleaning_job(spark: SparkSession, files: DataFrame, out_dir: str, spec: dict = SHIPPED_SPEC) -> dict:
    """Clean every export and publish one output per readable input file.

    Outputs are ``<stem>_clean.xlsx`` or ``<stem>_clean.csv`` (the spec's
    ``output.format``; anything but ``xlsx`` means CSV); a file without data rows
    gives one with only the header.  They appear in ``out_dir`` all at once, or not
    at all if the job fails; equal output names stop it before it writes.

    Returns the clean ``rows``, the ``manifest`` of outputs, ``inputs`` (each file
    with its number of data rows or the reason why it cannot be read) and
    ``quarantine``, the unreadable ones, also published in ``out_dir``.  Files are
    read and cleaned once.
    """
    headers = spec_headers(spec)
    scanned = saved(exports.scan_exports(job_inputs(files), headers), "export_rows")
    inputs = exports.file_results(scanned)
    out = spec.get("output") or {}
    as_workbook = out.get("format", "xlsx") == "xlsx"
    readable = inputs.where("reason is null").select(F.col("file_path").alias("source_file"))
    names = output_names(readable, out.get("suffix", "_clean"), ".xlsx" if as_workbook else ".csv")
    cleaned = clean(nulls_from_tokens(exports.data_rows(scanned), headers), spec)
    rows = saved(cleaned.rows.select(*output_columns(spec)), "clean_rows")
    columns = [c for c in output_columns(spec) if c != "source_file"]
    quarantined = inputs.where("reason is not null").select("file_path", "reason")
    manifest = publish(
        rows, names, out_dir, columns, out.get("sheet_name", "Sheet1") if as_workbook else None,
        order_by=["id"] if "id" in columns else None, lists={"quarantine": quarantined},
    )
    published = spark.read.parquet(f"{out_dir.rstrip('/')}/_quarantine")
    return {"rows": rows, "manifest": manifest, "inputs": inputs, "quarantine": published}


def publish_clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every file in the landing listing: published with its
    output's name and numbers of rows, quarantined with a reason, or skipped.
    Numbers of written rows are read back from the outputs."""
    files = export_files(spark, tables_dir)
    out_dir = fresh_dir(spark, "release")
    job = run_cleaning_job(spark, region_inputs(files), out_dir)
    written = published_files(job["manifest"], out_dir).withColumn("reader", F.lit("workbook"))
    back = exports.file_results(exports.scan_exports(written, []))
    back = back.select(F.col("file_path").alias("output_name"), F.col("records").alias("rows_out"))
    outputs = job["manifest"].join(back, "output_name").select(F.col("source_file").alias("file_path"), "output_name", "rows_out")
    status = F.when(F.col("taken").isNull(), "skipped").when(F.col("reason").isNull(), "published").otherwise("quarantined")
    inputs = job["inputs"].withColumn("taken", F.lit(True))
    rows = files.select("file_path").join(inputs, "file_path", "left").join(outputs, "file_path", "left")
    return rows.select("file_path", status.alias("status"), "reason", "output_name", F.col("records").alias("rows_in"), "rows_out")


def clean_ticket_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from landing files: list, read, clean, write one output
    per input; returns the cleaned rows."""
    job = run_cleaning_job(spark, region_inputs(export_files(spark, tables_dir)), fresh_dir(spark, "clean_exports"))
    return job["rows"]


def clean_spec_files(spark: SparkSession, files: DataFrame, spec: dict) -> DataFrame:
    """The job on the folders and files of a listing that the spec names under
    ``input_files``, written to its ``output.dir``.  Returns the cleaned rows
    with ``output_name``, the file that each was written to."""
    job = run_cleaning_job(spark, landing.select_inputs(files, spec["input_files"]), spec["output"]["dir"], spec)
    names = job["manifest"].select("source_file", "output_name")
    return job["rows"].join(names, "source_file").select(*output_columns(spec), "output_name")


def recover_quarantined_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of the CSV exports that are not UTF-8, with the encoding
    each was read in: UTF-16 by its byte-order mark, else Windows-1252.  Bytes
    that the encoding does not define are dropped; the text then goes through
    the same job as any other export."""
    selected = landing.select_inputs(export_files(spark, tables_dir), INPUT_PATHS, warn=False)
    files = selected.where("reader = 'csv'").withColumn("encoding", decode_text_file("content")["encoding"])
    marked = F.col("encoding").startswith("utf-16")
    body = F.when(marked, F.expr("substring(content, 3)")).otherwise(F.col("content"))
    # Python workers hold the files of a task together, so these go to all tasks.
    files = files.where("encoding != 'utf-8'").repartition("file_path").withColumn("content", F.encode(reencode(body, F.col("encoding")), "UTF-8"))
    files = saved(files, "recovered_exports")
    job = run_cleaning_job(spark, files, fresh_dir(spark, "recovered_clean"))
    encodings = files.select(F.col("file_path").alias("source_file"), "encoding")
    return job["rows"].join(encodings, "source_file").select(*output_columns(), "encoding")


# ---- writing cleaned tickets -------------------------------------------

def _clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sparkscrub.plans.tickets import clean_tickets

    return saved(clean_tickets(spark, tables_dir), "clean_tickets")


CLEAN_TARGETS = [c for c in output_columns() if c != "source_file"]


def write_clean_csv_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tickets written as one semicolon CSV per source file; the manifest."""
    out_dir = fresh_dir(spark, "clean_csv")
    return write_csv_per_source(_clean_tickets(spark, tables_dir), out_dir, CLEAN_TARGETS)


def write_clean_workbooks_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tickets written as one single-sheet workbook per source file; the manifest."""
    out_dir = fresh_dir(spark, "clean_xlsx")
    manifest = write_workbooks_per_source(_clean_tickets(spark, tables_dir), out_dir, CLEAN_TARGETS, order_by=["id"])
    return manifest.select("source_file", "output_name", "rows_written")


def sink_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing of clean rows to one CSV output per source file."""
    manifest = write_clean_csv_per_source(spark, tables_dir)
    return manifest.select("output_name", "source_file", F.col("rows_written").alias("rows"))


ROUNDTRIP_COLUMNS = [
    "source_file", "line_no", "raw_id", "raw_mesa_de_ayuda", "raw_estado",
    "raw_fecha_de_creacion", "raw_asunto", "raw_categoria", "raw_descripcion",
]


def sink_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticket rows (null tokens applied) written as semicolon CSV and read back."""
    rows = nulls_from_tokens(read_table(spark, tables_dir, "ticket_rows")).select(*ROUNDTRIP_COLUMNS)
    path = fresh_dir(spark, "csv_roundtrip")
    csv_out.write_csv(rows, path)
    return csv_out.read_csv(spark, path, rows.schema)


def sink_workbook_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tickets written as one workbook per source and read back."""
    out_dir = fresh_dir(spark, "xlsx_roundtrip")
    clean_rows = _clean_tickets(spark, tables_dir)
    manifest = write_workbooks_per_source(clean_rows, out_dir, CLEAN_TARGETS, order_by=["id"]).cache()
    manifest.count()
    written = landing.read_landing(spark, [out_dir], recursive=False, glob="*.xlsx").withColumn("reader", F.lit("workbook"))
    back = exports.read_exports(written, CLEAN_TARGETS)
    names = manifest.select("source_file", F.col("output_name").alias("__name"))
    joined = back.withColumn("__name", F.regexp_extract("source_file", r"([^/]*)$", 1)).drop("source_file").join(names, "__name")
    return joined.select(
        "source_file",
        *[F.col(c).cast("bigint").alias(c) if c == "nivel" else F.col(c) for c in CLEAN_TARGETS],
    )


# ---- Reference SQL (DuckDB over the same tables, as views) ---------------

SCAN_MULTI_SOURCE_SQL = """
SELECT file_path, file_name,
       CASE WHEN suffix(file_name, '.csv') THEN 'csv' ELSE 'workbook' END AS reader
FROM export_files
WHERE regexp_full_match(file_path, '/datos/recepcion/(norte|sur|centro|bajío|occidente)/[^/]+')
  AND (suffix(file_name, '.xlsx') OR suffix(file_name, '.xls') OR suffix(file_name, '.csv'))
"""
