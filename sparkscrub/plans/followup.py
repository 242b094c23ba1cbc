"""Reports for following tickets up, and text for and from an older system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.functions.dates import fitting_formats, parse_with_candidate, to_isoformat
from sparkscrub.functions.encoding import reencode
from sparkscrub.functions.text import normalize_text, strip_leading_zeros
from sparkscrub.operators.joins import attach
from sparkscrub.operators.mapping import TRANSFORMS, parse_inferred
from sparkscrub.operators.quality import apply_quality
from sparkscrub.plans.cleaning import clean_ticket_rows, nulls_from_tokens, output_columns
from sparkscrub.plans.master import MASTER_ORDER, master_from_clean_rows
from sparkscrub.plans.spec import SHIPPED_SPEC
from sparkscrub.plans.tickets import clean_tickets, clean_versions, ticket_rows
from sparkscrub.session import saved
from sparkscrub.sources.tables import read_table

#: The id that exports give tickets without a number.
PLACEHOLDER_ID = "0"

#: Date columns of cleaned tickets.
DATE_TARGETS = ("fecha_creacion", "fecha_cierre", "fecha_solucion")

#: Statuses of tickets that need no more work.
FINISHED = ("cerrado", "resuelto", "cancelado")

#: Two to this power is the number of registers in a summary of ids, for a
#: standard error of 0.4 %.
SKETCH_SIZE = 16

#: The shipped quality rules with two more statuses and the first row per id.
CHANGED_QUALITY = {
    "duplicates": SHIPPED_SPEC["quality"]["duplicates"] | {"action": "drop"},
    "allowed_values": {"estado": [*SHIPPED_SPEC["quality"]["allowed_values"]["estado"], "resuelto", "cancelado"]},
}


def _hours(later: str) -> Column:
    """Wall-clock hours from a ticket's creation to another of its dates."""
    micros = F.timestamp_diff("MICROSECOND", F.col("fecha_creacion").cast("timestamp_ntz"), F.col(later).cast("timestamp_ntz"))
    return micros / 3.6e9


def ticket_resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per help-desk queue, level and priority: tickets, and the median and 90th
    percentile of the hours until they were closed and solved.  Tickets closed
    or solved before their creation are counted apart."""
    rows = clean_tickets(spark, tables_dir).withColumns({"close": _hours("fecha_cierre"), "solve": _hours("fecha_solucion")})
    found = [F.count("*").alias("tickets")]
    for step, done in (("close", "closed"), ("solve", "solved")):
        hours = F.when(F.col(step) >= 0, F.col(step))
        found += [
            F.count(hours).alias(done),
            F.percentile(hours, 0.5).alias(f"{step}_p50"),
            F.percentile(hours, 0.9).alias(f"{step}_p90"),
            F.count_if(F.col(step) < 0).alias(f"{done}_before_created"),
        ]
    return rows.groupBy("mesa_de_ayuda", "nivel", "prioridad").agg(*found)


def status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per help-desk queue, month of creation and status, the status as
    it was before unknown ones became ``otro``."""
    quality = {k: v for k, v in SHIPPED_SPEC["quality"].items() if k != "allowed_values"}
    rows = clean_ticket_rows(ticket_rows(spark, tables_dir), SHIPPED_SPEC | {"quality": quality}).rows
    return rows.groupBy("mesa_de_ayuda", F.substring("fecha_creacion", 1, 7).alias("month"), "estado").agg(F.count("*").alias("tickets"))


def export_month(path_col: str) -> Column:
    """The month (``YYYY-MM``) in the name of an export file, or ''."""
    name = F.regexp_extract(path_col, r"([^/]*)$", 1)
    return F.regexp_extract(name, "_([0-9]{4}-(?:0[1-9]|1[0-2]))_", 1)


def late_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files with more than half of their tickets created before the
    month that the file name gives."""
    raw = ticket_rows(spark, tables_dir).select("source_file", "line_no", "raw_fecha_de_creacion").dropDuplicates(["source_file", "line_no"])
    raw = nulls_from_tokens(raw).withColumn("created", F.col("raw_fecha_de_creacion"))
    rows = parse_inferred(raw, ["created"], ("source_file",), "line_no")
    period = export_month("source_file")
    begins = F.concat(period, F.lit("-01 00:00:00")).try_cast("timestamp_ntz")
    files = rows.where(period != "").groupBy("source_file", period.alias("period")).agg(
        F.count("raw_fecha_de_creacion").alias("filled_rows"), F.count_if(F.col("created") < begins).alias("early_rows")
    )
    share = F.when(F.col("filled_rows") > 0, F.col("early_rows") / F.col("filled_rows"))
    return files.withColumn("early_share", share).where("early_share > 0.5")


def reencode_text_to_cp1252(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects and descriptions without the characters that Windows-1252
    cannot hold, by the spec's ``reencode`` step."""
    rows = nulls_from_tokens(ticket_rows(spark, tables_dir).select("source_file", "line_no", "raw_asunto", "raw_descripcion"))
    step = lambda c: TRANSFORMS["reencode"](F.col(c), to_enc="cp1252")
    return rows.select("source_file", "line_no", step("raw_asunto").alias("asunto"), step("raw_descripcion").alias("descripcion"))


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each ticket over all exports: a new one starts whenever its
    queue, level, priority or status differs from the export before.

    Exports are ordered as the master table ranks them, so the current version
    is the master's.  Tickets without an id are left out.  An id has at most one
    row per file, which bounds what a window holds."""
    state = ["mesa_de_ayuda", "nivel", "prioridad", "estado"]
    rows = clean_versions(spark, tables_dir).where(F.col("id") != PLACEHOLDER_ID)
    by_age = Window.partitionBy("id").orderBy(F.col("fecha_creacion").asc_nulls_last(), *MASTER_ORDER)
    now, before = F.struct(*state), F.lag(F.struct(*state)).over(by_age)
    rows = rows.withColumn("starts", before.isNull() | ~now.eqNullSafe(before))
    rows = rows.withColumn("version", F.sum(F.col("starts").cast("long")).over(by_age))
    versions = rows.groupBy("id", "version", *state).agg(
        F.max(F.when(F.col("starts"), F.col("fecha_creacion"))).alias("valid_from"), F.count("*").alias("reports")
    )
    in_turn = Window.partitionBy("id").orderBy("version")
    return versions.select(
        "id", "version", *state, "valid_from", F.lead("valid_from").over(in_turn).alias("valid_to"), "reports",
        F.lead("version").over(in_turn).isNull().alias("is_current"),
    )


def attach_legacy_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note of the older system with its cleaned ticket, if there is one.
    Notes without a ticket number belong to no ticket."""
    notes = read_table(spark, tables_dir, "legacy_notes").select(
        "note_id", strip_leading_zeros(F.col("ticket_ref")).alias("id"), "created_at",
        normalize_text(reencode(F.col("body"), F.col("encoding"))).alias("text"),
    )
    tickets = master_from_clean_rows(clean_versions(spark, tables_dir)).where(F.col("id") != PLACEHOLDER_ID)
    tickets = tickets.select("id", F.lit(True).alias("found"), "mesa_de_ayuda", "estado", "fecha_creacion")
    found = F.coalesce("found", F.lit(False)).alias("found")
    return notes.join(tickets, "id", "left").select(
        "note_id", "id", "created_at", "text", found, "mesa_de_ayuda", "estado", "fecha_creacion"
    )


def preview_spec_change(spark: SparkSession, tables_dir: str, changed: dict = CHANGED_QUALITY) -> DataFrame:
    """The cleaned values that other quality rules would alter: a row per file,
    ticket and column, with the value before and after.  Rows are mapped once
    and both sets of rules applied to the result."""
    mapped = saved(clean_ticket_rows(ticket_rows(spark, tables_dir)).mapped, "mapped_tickets")
    columns = [c for c in output_columns() if c not in ("source_file", "id")]

    def values(quality: dict, name: str) -> DataFrame:
        rows = apply_quality(mapped, quality, ["source_file"]).rows
        return rows.select("source_file", "id", F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(name))

    old, new = values(SHIPPED_SPEC["quality"], "old"), values(changed, "new")
    same_ticket = (old["source_file"] == new["source_file"]) & old["id"].eqNullSafe(new["id"])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("before"), F.col(f"new.{c}").alias("after")) for c in columns])
    cells = old.join(new, same_ticket).select(old["source_file"], old["id"], F.inline(pairs))
    return cells.where(~F.col("before").eqNullSafe(F.col("after")))


def repair_misread_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates that the mapping misread or lost because it takes a file's format
    from its first value, with the date that the file's prevailing format gives.

    The prevailing format fits more of a file's date values than any other, all
    date columns taken together.  Files where two fit equally many are left out."""
    raw = {target: SHIPPED_SPEC["mappings"][target]["source"] for target in DATE_TARGETS}
    mapped = clean_ticket_rows(ticket_rows(spark, tables_dir), carry=("source_file", "line_no", *raw.values())).mapped
    cells = [F.struct(F.lit(t).alias("column_name"), F.col(f"`{raw[t]}`").alias("raw_value"), F.col(t).alias("before")) for t in DATE_TARGETS]
    rows = mapped.select("source_file", "line_no", F.inline(F.array(*cells))).where("raw_value is not null")
    rows = saved(rows.dropDuplicates(["source_file", "line_no", "column_name"]), "dates")
    fits = rows.select("source_file", fitting_formats("raw_value").alias("fits"))
    fits = fits.select("source_file", F.explode("fits").alias("fmt")).groupBy("source_file", "fmt").count()
    ranked = fits.groupBy("source_file").agg(F.max("count").alias("most"), F.max_by("fmt", "count").alias("fmt"), F.array_sort(F.collect_list("count")).alias("counts"))
    formats = ranked.where("get(counts, size(counts) - 2) is null or get(counts, size(counts) - 2) < most").select("source_file", "fmt")
    rows = attach(rows, formats, ["source_file"], "inner").withColumn("after", to_isoformat(parse_with_candidate("raw_value", "fmt")))
    rows = rows.where(F.col("after").isNotNull() & ~F.col("before").eqNullSafe(F.col("after")))
    return rows.select("source_file", "line_no", "column_name", "raw_value", "before", "after", "fmt")


def ticket_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small summary per export file, from which the number of different ids in
    any set of files can be estimated: ``source_file`` and ``ids``."""
    rows = clean_ticket_rows(ticket_rows(spark, tables_dir)).mapped
    named = F.when(F.col("id") != PLACEHOLDER_ID, F.col("id"))
    return rows.groupBy("source_file").agg(F.hll_sketch_agg(named, F.lit(SKETCH_SIZE)).alias("ids"))


def distinct_tickets_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in the names of export files: the files, and about how many
    different tickets they hold, alone and with all earlier files.  Answered from
    a stored summary of each file."""
    files = saved(ticket_sketches(spark, tables_dir), "ticket_sketches").withColumn("month", export_month("source_file"))
    months = files.where("month <> ''").groupBy("month").agg(F.count("*").alias("files"), F.hll_union_agg("ids").alias("ids"))
    months = saved(months, "month_sketches")  # a row per month, so few
    onwards = Window.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    parts = months.select("ids", F.collect_list("month").over(onwards).alias("later")).select("ids", F.explode("later").alias("month"))
    to_date = parts.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("tickets_to_date"))
    return months.join(to_date, "month").select("month", "files", F.hll_sketch_estimate("ids").cast("double").alias("tickets"), "tickets_to_date")


def open_tickets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per help-desk queue and day: tickets opened, closed and open at its end.

    Tickets that were finished without a closing date, or closed before they were
    created, are left out, as their last day is unknown."""
    quality = {k: v for k, v in SHIPPED_SPEC["quality"].items() if k != "allowed_values"}  # keeps the original status
    rows = clean_ticket_rows(ticket_rows(spark, tables_dir), SHIPPED_SPEC | {"quality": quality}, carry=("source_file", "line_no", "ingested_at")).rows
    opened, closed = (F.col(c).cast("timestamp_ntz") for c in ("fecha_creacion", "fecha_cierre"))
    known = opened.isNotNull() & F.when(closed.isNull(), ~F.coalesce(F.col("estado").isin(*FINISHED), F.lit(False))).otherwise(closed >= opened)
    tickets = master_from_clean_rows(rows).where((F.col("id") != PLACEHOLDER_ID) & known)
    steps = F.array(F.struct(opened.cast("date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")), F.struct(closed.cast("date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    days = tickets.select("mesa_de_ayuda", F.inline(steps)).where("day is not null")
    days = days.groupBy("mesa_de_ayuda", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("mesa_de_ayuda").orderBy("day")
    return days.select("*", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_tickets"))
