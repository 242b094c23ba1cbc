"""Changes to the stored master ticket table, and what they did to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.plans.cleaning import output_columns
from sparkscrub.plans.followup import late_export_files
from sparkscrub.plans.master import ChangeFeed, merge_into_master, withdraw_files
from sparkscrub.plans.tickets import clean_versions, ticket_rows
from sparkscrub.session import fresh_dir, saved


def withdraw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose master row came from an export file that was delivered by
    mistake (see ``late_export_files``), with the version that takes its place."""
    root = fresh_dir(spark, "withdrawal")
    rows = saved(clean_versions(spark, tables_dir), "ticket_versions")
    master = f"{root}/master"
    merge_into_master(spark, master, rows)
    changes = withdraw_files(spark, master, f"{root}/list", rows, late_export_files(spark, tables_dir))
    columns = [c for c in output_columns() if c not in ("source_file", "id")]
    return changes.select("id", "change", "withdrawn_file", "source_file", *columns)


def ticket_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each export file added to the master table or replaced in it, in the
    order of arrival.  The files are taken up in two runs."""
    feed = ChangeFeed(fresh_dir(spark, "change_feed"))
    rows = saved(clean_versions(spark, tables_dir), "ticket_versions")
    arrivals = ticket_rows(spark, tables_dir).groupBy("source_file").agg(F.max("ingested_at").alias("arrived_at"))
    arrivals = saved(arrivals, "arrivals")
    half = arrivals.agg(F.expr("percentile_approx(unix_micros(cast(arrived_at as timestamp)), 0.5)")).first()[0]
    feed.run(rows, arrivals.where(F.unix_micros(F.col("arrived_at").cast("timestamp")) <= F.lit(half)))
    feed.run(rows, arrivals)
    return feed.changes(spark).select("change", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), *output_columns())
