"""Token and cost reports: what sending tickets, documents or conversations
to each catalogue model would cost.

Every job reads the model catalogue (``model_catalog``: model, vocabulary,
input price per 1,000 tokens), counts tokens once per distinct vocabulary
and prices totals per model; see :mod:`sparkscrub.operators.tokens`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.operators import tokens as tk
from sparkscrub.operators.partitioning import spread
from sparkscrub.plans.spec import CLEAN_COLUMNS, RAW_COLUMNS
from sparkscrub.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_catalog")


def _spread(df: DataFrame) -> DataFrame:
    """Tokenising is the costly step: spread small inputs over all cores."""
    return spread(df, df.columns[0])


def ticket_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticket cell as text (NULL as ``nan``), 12 per row."""
    rows = spread(read_table(spark, tables_dir, "ticket_rows"), "source_file", "line_no")
    return tk.flatten_cells(rows, ["source_file", "line_no"], RAW_COLUMNS)


def flatten_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table that token counting reads."""
    return ticket_cells(spark, tables_dir)


def _cell_counts(spark: SparkSession, tables_dir: str, vocabs: list[str]) -> DataFrame:
    return tk.count_by_vocabulary(ticket_cells(spark, tables_dir), "text", vocabs)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all raw ticket cells per source file and model."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    by_vocab = tk.totals_by_vocabulary(_cell_counts(spark, tables_dir, vocabs), ["source_file"], vocabs)
    return tk.per_model(by_vocab, catalog).select("source_file", "model", "tokens")


def token_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals per file and model, priced at the model's input price."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    by_vocab = tk.totals_by_vocabulary(_cell_counts(spark, tables_dir, vocabs), ["source_file"], vocabs)
    priced = tk.per_model(by_vocab, catalog)
    return priced.select(
        "source_file", "model", "tokens", tk.cost(F.col("tokens"), F.col("usd_per_1k_input")).alias("cost_usd")
    )


def cleaning_token_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file and model: tokens and cost of the raw cells, of the
    cleaned cells, and what cleaning saves."""
    from sparkscrub.plans.tickets import clean_tickets

    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    cells = tk.flatten_cells(clean_tickets(spark, tables_dir), ["source_file"], CLEAN_COLUMNS[1:])
    by_vocab = tk.totals_by_vocabulary(tk.count_by_vocabulary(cells, "text", vocabs), ["source_file"], vocabs)
    clean = tk.per_model(by_vocab, catalog).select(
        "source_file", "model", F.col("tokens").alias("tokens_clean"),
        tk.cost(F.col("tokens"), F.col("usd_per_1k_input")).alias("cost_clean"),
    )
    saving = lambda what: (F.col(f"{what}_raw") - F.col(f"{what}_clean"))
    raw = token_cost(spark, tables_dir).withColumnsRenamed({"tokens": "tokens_raw", "cost_usd": "cost_raw"})
    return raw.join(clean, ["source_file", "model"]).select(
        "source_file", "model", "tokens_raw", "tokens_clean", saving("tokens").alias("tokens_saved"),
        "cost_raw", "cost_clean", saving("cost").cast("decimal(18,2)").alias("cost_saved"),
    )


def token_totals_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and tokens per raw ticket column and model, over all files."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    counted = _cell_counts(spark, tables_dir, vocabs)
    by_vocab = tk.totals_by_vocabulary(
        counted, ["column_name"], vocabs, extra=[F.count(F.lit(1)).alias("cells")]
    )
    return tk.per_model(by_vocab, catalog).select("column_name", "model", "cells", "tokens")


def repeated_text_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw ticket column and model: what sending a text only once would save,
    where it recurs in the column.  Equal texts are counted first and tokenised
    once."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    texts = ticket_cells(spark, tables_dir).groupBy("column_name", "text").agg(F.count("*").alias("cells"))
    counted = tk.count_by_vocabulary(texts, "text", vocabs)
    sums = [F.struct(F.lit(v).alias("vocabulary"), F.sum(F.col(f"tokens_{i}") * F.col("cells")).alias("tokens"), F.sum(f"tokens_{i}").alias("tokens_once")) for i, v in enumerate(vocabs)]
    totals = counted.groupBy("column_name").agg(F.sum("cells").alias("cells"), F.count("*").alias("distinct_texts"), F.array(*sums).alias("sums"))
    priced = tk.per_model(totals.select("column_name", "cells", "distinct_texts", F.inline("sums")), catalog)
    saving = tk.cost(F.col("tokens") - F.col("tokens_once"), F.col("usd_per_1k_input"))
    return priced.select("column_name", "model", "cells", "distinct_texts", "tokens", "tokens_once", saving.alias("cost_saved"))


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document's text under every catalogue model."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    docs = _spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counted = tk.count_by_vocabulary(docs, "text", vocabs)
    by_vocab = counted.select(
        "doc_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v).alias("vocabulary"), F.col(f"tokens_{i}").alias("tokens"))
                    for i, v in enumerate(vocabs)
                ]
            )
        ).alias("__v"),
    ).select("doc_id", "__v.vocabulary", "__v.tokens")
    return tk.per_model(by_vocab, catalog).select("doc_id", "model", "tokens")


def token_cost_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and cost per document source and model."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    docs = _spread(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    counted = tk.count_by_vocabulary(docs, "text", vocabs)
    by_vocab = tk.totals_by_vocabulary(counted, ["source"], vocabs, extra=[F.count(F.lit(1)).alias("docs")])
    priced = tk.per_model(by_vocab, catalog)
    return priced.select(
        "source", "model", "docs", "tokens", tk.cost(F.col("tokens"), F.col("usd_per_1k_input")).alias("cost")
    )


def token_cost_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns, tokens and cost per conversation and model."""
    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    turns = spread(read_table(spark, tables_dir, "conversations").select("conv_id", "turn", "text"), "conv_id", "turn")
    counted = tk.count_by_vocabulary(turns, "text", vocabs)
    by_vocab = tk.totals_by_vocabulary(counted, ["conv_id"], vocabs, extra=[F.count(F.lit(1)).alias("turns")])
    priced = tk.per_model(by_vocab, catalog)
    return priced.select(
        "conv_id", "model", "turns", "tokens", tk.cost(F.col("tokens"), F.col("usd_per_1k_input")).alias("cost")
    )


def token_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-workbook token and cost report: one row per workbook in a
    region folder, ``archivo`` (the file name), then ``tokens_<model>`` and
    ``costo_<model>`` for every catalogue model in listing order.

    Cells are every data cell of every sheet (absent cells count as the
    text ``nan``); each cell is counted separately and cost is rounded once
    per file and model.  Every listed workbook has its own row, also where two
    regions use one name; those without data cells report 0 tokens.
    """
    from sparkscrub.plans.exports import region_workbooks
    from sparkscrub.sources.workbooks import workbook_cells

    catalog = _catalog(spark, tables_dir)
    vocabs = tk.vocabularies(catalog)
    books = region_workbooks(spark, tables_dir)
    files = books.select("file_path", "file_name")
    texts = workbook_cells(books).filter(F.col("error").isNull()).select("file_path", "row_no", "col_no", "text")
    counted = tk.count_by_vocabulary(spread(texts, "file_path", "row_no", "col_no"), "text", vocabs)
    by_vocab = tk.totals_by_vocabulary(counted, ["file_path"], vocabs)
    priced = tk.per_model(by_vocab, catalog).select(
        "file_path", "model", "tokens", tk.cost(F.col("tokens"), F.col("usd_per_1k_input")).alias("cost")
    )
    models = [r.model for r in catalog.select("model", "listed_order").orderBy("listed_order").collect()]
    wide = priced.groupBy("file_path").pivot("model", models).agg(
        F.first("tokens").alias("tokens"), F.first("cost").alias("cost")
    )
    out = files.join(wide, "file_path", "left")
    cols = [F.col("file_name").alias("archivo")]
    for m in models:
        cols.append(F.coalesce(F.col(f"`{m}_tokens`"), F.lit(0)).cast("bigint").alias(f"tokens_{m}"))
        cols.append(F.coalesce(F.col(f"`{m}_cost`"), F.lit(0)).cast("decimal(18,2)").alias(f"costo_{m}"))
    return out.select(*cols)


# ---- Reference SQL (DuckDB over the same tables, as views) ---------------

FLATTEN_CELLS_SQL = """
SELECT source_file, line_no, column_name, coalesce(text, 'nan') AS text
FROM ticket_rows UNPIVOT INCLUDE NULLS (
  text FOR column_name IN (raw_id, raw_mesa_de_ayuda, raw_prioridad, raw_origen, raw_estado, raw_tipo,
                           raw_fecha_de_creacion, raw_fecha_de_cierre, raw_fecha_de_solucion, raw_asunto,
                           raw_categoria, raw_descripcion))
"""
