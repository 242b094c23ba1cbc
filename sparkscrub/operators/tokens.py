"""Token accounting: cells, counts per vocabulary, totals and cost per model.

Stages:

1. flatten: one text row per cell (NULL cells become the text ``nan``);
2. count: one Arrow UDF call counts each text under every vocabulary of the
   model catalogue (models sharing a vocabulary are tokenised once);
3. sum: per group and vocabulary, combined partially on the map side;
4. price: the catalogue (small, size-checked, broadcast) turns vocabulary
   totals into model totals and costs, rounded once per group and model.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.tokens import token_counts

#: The model catalogue is broadcast up to this many models.
CATALOG_MAX_ROWS = 10_000


def flatten_cells(df: DataFrame, keys: list[str], columns: list[str], null_text: str = "nan") -> DataFrame:
    """One row per (row, column): ``keys``, ``column_name`` and the cell's
    ``text`` (``null_text`` where the cell is NULL), columns in the order given."""
    cells = df.select(*keys, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        keys, columns, "column_name", "text"
    )
    return cells.withColumn("text", F.coalesce(F.col("text"), F.lit(null_text)))


def vocabularies(catalog: DataFrame) -> list[str]:
    """Distinct vocabularies of a model catalogue; each is a file, so few."""
    return sorted(r[0] for r in catalog.select("vocabulary").distinct().collect())


def count_by_vocabulary(df: DataFrame, text: str, vocabs: list[str], null_text: str = "nan") -> DataFrame:
    """``df`` plus one ``tokens_<i>`` count column per vocabulary (in ``vocabs`` order)."""
    counted = df.withColumn("__tok", token_counts(F.col(text), vocabs, null_text))
    return counted.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.col(f"__tok.t{i}").alias(f"tokens_{i}") for i in range(len(vocabs))],
    )


def totals_by_vocabulary(counted: DataFrame, keys: list[str], vocabs: list[str], extra: list[Column] = ()) -> DataFrame:
    """Per ``keys``: summed counts per vocabulary, as long rows
    (``keys``, ``vocabulary``, ``tokens``), plus any ``extra`` aggregates."""
    agg = counted.groupBy(*keys).agg(
        *extra, *[F.sum(f"tokens_{i}").alias(f"tokens_{i}") for i in range(len(vocabs))]
    )
    extra_names = [c for c in agg.columns if c not in keys and not c.startswith("tokens_")]
    return agg.select(
        *keys,
        *extra_names,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v).alias("vocabulary"), F.col(f"tokens_{i}").alias("tokens"))
                    for i, v in enumerate(vocabs)
                ]
            )
        ).alias("__v"),
    ).select(*keys, *extra_names, "__v.vocabulary", "__v.tokens")


def per_model(by_vocab: DataFrame, catalog: DataFrame) -> DataFrame:
    """Vocabulary totals as model totals: one row per group and catalogue
    model, with the model's input price and listing order."""
    models = catalog.select("model", "vocabulary", "usd_per_1k_input", "listed_order")
    small = catalog.count() <= CATALOG_MAX_ROWS
    return by_vocab.join(F.broadcast(models) if small else models, "vocabulary").drop("vocabulary")


def cost(tokens: Column, usd_per_1k: Column) -> Column:
    """``tokens / 1000 * price`` in exact decimal arithmetic, rounded once to
    cents half away from zero; no price costs 0.00."""
    # These precisions keep every digit of the product, so nothing is rounded
    # before the last step.
    raw = tokens.cast("decimal(18,0)") * usd_per_1k.cast("decimal(14,8)") * F.lit(Decimal("0.001"))
    return F.coalesce(F.round(raw, 2), F.lit(0)).cast("decimal(18,2)")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
