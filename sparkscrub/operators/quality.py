"""Quality rules: duplicate handling, allowed values and their counts.

Duplicates are found per ``scope`` (by default the source file) and key.
NULL keys form one group.  The rules are built from aggregates rather than
windows: ``max_by``/``min_by`` combine partially on the map side, so a key
that holds a large share of all rows (a placeholder id, say) never has to
fit in one task.

``latest`` ordering puts a NULL ``latest_by`` last, so an undated row wins,
matching a stable sort that keeps the last row; ``prefer_dated`` makes
undated rows win only when no dated row exists.  Ties go to the larger
``order_by`` (file position).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("keep_latest", "drop", "mark")


def _row(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def _unpack(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(f"{name}.`{c}`").alias(c) for c in columns])


def keep_latest(
    df: DataFrame,
    keys: list[str],
    latest_by: str,
    order_by: str | list[str] = "line_no",
    prefer_dated: bool = False,
) -> DataFrame:
    """One row per ``keys``: the greatest ``latest_by``, ties to the larger
    ``order_by`` (one column or several, compared in turn)."""
    ties = [order_by] if isinstance(order_by, str) else list(order_by)
    when = F.col(f"`{latest_by}`")
    rank_null = when.isNotNull() if prefer_dated else when.isNull()
    ordering = F.struct(rank_null, when, *[F.col(f"`{t}`") for t in ties])
    kept = df.groupBy(*keys).agg(F.max_by(_row(df), ordering).alias("__w"))
    return _unpack(kept, "__w", df.columns)


def keep_first(df: DataFrame, keys: list[str], order_by: str = "line_no") -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order_by``."""
    kept = df.groupBy(*keys).agg(F.min_by(_row(df), F.col(order_by)).alias("__w"))
    return _unpack(kept, "__w", df.columns)


def mark_repeats(
    df: DataFrame, keys: list[str], order_by: str = "line_no", flag: str = "duplicado"
) -> DataFrame:
    """Keep every row; ``flag`` is false for the first row of each key in
    ``order_by`` order and true for every later one.

    Rows with the same scope keys and ``order_by`` are copies of one record
    (a retried load); the first of them is the unflagged one.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_by).alias("__first"))
    renamed = firsts.select(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)], "__first")
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"__k_{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "inner").drop(*[f"__k_{i}" for i in range(len(keys))])
    copies = Window.partitionBy(*keys, order_by).orderBy(order_by)
    later = ~F.col(order_by).eqNullSafe(F.col("__first")) | (F.row_number().over(copies) > 1)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], later.alias(flag))


def duplicate_count(df: DataFrame, scope: list[str], key: str, name: str = "duplicates") -> DataFrame:
    """Per scope: rows minus distinct key values (NULL counting as one value),
    with the row count as ``rows``."""
    per_key = df.groupBy(*scope, key).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.groupBy(*scope).agg(
        F.sum("__n").alias("rows"), (F.sum("__n") - F.count(F.lit(1))).alias(name)
    )


def handle_duplicates(
    df: DataFrame,
    key: str,
    action: str,
    latest_by: str | None = None,
    scope: list[str] | None = None,
    order_by: str | list[str] = "line_no",
    prefer_dated: bool = False,
    flag: str = "duplicado",
) -> tuple[DataFrame, DataFrame]:
    """Apply a duplicate action; returns (rows, per-scope duplicate counts).

    A missing key column leaves the rows alone with a count of 0; an unknown
    action or a missing ``latest_by`` leaves them alone but still counts.
    """
    scope = list(scope or [])
    if key not in df.columns:
        counts = df.groupBy(*scope).agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("bigint").alias("duplicates"))
        return df, counts
    counts = duplicate_count(df, scope, key)
    keys = [*scope, key]
    first_order = order_by if isinstance(order_by, str) else order_by[-1]
    if action == "keep_latest" and latest_by in df.columns:
        return keep_latest(df, keys, latest_by, order_by, prefer_dated), counts
    if action == "drop":
        return keep_first(df, keys, first_order), counts
    if action == "mark":
        return mark_repeats(df, keys, first_order, flag), counts
    return df, counts


def not_allowed(c: Column, allowed: list) -> Column:
    values = [v for v in allowed if v is not None]
    return c.isNotNull() & ~c.isin(*values) if values else c.isNotNull()


def enforce_allowed_values(
    df: DataFrame, column: str, allowed: list, replacement: str = "otro", scope: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replace non-NULL values outside ``allowed`` (exact, case-sensitive)
    with ``replacement``; never drops a row.  Returns (rows, per-scope
    replacement counts as ``replaced``)."""
    scope = list(scope or [])
    if column not in df.columns:
        return df, df.groupBy(*scope).agg(F.lit(0).cast("bigint").alias("replaced"))
    c = F.col(f"`{column}`")
    bad = not_allowed(c, allowed)
    counts = df.groupBy(*scope).agg(F.count_if(bad).alias("replaced"))
    out = df.withColumn(column, F.when(bad, F.lit(replacement)).otherwise(c))
    return out, counts


@dataclass
class QualityResult:
    rows: DataFrame
    duplicate_counts: DataFrame | None
    replacement_counts: dict[str, DataFrame]


def apply_quality(
    df: DataFrame,
    quality: dict,
    scope: list[str],
    order_by: str | list[str] = "line_no",
    prefer_dated: bool = False,
) -> QualityResult:
    """Run a spec's ``quality`` section: duplicates first, then allowed values."""
    dup = quality.get("duplicates") or {}
    dup_counts = None
    if dup:
        df, dup_counts = handle_duplicates(
            df,
            dup.get("key"),
            dup.get("action"),
            dup.get("latest_by"),
            scope=scope,
            order_by=order_by,
            prefer_dated=prefer_dated,
        )
    replaced = {}
    for column, allowed in (quality.get("allowed_values") or {}).items():
        df, replaced[column] = enforce_allowed_values(df, column, allowed, scope=scope)
    return QualityResult(df, dup_counts, replaced)


def blank_strings_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every string column (or those given) with '' or white space only becomes NULL.
    Double columns holding NaN become NULL too."""
    from sparkscrub.functions.text import blank_to_null

    out = []
    for field in df.schema.fields:
        name = field.name
        c = F.col(f"`{name}`")
        if field.dataType.typeName() == "string" and (columns is None or name in columns):
            c = blank_to_null(c)
        elif field.dataType.typeName() in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(name))
    return df.select(*out)
