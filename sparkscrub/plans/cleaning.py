"""The cleaning job as one lazy plan: null tokens, mapping, duplicates, allowed values.

Stages run in the spec's order, which is part of the result: keys are
compared after cleaning (``007`` and ``7`` collide) and allowed values only
see the rows that survive de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions.text import null_tokens_to_null
from sparkscrub.operators.mapping import Transform, apply_transforms
from sparkscrub.operators.quality import apply_quality
from sparkscrub.plans.spec import RAW_COLUMNS, SHIPPED_SPEC, TICKET_HEADERS


def nulls_from_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn the missing-value tokens of exports into NULL in ``columns``
    (default: every raw cell column present)."""
    columns = [c for c in (columns or RAW_COLUMNS) if c in df.columns]
    return df.select(
        *[null_tokens_to_null(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def with_headers(df: DataFrame, headers: dict[str, str] = TICKET_HEADERS) -> DataFrame:
    """Rename raw cell columns to the export header texts a spec refers to.
    Other columns keep their names."""
    back = {v: k for k, v in headers.items()}
    return df.select(*[F.col(c).alias(back.get(c, c)) for c in df.columns])


@dataclass
class CleanResult:
    """Rows of a cleaning run and the counts a data steward checks."""

    rows: DataFrame
    mapped: DataFrame
    duplicate_counts: DataFrame | None
    replacement_counts: dict[str, DataFrame]


def clean(
    headed: DataFrame,
    spec: dict = SHIPPED_SPEC,
    scope: list[str] | None = None,
    dedup_scope: list[str] | None = None,
    order_by: str | list[str] = "line_no",
    prefer_dated: bool = False,
    carry: tuple[str, ...] = ("source_file", "line_no"),
    registry: dict[str, Transform] | None = None,
) -> CleanResult:
    """Clean a table whose cell columns are named by export header.

    ``scope`` is what "one file" means (date formats are inferred per scope
    and column); ``dedup_scope`` is where duplicates are looked for (default
    the same; ``[]`` means the whole table).  ``carry`` columns pass through
    next to the targets.
    """
    scope = ["source_file"] if scope is None else list(scope)
    dedup_scope = scope if dedup_scope is None else list(dedup_scope)
    carry = tuple(c for c in carry if c in headed.columns)
    mapped = apply_transforms(
        headed, spec, keep=carry, scope=tuple(scope), order_by="line_no", registry=registry
    )
    quality = apply_quality(
        mapped, spec.get("quality") or {}, dedup_scope, order_by=order_by, prefer_dated=prefer_dated
    )
    return CleanResult(quality.rows, mapped, quality.duplicate_counts, quality.replacement_counts)


def prepare_ticket_rows(ticket_rows: DataFrame) -> DataFrame:
    """``ticket_rows`` with null tokens applied and cells named by header."""
    return with_headers(nulls_from_tokens(ticket_rows))


def clean_ticket_rows(
    ticket_rows: DataFrame,
    spec: dict = SHIPPED_SPEC,
    dedup_scope: list[str] | None = None,
    order_by: str | list[str] = "line_no",
    prefer_dated: bool = False,
    carry: tuple[str, ...] = ("source_file", "line_no"),
    registry: dict[str, Transform] | None = None,
) -> CleanResult:
    """The cleaning job over ``ticket_rows`` (one row per exported cell row)."""
    # Catalyst prunes the columns the spec does not read from the scan.
    return clean(
        prepare_ticket_rows(ticket_rows),
        spec,
        dedup_scope=dedup_scope,
        order_by=order_by,
        prefer_dated=prefer_dated,
        carry=carry,
        registry=registry,
    )


def output_columns(spec: dict = SHIPPED_SPEC) -> list[str]:
    return ["source_file", *spec["mappings"].keys()]
