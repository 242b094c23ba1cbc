"""Mapping a raw table to target columns through chains of named transforms.

A spec's ``mappings`` section says, for every target column in output order,
which raw column (``source``, the header text exactly as in the file) feeds
it and which transforms run on it, left to right.  Each target reads its raw
column, never an earlier target; one raw column may feed several targets;
raw columns outside the spec are dropped; a missing raw column gives NULL.

The transform registry is the extension point: :func:`register_transform`
adds a caller's own ``(Column, **params) -> Column`` function under a name
specs can use.  ``to_datetime`` without a format is not a per-value
function: it infers one format per file and column from the first value in
file order, so :func:`apply_transforms` runs it as a small aggregate joined
back to the rows.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import dates, text
from sparkscrub.functions.encoding import reencode
from sparkscrub.operators.joins import attach

Transform = Callable[..., Column]


def _to_datetime(c: Column, format: str | None = None) -> Column:
    if format is None:
        raise RuntimeError("to_datetime without a format is resolved by apply_transforms")
    if format == "mixed":
        return dates.parse_first_fit(c)
    return dates.parse_datetime(c, format)


def _regex_extract(c: Column, pattern: str, group: int | str = 1, as_type: str | None = None) -> Column:
    return text.regex_extract(c, pattern, group, as_type)


def _remove_pattern(c: Column, pattern: str, collapse: bool = True) -> Column:
    return text.remove_pattern(c, pattern, collapse)


def _reencode(c: Column, from_enc: str = "utf-16", to_enc: str = "utf-8") -> Column:
    return reencode(c, from_enc, to_enc)


TRANSFORMS: dict[str, Transform] = {
    "normalize_text": text.normalize_text,
    "remove_pattern": _remove_pattern,
    "regex_extract": _regex_extract,
    "to_datetime": _to_datetime,
    "to_isoformat": dates.to_isoformat,
    "trim": text.trim,
    "cast_type": text.cast_type,
    "strip_leading_zeros": text.strip_leading_zeros,
    "split_by": text.split_by,
    "split_by_rest": text.split_by_rest,
    "reencode": _reencode,
}


def register_transform(name: str, fn: Transform, registry: dict[str, Transform] | None = None) -> None:
    """Make ``fn(column, **params) -> Column`` available to specs as ``name``."""
    if not callable(fn):
        raise TypeError(f"transform {name!r} is not callable")
    (TRANSFORMS if registry is None else registry)[name] = fn


@dataclass(frozen=True)
class Step:
    name: str
    params: dict

    @property
    def infers_format(self) -> bool:
        return self.name == "to_datetime" and self.params.get("format") is None


def steps_of(rule: dict) -> list[Step]:
    out = []
    for item in rule.get("transforms") or []:
        params = {k: v for k, v in item.items() if k != "name"}
        out.append(Step(item["name"], params))
    return out


def run_chain(c: Column, steps: list[Step], registry: dict[str, Transform]) -> Column:
    for step in steps:
        fn = registry.get(step.name)
        if fn is None:
            raise KeyError(f"unknown transform {step.name!r}")
        c = fn(c, **step.params)
    return c


def _source_column(df: DataFrame, header: str) -> Column:
    if header in df.columns:
        return F.col("`" + header.replace("`", "``") + "`")
    return F.lit(None).cast("string")


def apply_transforms(
    df: DataFrame,
    spec: dict,
    keep: tuple[str, ...] = ("source_file", "line_no"),
    scope: tuple[str, ...] = ("source_file",),
    order_by: str = "line_no",
    registry: dict[str, Transform] | None = None,
) -> DataFrame:
    """Project ``df`` to the spec's targets (after the ``keep`` columns).

    ``scope`` and ``order_by`` say what "per file" and "file order" mean for
    date formats that are inferred.
    """
    registry = TRANSFORMS if registry is None else registry
    mappings = spec["mappings"]
    plain: dict[str, Column] = {}
    inferred: dict[str, tuple[Column, list[Step]]] = {}
    for target, rule in mappings.items():
        source = _source_column(df, rule["source"])
        steps = steps_of(rule)
        cut = next((i for i, s in enumerate(steps) if s.infers_format), None)
        if cut is None:
            plain[target] = run_chain(source, steps, registry)
        else:
            before = run_chain(source, steps[:cut], registry)
            inferred[target] = (before, steps[cut + 1 :])
    if not inferred:
        return df.select(*[F.col(k) for k in keep], *[c.alias(t) for t, c in plain.items()])

    # Stage 1: values before the inferring step, named, so the per-file
    # aggregate and the final projection share them.
    staged = df.select(
        *[F.col(k) for k in dict.fromkeys((*keep, *scope, order_by))],
        *[c.alias(t) for t, c in plain.items()],
        *[before.alias(f"__pre_{t}") for t, (before, _) in inferred.items()],
    )
    pre_cols = [f"__pre_{t}" for t in inferred]
    parsed = parse_inferred(staged, pre_cols, scope, order_by)
    finals = {t: run_chain(F.col(f"__pre_{t}"), after, registry) for t, (_, after) in inferred.items()}
    out = []
    for target in mappings:
        out.append((finals[target] if target in finals else F.col(f"`{target}`")).alias(target))
    return parsed.select(*[F.col(k) for k in keep], *out)


def parse_inferred(
    df: DataFrame,
    columns: list[str],
    scope: tuple[str, ...] = ("source_file",),
    order_by: str = "line_no",
    keep_formats: bool = False,
) -> DataFrame:
    """Replace each text column by its timestamp, parsed with one format per
    scope and column: the first candidate that parses the column's first
    non-NULL value in ``order_by`` order.  Values that do not have that
    format's shape, or name impossible dates, are NULL.  When the first value
    fits no candidate, every value is parsed by its own first fitting
    candidate.  ``keep_formats`` adds the chosen format as ``__fmt_<column>``.
    """
    formats = infer_formats(df, columns, scope, order_by)
    joined = attach(df, formats, list(scope), rows_per_key="__rows")
    out = []
    for name in df.columns:
        if name in columns:
            fmt = F.col(f"__fmt_{name}")
            value = F.col(f"`{name}`")
            out.append(dates.parse_inferred_value(value, fmt).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    if keep_formats:
        out.extend(F.col(f"__fmt_{c}") for c in columns)
    return joined.select(*out)


def infer_formats(df: DataFrame, columns: list[str], scope: tuple[str, ...], order_by: str) -> DataFrame:
    """Per scope: the candidate format of each column's first non-NULL value
    in ``order_by`` order (NULL when it fits no candidate or there is none),
    and ``__rows``, the scope's row count."""
    firsts = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in columns
    ]
    agg = df.groupBy(*scope).agg(F.count(F.lit(1)).alias("__rows"), *firsts)
    return agg.select(
        *scope, "__rows", *[dates.candidate_format(F.col(c)).alias(f"__fmt_{c}") for c in columns]
    )


def transform_params(name: str, registry: dict[str, Transform] | None = None) -> inspect.Signature:
    registry = TRANSFORMS if registry is None else registry
    return inspect.signature(registry[name])
