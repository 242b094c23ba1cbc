"""Attaching per-key facts (one row per key) to a large table.

The facts tables here (date formats per file, a model catalogue, ...) are
usually small, but their size grows with the number of keys, so they are
broadcast only after their row count has been checked.  Beyond the limit the
join shuffles; keys that hold very many rows of the large table (``hot``
keys) are then split off and joined by broadcast so that no single task has
to take a hot key's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Facts tables with at most this many rows are broadcast.
BROADCAST_MAX_ROWS = 500_000
#: In the shuffled case, keys with more rows than this in the large table are
#: joined by broadcast instead of through the shuffle.
HOT_KEY_ROWS = 2_000_000


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def attach(
    big: DataFrame,
    facts: DataFrame,
    keys: list[str],
    how: str = "left",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join ``facts`` (unique on ``keys``) onto ``big``.

    ``rows_per_key`` names a column of ``facts`` holding how many rows of
    ``big`` each key has; it is used to find hot keys when ``facts`` is too
    large to broadcast.  NULL keys match each other.
    """
    limit = _conf_int(big, "sparkscrub.broadcast.maxRows", BROADCAST_MAX_ROWS)
    facts = facts.persist()
    n = facts.count()
    renamed = facts.select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        *[c for c in facts.columns if c not in keys],
    )
    rkeys = [f"__k_{i}" for i in range(len(keys))]

    def join(left: DataFrame, right: DataFrame, kind: str) -> DataFrame:
        cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[r]) for k, r in zip(keys, rkeys)])
        return left.join(right, cond, kind).drop(*rkeys)

    if n <= limit:
        return join(big, F.broadcast(renamed), how)
    if rows_per_key is None:
        return join(big, renamed, how)
    hot_limit = _conf_int(big, "sparkscrub.hotKeyRows", HOT_KEY_ROWS)
    hot = renamed.filter(F.col(rows_per_key) > hot_limit)
    cold = renamed.filter(~(F.col(rows_per_key) > hot_limit))
    hot_part = join(big, F.broadcast(hot), "inner")
    cold_big = big.join(
        F.broadcast(hot.select(*rkeys)),
        reduce(lambda a, b: a & b, [big[k].eqNullSafe(F.col(r)) for k, r in zip(keys, rkeys)]),
        "left_anti",
    )
    return hot_part.unionByName(join(cold_big, cold, how))
