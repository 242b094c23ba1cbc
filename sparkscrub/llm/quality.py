"""Document quality from a sparse ensemble of readable rules.

Shallow trees are grown over statistics of the text, every path from a root is
taken out as a rule ("upper_share > 0.31 and words <= 80"), and a logistic
model with a lasso penalty keeps the few rules that matter.  The fitted rules
become one Spark column expression, so scoring needs no Python on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.common import id_and_text
from sparkscrub.llm.labelled import labelled_sample


#: Statistics that rules may use; all are 0 for an empty text.
STATISTICS = ("chars", "words", "chars_per_word", "words_per_line", "distinct_word_share", "distinct_line_share", "upper_share", "digit_share", "mark_share", "symbol_share")


def with_statistics(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` with a column ``__<name>`` for each of ``STATISTICS``.

    Each step passes through ``inline``, so that Spark computes it once for a
    row instead of once for every rule that uses it."""
    text = F.col(text_col)
    left = lambda column, pattern: F.length(F.regexp_replace(column, pattern, ""))
    once = lambda df, **columns: df.select("*", F.inline(F.array(F.struct(*(c.alias(f"__{k}") for k, c in columns.items())))))
    counted = once(
        rows,
        tokens=F.split(text, "[ \n\t\r]+"),
        rows=F.split(text, "\n"),
        rest=F.regexp_replace(text, r"[\p{L}\p{M}\s]+", ""),  # digits and marks
    )
    counted = once(
        counted,
        n=F.length(text),
        n_words=F.when(text == "", 0).otherwise(F.size("__tokens")),
        n_distinct=F.size(F.array_distinct("__tokens")),
        n_lines=F.size("__rows"),
        n_distinct_lines=F.size(F.array_distinct("__rows")),
        n_upper=F.length(text) - left(text, r"\p{Lu}+"),
        n_digits=F.length("__rest") - left("__rest", r"\p{N}+"),
        n_marks=left("__rest", r"\p{N}+"),
        n_symbols=left("__rest", r"[\p{N}.,;:'?-]+"),
    )
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    values = [
        F.col("__n").cast("double"),
        F.col("__n_words").cast("double"),
        ratio("__n", "__n_words"),
        ratio("__n_words", "__n_lines"),
        ratio("__n_distinct", "__n_words"),
        F.when(text == "", 0.0).otherwise(ratio("__n_distinct_lines", "__n_lines")),
        ratio("__n_upper", "__n"),
        ratio("__n_digits", "__n"),
        ratio("__n_marks", "__n"),
        ratio("__n_symbols", "__n"),
    ]
    return once(counted, **dict(zip(STATISTICS, values)))


#: One condition of a rule: statistic, whether it must be above, threshold.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a document's log-odds are the sum over those it meets."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def probability(self) -> Column:
        """The probability of label 1, over the columns of ``with_statistics``."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            met = F.lit(True)
            for name, above, threshold in conditions:
                value = F.col(f"__{name}")
                met = met & (value > threshold if above else value <= threshold)
            total = total + F.when(met, F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(x: np.ndarray, y: np.ndarray, thresholds: list[np.ndarray], depth: int, rng: np.random.Generator, path: tuple = ()) -> list[tuple]:
    """All paths of a tree grown on ``x``: each split lowers Gini impurity the
    most among a random half of the columns."""
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return []
    best = None
    for k in rng.permutation(x.shape[1])[: (x.shape[1] + 1) // 2]:
        above = x[:, k, None] > thresholds[k]
        n1 = above.sum(0)
        p1 = (above * y[:, None]).sum(0)
        n0, p0 = len(y) - n1, y.sum() - p1
        with np.errstate(divide="ignore", invalid="ignore"):
            impurity = np.nan_to_num(p1 * (n1 - p1) / n1) + np.nan_to_num(p0 * (n0 - p0) / n0)
        impurity[(n1 < 3) | (n0 < 3)] = np.inf
        at = int(impurity.argmin())
        if best is None or impurity[at] < best[0]:
            best = (impurity[at], k, at)
    if not np.isfinite(best[0]):
        return []
    _, k, at = best
    threshold = float(thresholds[k][at])
    above = x[:, k] > threshold
    found = []
    for side in (False, True):
        step = (*path, (int(k), side, threshold))
        rows = above == side
        found += [step, *_paths(x[rows], y[rows], thresholds, depth - 1, rng, step)]
    return found


def _meets(x: np.ndarray, path: tuple) -> np.ndarray:
    met = np.ones(len(x), bool)
    for k, above, threshold in path:
        met &= (x[:, k] > threshold) == above
    return met


def _lasso(rules: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient."""
    x = np.hstack([np.ones((len(rules), 1)), rules]).astype(np.float32)
    norm = np.linalg.norm(x[: 4000].astype(np.float64), 2) ** 2 / len(x[:4000])
    rate = 4 / max(norm * 1.2, 1e-9)
    w = look = np.zeros(x.shape[1], np.float32)
    t = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ look, -30, 30)))
        new = look - rate * (x.T @ (p - y)) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        look = (new + (before - 1) / t * (new - w)).astype(np.float32)
        w = new.astype(np.float32)
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 2e-4, seed: int = 0) -> RuleModel:
    """Fit a :class:`RuleModel` to statistics ``x`` and labels ``y`` (0 or 1).
    With fewer than ten rows, or one label only, it has no rules and gives
    every document the share of label 1 (with one row of each label added)."""
    prior = float((y.sum() + 1) / (len(y) + 2))
    if len(y) < 10 or y.min() == y.max():
        return RuleModel(float(np.log(prior / (1 - prior))), ())
    rng = np.random.default_rng(seed)
    thresholds = [np.unique(np.quantile(c, np.linspace(0.005, 0.995, 64))) for c in x.T]
    paths: dict[tuple, None] = {}
    for _ in range(trees):
        rows = rng.integers(0, len(y), min(len(y), 5000))
        paths.update(dict.fromkeys(_paths(x[rows], y[rows], thresholds, depth, rng)))
    met: dict[bytes, tuple] = {}
    for path in sorted(paths, key=len):
        met.setdefault(np.packbits(_meets(x, path)).tobytes(), path)
    kept = list(met.values())
    intercept, weights = _lasso(np.stack([_meets(x, p) for p in kept], axis=1), y, penalty, 300)
    rules = tuple((float(w), tuple((names[k], a, t) for k, a, t in p)) for w, p in zip(weights, kept) if abs(w) > 1e-3)
    return RuleModel(intercept, rules)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", use: Column | None = None, per_label: int = 4_000) -> RuleModel:
    """Fit the rules to at most ``per_label`` documents of each label; ``use``
    limits which rows of ``labels`` are learnt from.  Only the statistics of
    those documents reach the driver."""
    sample = with_statistics(labelled_sample(docs, labels, id_col, text_col, label_col, use, per_label)).select("label", *(f"__{s}" for s in STATISTICS))
    rows = sorted(tuple(r) for r in sample.collect())
    table = np.array(rows, float).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(table[:, 1:], table[:, 0], list(STATISTICS))


def score_quality(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: better) of every row of
    ``docs``; NULL texts count as empty ones."""
    rows = with_statistics(id_and_text(docs, id_col, text_col))
    return rows.select(F.col("id").alias(id_col), model.probability().alias("score"))


def keep_good(docs: DataFrame, model: RuleModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``threshold``."""
    # The row travels in a struct, so that no name of its columns can clash.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return with_statistics(rows).where(model.probability() >= threshold).select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
