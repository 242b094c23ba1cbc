"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted array of the k smallest distinct hashes of a text's
shingles.  The sketch of several parts together is the k smallest of their
sketches, so large sources can be summed up part by part.  From two sketches
follow how much two texts resemble or contain each other.  Everything here is
a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes in a sketch.  The standard error of a resemblance r is
#: sqrt(r * (1 - r) / K), at most 0.0625.
K = 64

#: Words in a shingle.
SHINGLE = 5


def with_sketch(rows: DataFrame, text: Column, name: str, k: int = K) -> DataFrame:
    """``rows`` with the sketch of ``text`` in a new column ``name``.

    Words are lower-cased and end at white space.  Each word makes a shingle
    with up to four words after it, so short texts have shingles too.  Texts
    that are NULL or have no words have an empty sketch."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s]+")
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
    # ``inline`` makes Spark compute the words once, not once for each use.
    rows = rows.select("*", F.inline(F.array(F.struct(hashes.alias("__words")))))
    shingles = F.transform("__words", lambda w, i: F.xxhash64(w, *(F.get("__words", i + n) for n in range(1, SHINGLE))))
    sketch = F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)
    return rows.select(*(F.col(f"`{c}`") for c in rows.columns if c != "__words"), F.inline(F.array(F.struct(sketch.alias(name)))))


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0
    to 1; 1 for two texts without words.  Exact while a sketch holds all."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = F.element_at(a, -1).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1
    if ``a`` has none."""
    r = resemblance(a, b, k)
    n, m = distinct_shingles(a, k), distinct_shingles(b, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), r * (n + m) / (1 + r) / n))


def as_text(a: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.concat_ws("", F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: the id column, ``sketch``, ``fingerprint``
    (the sketch as text) and ``shingles`` (estimated distinct shingles)."""
    rows = with_sketch(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), F.col("text"), "sketch")
    return rows.select(F.col("id").alias(id_col), "sketch", as_text(F.col("sketch")).alias("fingerprint"), distinct_shingles(F.col("sketch")).alias("shingles"))
