"""Removing lines that recur across documents, variable fields included.

Lines are parsed down a tree of fixed depth: by their number of tokens, then
by their leading tokens.  A leaf holds templates: the remaining tokens with a
variable field.  Tokens with digits always count as variable; any other field
may vary if it lies within one of a few equal blocks of the line.  A line thus
has one template for its exact words and one for each block left open, and all
counting is done on hashes of templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.common import sent_if_small
from sparkscrub.llm.near_copies import UNSPACED, near_copies, split_words
from sparkscrub.session import saved, ship_package

#: Leading tokens that a line's path through the tree follows.
LEADING = 2
#: Blocks of the remaining tokens, one of which may vary.
BLOCKS = 4
#: Lines of fewer different words are short: they recur by chance, so only their
#: exact text counts, and more texts must have it.
LEAST_WORDS = 5
#: Letters that count as a word in scripts without spaces between words.
LETTERS_A_WORD = 2
#: Words that a template must fix, at least half of all its words.  Else lines
#: with other contents, such as rows of numbers, would have one template.
LEAST_FIXED = 4
#: A short line recurs in so many times the texts that another line needs.
SHORT_FACTOR = 4

_OTHERS = bytes(sorted(set(range(256)).difference(b"0123456789")))
_FIELD = re.compile(rb"[^ ]*[0-9][^ ]*")
_LETTER = re.compile(r"[^\W\d_]")


def is_short(line: str, words: list[bytes]) -> bool:
    """Whether ``line``, split into ``words``, has too few different words."""
    first = words[: LETTERS_A_WORD * LEAST_WORDS]
    different = len(set(first))
    if len(first) < len(words):  # so many words are enough, even if each is a letter
        return different < LEAST_WORDS and len(set(words)) < LEAST_WORDS
    if different >= LEAST_WORDS and not line.isascii() and (letters := len(UNSPACED.findall(line))):
        different = min(different, len(words) - letters + letters // LETTERS_A_WORD)
    return different < LEAST_WORDS


def templates(line: str) -> tuple[list[int], bool]:
    """Hashes of the templates that ``line`` has, and whether it is short.
    Short lines without letters, such as brackets and numbers, have none."""
    import xxhash

    words = split_words(line)
    if is_short(line, words):
        return ([xxhash.xxh64_intdigest(b"short " + b" ".join(words))] if _LETTER.search(line) else []), True
    squeezed = b" ".join(words)
    path = b"%d " % len(words)
    least = max(LEAST_FIXED, len(words) / 2)
    if squeezed.translate(None, _OTHERS):  # has digits
        exact = squeezed
        squeezed = _FIELD.sub(b"*", squeezed)
        words = squeezed.split(b" ")
        if len(words) - words.count(b"*") < least:
            return [xxhash.xxh64_intdigest(path + exact)], False
    found = [xxhash.xxh64_intdigest(path + squeezed)]
    rest = len(words) - LEADING
    if rest >= 2 * BLOCKS:
        varying = words.count(b"*") if b"*" in squeezed else 0
        bounds = [LEADING + k * rest // BLOCKS for k in range(BLOCKS + 1)]
        start = len(b" ".join(words[:LEADING]))  # where the block's space lies in the line
        for first, last in zip(bounds, bounds[1:]):
            block = words[first:last]
            end = start + 1 + len(b" ".join(block))
            if len(words) - len(block) - (varying and varying - block.count(b"*")) >= least:
                found.append(xxhash.xxh64_intdigest(path + squeezed[:start] + b" * " + squeezed[end + 1 :]))
            start = end
    return found, False


def _parsed(docs: DataFrame, text_col: str) -> DataFrame:
    """A row per line that has templates: ``text`` (hash of the whole text),
    ``line`` (place in the text), ``short`` (1 for a short line, else 0) and
    ``keys`` (hashes of its templates)."""
    ship_package(docs.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            keys: list[int] = []
            ends = [0]
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                for k, line in enumerate(text.as_py().split("\n")):
                    found, short = templates(line)
                    if found:
                        keys += found
                        ends.append(len(keys))
                        rows.append((key, k, short))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(keys, np.uint64).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), lists], ["text", "line", "short", "keys"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    return texts.mapInArrow(parse, "text long, line long, short long, keys array<long>")


def recurring_lines(docs: DataFrame, text_col: str = "text", least_texts: int = 3) -> DataFrame:
    """The lines to drop from each text: ``text`` (its ``xxhash64``) and
    ``lines`` (places of the lines, from 0).

    A line recurs if one of its templates occurs in at least ``least_texts``
    texts that are not near copies of one another, for short lines in at least
    ``SHORT_FACTOR`` times as many.  What only the versions of
    one text share stays, for near-duplicate removal to decide on the whole
    document."""
    lines = saved(_parsed(docs, text_col), "lines")
    copies = saved(near_copies(docs, text_col), "near_copies").withColumnRenamed("node", "text")
    # Most templates have fewer lines than they need texts, and go at once.
    least = F.when(F.col("short") == 1, SHORT_FACTOR * least_texts).otherwise(least_texts)
    keys = lines.select("text", "line", "short", F.explode("keys").alias("key"))
    often = saved(keys.groupBy("key", "short").count().where(F.col("count") >= least).select("key", "short"), "frequent_templates")
    keys = saved(keys.join(sent_if_small(often), ["key", "short"], "left_semi"), "frequent_lines")
    groups = keys.select("text", "short", "key").distinct().join(sent_if_small(copies), "text", "left")
    groups = groups.select(F.coalesce("root", "text").alias("group"), "short", "key").distinct().groupBy("key", "short").count()
    recurring = saved(groups.where(F.col("count") >= least).select("key", "short"), "recurring_templates")
    hits = keys.join(sent_if_small(recurring), ["key", "short"], "left_semi")
    return hits.groupBy("text").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", least_texts: int = 3) -> DataFrame:
    """``docs`` with recurring lines taken out of the text, in an added column
    ``dropped_lines`` their places (from 0; empty if nothing was dropped).

    Every row stays, also one that loses all its lines and then has an empty
    text.  NULL texts stay NULL."""
    # The text travels in a struct, so that no name of its columns can clash.
    drops = saved(recurring_lines(docs, text_col, least_texts).select(F.struct("text").alias("hash"), "lines"), "dropped_lines")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.struct(F.xxhash64(f"`{text_col}`").alias("text")).alias("hash"))
    rows = rows.join(sent_if_small(drops), "hash", "left")
    text = F.col("row").getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i.cast("long"))), "\n")
    kept = F.when(F.col("lines").isNull() | text.isNull(), text).otherwise(kept)
    dropped = F.when(text.isNotNull(), F.col("lines"))
    columns = [(kept if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns if c != "dropped_lines"]
    return rows.select(*columns, F.coalesce(dropped, F.array().cast("array<long>")).alias("dropped_lines"))
