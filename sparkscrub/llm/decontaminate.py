"""Finding benchmark items inside training documents, small edits included.

An item may differ from its copy by a budget of k edits.  Cut into k + 1
pieces, it then has at least one piece that stands in the document unchanged.
One Aho-Corasick pass finds all pieces of all items; only where a piece is hit,
Myers' bit-parallel edit distance checks the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.near_copies import UNSPACED
from sparkscrub.session import ship_package

#: One edit is allowed for every so many characters of an item.
CHARS_PER_EDIT = 16

#: Items with fewer characters must occur without edits and as whole words.
EDITED_CHARS = 32

#: Items are matched in blocks of at most about this many characters each, so
#: what a task holds does not grow with the benchmark.
BLOCK_CHARS = 1_000_000

HIT = "array<struct<item: string, edits: int, start: int>>"


def normalised(text: str) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join(text.lower().split())


def letter_masks(pattern: str) -> dict[str, int]:
    """For each letter, the places of ``pattern`` that hold it, as bits."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The fewest edits between a pattern (its ``letter_masks`` and length) and
    any stretch of ``text``, and where the first such stretch ends.

    A column of the edit table is kept as two bit vectors: where it rises and
    where it falls from one pattern letter to the next."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    rises, falls, edits = full, 0, length
    best = (length, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
        up, down = up << 1 & full, down << 1 & full
        equal |= falls
        rises = down | (full & ~(equal | up))
        falls = up & equal
        if edits < best[0]:
            best = (edits, end)
            if edits == 0:
                break
    return best


def is_whole(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends between words."""
    for k in (start, end):
        around = text[max(k - 1, 0) : k + 1]
        if 0 < k < len(text) and around.isalnum() and not UNSPACED.search(around):
            return False
    return True


class ItemFinder:
    """Finds items, given as (id, normalised text), in texts."""

    def __init__(self, items: list[tuple[str, str]]):
        import ahocorasick

        self.items = [(number, text, len(text) // CHARS_PER_EDIT if len(text) >= EDITED_CHARS else 0, letter_masks(text)) for number, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget, _) in enumerate(self.items):
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Item id, edits and start (in the normalised text) of the best
        place of each item found in ``text``."""
        text = normalised(text)
        found: dict[int, tuple[int, int]] = {}
        checked: dict[int, int] = {}
        for last, (length, places) in self.pieces.iter(text):
            for k, offset in places:
                number, item, budget, masks = self.items[k]
                start = last + 1 - length - offset
                if found.get(k, (1,))[0] == 0 or abs(start - checked.get(k, -1 << 60)) <= budget // 2:
                    continue
                if len(item) < EDITED_CHARS:
                    if is_whole(text, start, last + 1):
                        found[k] = (0, start)
                    continue
                if text.startswith(item, max(start, 0)):
                    found[k] = (0, start)
                    continue
                # The window also covers what hits up to half a budget away need.
                reach = budget + budget // 2
                first, end = max(0, start - reach), start + len(item) + reach
                checked[k] = start
                edits, stop = best_match(masks, len(item), text[first:end])
                if edits <= budget and edits < found.get(k, (budget + 1,))[0]:
                    found[k] = (edits, max(0, first + stop - len(item)))
        return [(self.items[k][0], edits, start) for k, (edits, start) in sorted(found.items())]


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).dropna().distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        found = sorted((r.id, t) for r in block.collect() if (t := normalised(r.text)))
        if found:
            yield found


def _finder(block):
    """A pandas UDF that finds the items of a broadcast block."""

    @F.pandas_udf(HIT)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(block.value)
        for batch in texts:
            yield pd.Series([[{"item": i, "edits": e, "start": s} for i, e, s in finder.find(t or "")] for t in batch])

    return find


def item_hits(items: DataFrame, text: Column, id_col: str = "item_id", text_col: str = "text") -> Column:
    """A column with the items of the benchmark ``items`` that ``text`` holds:
    an array of (``item``, its id as text, ``edits``, ``start``), empty for none.

    Items without text or without an id are skipped."""
    ship_package(items.sparkSession)
    send = items.sparkSession.sparkContext.broadcast
    columns = [_finder(send(block))(text) for block in _blocks(items, id_col, text_col)]
    return F.concat(*columns) if columns else F.array().cast(HIT)


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document and benchmark item found in it: the id column,
    ``item_id``, ``edits`` (edit distance of the best match) and ``start``
    (its place in the text after lower-casing and squeezing white space).
    Repeated documents give repeated rows; empty and NULL texts give none."""
    hits = docs.select(F.col(id_col).alias("id"), F.explode(item_hits(items, F.col(text_col))).alias("hit"))
    return hits.select(F.col("id").alias(id_col), F.col("hit.item").cast(items.schema["item_id"].dataType).alias("item_id"), "hit.edits", "hit.start")


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    return docs.where(F.size(item_hits(items, F.col(text_col))) == 0)
