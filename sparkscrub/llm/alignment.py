"""Aligning the tokens of two tokenizers over the same texts.

The bytes that the tokens decode to tell where each one lies, also where several
tokens share one character.  Tokens of both sides then form groups that end at the
same byte, and every pair whose bytes overlap is a link.

No token of either side reaches over the start of a word or line, or from a word
into the full stop or comma after it.  So texts are cut there and each different
part is aligned once per worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.bpe import byte_letters
from sparkscrub.llm.common import id_and_text
from sparkscrub.session import saved, ship_package

#: Aligned parts that a worker remembers before it starts afresh.
REMEMBERED = 300_000

#: Pairs of ids whose counts are sent to all executors: at most about 100 MB.
#: More are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000

#: Stands for a space in pieces.
SPACE = "▁"

#: A word to put before a part of a text that cannot stand first.
WORD = " a"

# Where texts may be cut, and pieces of B that forbid it.
_CUTS = re.compile(r"(?=[ \n.,])(?:(?<=\S)(?=\s\S)|(?<=[^\W\d_²])(?=[.,]))")
_UNCUT = re.compile(r"[^▁]▁|\n|[^\W\d_²][.,]")


class Aligner:
    """Aligns a byte-level BPE vocabulary (contents of a ``tokenizers`` JSON
    file, side A) with a SentencePiece model (side B, which puts a space before
    each text; side A gets the same)."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        letters = byte_letters()
        self.a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.whole = any(map(_UNCUT.search, pieces))
        self.a_length = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_length = np.array(list(map(len, self.b_bytes)))
        # Each id as text, with what follows it inside and at the end of a group.
        self.names = [f"{i}{mark}" for size, last in ((len(self.a_length), "|"), (len(pieces), ";")) for i in range(size) for mark in (",", last)]
        self.name_length = np.array(list(map(len, self.names)))
        self.remembered: dict[str, tuple | None] = {}

    def _aligned(self, parts: list[str]) -> list[tuple | None]:
        """Each of ``parts``, which follow each other in a text that begins with a
        space: groups as text, each with a semicolon after it, packed links, packed
        byte lengths of the groups, and numbers of tokens of A, of B and of groups.
        None for all if the tokens do not give the text back."""
        text = "".join(parts)
        data = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return [None] * len(parts)
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        in_a, in_b = np.zeros((2, len(data) + 1), bool)  # whether a token ends at a byte
        in_a[ends_a] = in_b[ends_b] = True

        ends = np.flatnonzero(in_a | in_b)  # between two of them lies one link
        links = np.stack([a[np.cumsum(in_a[ends]) - in_a[ends]], b[np.cumsum(in_b[ends]) - in_b[ends]]], axis=1).astype("<i4")
        common = np.flatnonzero(in_a & in_b)
        lengths = np.diff(common, prepend=0).astype("<i8")

        # The tokens of both sides in the order of the groups' text.
        last_a, last_b = in_b[ends_a], in_a[ends_b]
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + upto_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b]] = 2 * (len(self.a_length) + b) + last_b
        groups = "".join(map(self.names.__getitem__, order.tolist()))
        name_ends = np.append(0, np.cumsum(self.name_length[order]))

        part_ends = np.cumsum([0, *(map(len, parts) if len(data) == len(text) else (len(part.encode()) for part in parts))])
        n_a, n_b, n_groups, n_links = (np.searchsorted(e, part_ends, "right") for e in (ends_a, ends_b, common, ends))
        bounds = [(upto[:-1].tolist(), upto[1:].tolist()) for upto in (name_ends[n_a + n_b], 8 * n_links, 8 * n_groups)]
        counts = [np.diff(n).tolist() for n in (n_a, n_b, n_groups)]
        cut = ([whole[i:k] for i, k in zip(*bound)] for whole, bound in zip((groups, links.tobytes(), lengths.tobytes()), bounds))
        return list(zip(*cut, *counts))

    def _remember(self, new: list[str]) -> None:
        """Align ``new`` parts of texts, most of them as one text."""
        # A part must follow what it can follow in a text: a word, or nothing.
        placed = lambda part: [part] if part[0] == " " else [WORD, part]
        row = [p for part in new if not part[-1].isspace() and SPACE not in part for p in placed(part)]
        found = self._aligned(row) if row else []
        self.remembered.update((part, result) for part, result in zip(row, found) if result)
        for part in set(new).difference(self.remembered):
            self.remembered[part] = self._aligned(placed(part))[-1]

    def align(self, text: str) -> list[tuple]:
        """The aligned parts of a text, in order; none if its tokens do not give
        it back."""
        text = " " + text
        parts = [text] if self.whole else _CUTS.split(text)
        if new := set(parts).difference(self.remembered):
            if len(self.remembered) > REMEMBERED:
                self.remembered.clear()
                new = set(parts)
            self._remember(list(new))
        found = list(map(self.remembered.__getitem__, parts))
        return [] if None in found else found


_LOADED: dict[bytes, Aligner] = {}


def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, built once per Python worker."""
    key = hashlib.sha256(vocabulary.encode() + model).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(vocabulary, model)
    return _LOADED[key]


def align_texts(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = True) -> DataFrame:
    """The aligned tokens of every text.

    ``vocabulary`` and ``model`` are paths of a ``tokenizers`` JSON file (A) and
    a SentencePiece model (B).  Returns a row per row of ``docs``: the id column;
    ``groups``, such as ``a1,a2|b1;a3|b2,b3``, and ``group_ends``, the byte of the
    text at which each group ends (both only if ``with_groups``); ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; ``groups_sha256``; and the different
    linked pairs as arrays ``a``, ``b`` and ``times``.

    NULL and empty texts, and texts that the tokens of either side do not give
    back exactly, have no tokens: zeros, empty arrays and empty strings."""
    with open(vocabulary, encoding="utf-8") as a, open(model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            out: dict[str, list] = {name: [] for name in fields}
            for text in batch.column("text"):
                parts = aligner.align(text.as_py()) if len(text.as_py()) else []
                groups, links, lengths, n_a, n_b, n_groups = zip(*parts) if parts else ((),) * 6
                links = np.frombuffer(b"".join(links), "<i8")
                pairs, times = np.unique(links, return_counts=True)
                pairs = pairs.view("<i4").reshape(-1, 2)
                groups = "".join(groups)[:-1]
                values = [sum(n_a), sum(n_b), sum(n_groups), len(links), hashlib.sha256(groups.encode()).hexdigest() if parts else "", pairs[:, 0], pairs[:, 1], times.astype(np.int32)]
                if with_groups:
                    values += [groups, np.cumsum(np.frombuffer(b"".join(lengths), "<i8")) - 1]
                for name, value in zip(fields, values):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(out[name], kind) for name, kind in fields.items())], ["id", *fields])

    whole, ints = pa.int64(), pa.list_(pa.int32())
    fields = {"n_a": whole, "n_b": whole, "n_groups": whole, "n_links": whole, "groups_sha256": pa.string(), "a": ints, "b": ints, "times": ints}
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"
    if with_groups:
        fields |= {"groups": pa.string(), "group_ends": pa.list_(pa.int64())}
        schema += ", groups string, group_ends array<long>"
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``count`` (links between the two ids over all texts) and
    ``best`` (whether no other id is linked to ``b`` more often)."""
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("link.*")
    counts = saved(pairs.groupBy("a", "b").agg(F.sum("times").alias("count")), "pair_counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_scores(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the alignment of every text follows that of the whole corpus.

    Returns a row per row of ``docs``: the id column, the numbers and the digest
    of :func:`align_texts`, ``n_best`` (links to the id of A that is linked most
    often to the same id of B over all texts) and ``count_sum`` (how often the
    pair of each link is linked over all texts, added up)."""
    numbers = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    aligned = align_texts(docs, vocabulary, model, id_col, text_col, with_groups=False)
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = saved(pair_counts(aligned), "counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    sums = links.join(counts, ["a", "b"]).groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    rows = aligned.select("row", id_col, *numbers).join(sums, "row", "left")
    return rows.select(id_col, *numbers[:4], F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
