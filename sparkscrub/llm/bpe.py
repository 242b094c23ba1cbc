"""Byte-level BPE encoding and decoding without running the merges.

A sequence of tokens is what the merges produce exactly when each token and
its neighbour are what the merges produce for their joined bytes.  So a word
is encoded by walking it with the longest token that starts at each place
(found for all places in one Aho-Corasick pass), checking the pair with the
token before in a compatibility table, and stepping back where no token fits.
Each place is given up at most once, which keeps the walk linear.

Decoding looks every token up in one byte string by an offset table.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.common import id_and_text
from sparkscrub.session import ship_package

#: How byte-level vocabularies split text before merging.  Unicode classes
#: are those of the ``regex`` module.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are cut into parts of about this many characters, before white space
#: that follows something else, where a split always falls.
PART_CHARS = 1 << 20

#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

#: Pairs of tokens in the compatibility table before it starts afresh.
REMEMBERED_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))})
    return letters


class ByteBpe:
    """Encoder and decoder for the contents of a ``tokenizers`` JSON file with
    a byte-level BPE model."""

    def __init__(self, spec: dict):
        import ahocorasick
        import regex

        letters = byte_letters()
        model = spec["model"]
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in model["vocab"].items() if all(c in letters for c in t)}
        self.special = {}
        for token in spec.get("added_tokens", []):
            self.special[token["content"]] = token["id"]
            self.bytes_of[token["id"]] = token["content"].encode()
        ids = {t: i for t, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.byte_id = {letters[t]: i for t, i in ids.items() if len(t) == 1 and t in letters}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.matches = ahocorasick.Automaton()
        special = set(self.special.values())
        for i, b in self.bytes_of.items():
            if i not in special:
                self.matches.add_word(b.decode("latin-1"), (len(b), i))
        self.matches.make_automaton()
        self.usable: dict[int, bool] = {}
        self.split = regex.compile(SPLIT)
        self.cut = regex.compile(r"(?<=\S)\s")
        self.parts = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        top = max(self.bytes_of) + 1
        lengths = np.zeros(top + 1, np.int64)
        for i, b in self.bytes_of.items():
            lengths[i + 1] = len(b)
        self.offsets = np.cumsum(lengths)
        self.table = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(top)), np.uint8)

    def merged(self, data: bytes) -> list[int]:
        """The tokens of ``data`` by running the merges, lowest rank first: the
        definition that the compatibility table is filled from."""
        tokens = [self.byte_id[b] for b in data]
        while len(tokens) > 1:
            best = min((self.merge[p] + (k,) for k, p in enumerate(zip(tokens, tokens[1:])) if p in self.merge), default=None)
            if best is None:
                break
            tokens[best[2] : best[2] + 2] = [best[1]]
        return tokens

    def fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can follow ``before`` in a merged sequence."""
        if before is None:
            known = self.usable.get(token)
            if known is None:
                known = self.usable[token] = self.merged(self.bytes_of[token]) == [token]
            return known
        known = self.compatible.get((before, token))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[before, token] = self.merged(self.bytes_of[before] + self.bytes_of[token]) == [before, token]
        return known

    def encode_word(self, word: str) -> bytes:
        """Ids of one split-off word, as little-endian 32-bit integers."""
        data = word.encode()
        starts: list[list[tuple[int, int]]] = [[] for _ in data]
        for end, (length, token) in self.matches.iter(data.decode("latin-1")):
            starts[end + 1 - length].append((length, token))  # shorter ends come first
        place, path = 0, []
        while place < len(data):
            # What is left in starts[place] has not failed there yet.
            while starts[place]:
                length, token = starts[place].pop()
                if self.fits(path[-1][1] if path else None, token) and (place + length == len(data) or starts[place + length]):
                    path.append((place, token))
                    place += length
                    break
            else:
                place = path.pop()[0]
        return np.array([t for _, t in path], "<u4").tobytes()

    def encode_parts(self, text: str) -> Iterator[bytes]:
        """Ids of a whole text, part by part, as little-endian 32-bit integers."""
        for piece in self.parts.split(text) if self.parts else [text]:
            if piece in self.special:
                yield self.special[piece].to_bytes(4, "little")
                continue
            start = 0
            while start < len(piece):
                cut = self.cut.search(piece, start + PART_CHARS)
                end = cut.start() if cut else len(piece)
                found = self.split.findall(piece, start, end) if start or cut else self.split.findall(piece)
                words = self.words
                try:
                    yield b"".join(map(words.__getitem__, found))
                except KeyError:
                    if len(words) > REMEMBERED_WORDS:
                        words.clear()
                    for w in set(found).difference(words):
                        words[w] = self.encode_word(w)
                    yield b"".join(map(words.__getitem__, found))
                start = end

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.encode_parts(text)), "<u4").tolist()

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``: each token's span of the table, end to end."""
        ids = ids.astype(np.int64)
        first, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)
        return self.table[where].tobytes()

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(np.array(ids, np.int64)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def _codec(spec: str) -> ByteBpe:
    """The codec of a vocabulary file's text, built once per Python worker."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(json.loads(spec))
    return _LOADED[key]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, read here once.
    Returns a row per row of ``docs``: the id column, ``ids`` (array of int,
    if ``with_ids``), ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers), ``decoded_sha256`` (of the decoded text in
    UTF-8) and ``round_trip`` (whether decoding gave the text back).  NULL and
    empty texts have no tokens."""
    with open(vocabulary, encoding="utf-8") as fh:
        spec = docs.sparkSession.sparkContext.broadcast(fh.read())
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            ids, counts, id_hashes, text_hashes, same = [], [], [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                ids_hash, text_hash, n, all_ids = hashlib.sha256(), hashlib.sha256(), 0, []
                for part in codec.encode_parts(text):
                    ids_hash.update(part)
                    found = np.frombuffer(part, "<u4")
                    n += len(found)
                    text_hash.update(codec.decode_bytes(found))
                    if with_ids:
                        all_ids.append(found)
                ids.append(np.concatenate(all_ids).astype(np.int32) if all_ids else np.empty(0, np.int32))
                counts.append(n)
                id_hashes.append(ids_hash.hexdigest())
                text_hashes.append(text_hash.hexdigest())
                same.append(text_hashes[-1] == hashlib.sha256(text.encode()).hexdigest())
            columns = {"id": batch.column("id")} | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if with_ids else {})
            columns |= {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(id_hashes, pa.string()), "decoded_sha256": pa.array(text_hashes, pa.string()), "round_trip": pa.array(same, pa.bool_())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {kind}, {'ids array<int>, ' if with_ids else ''}n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
