"""SentencePiece encoding that knows where in the original text each piece lies.

A text is normalised first: at every place the longest entry of the model's
compiled character map is replaced, and every character that results keeps the
byte offset of what it came from.  Merging then works on the normalised text,
and each piece is projected back to the original bytes through these offsets.

Merges never cross some boundaries: those between two characters that no piece
of the vocabulary holds side by side.  Texts are therefore cut there, mostly
before spaces, and each different part is merged once per worker.  Short parts
that are new in several texts are merged together, one merge of each at a time.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparkscrub.llm.common import id_and_text
from sparkscrub.session import ship_package

#: Stands for a space in pieces.
SPACE = "▁"

#: Texts that need no character map are normalised in parts of about this size.
PART_CHARS = 1 << 20

#: Parts of at most so many characters are merged together.
SHORT = 32

#: Encoded parts that a worker remembers before it starts afresh.
REMEMBERED = 300_000

# The library replaces every byte that is not valid UTF-8, not every run.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 keys whose values
    point into a block of zero-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[str, int] | None:
        """Replacement and length of the longest key that begins at ``start``."""
        node, found = self._children(self.units[0]), None
        for place in range(start, len(data)):
            node ^= data[place]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[place]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                value = self.units[node] & 0x7FFFFFFF
                found = value, place + 1 - start
        if found is None:
            return None
        value, length = found
        return self.replacements[value : self.replacements.index(0, value)].decode(), length


class SentencePieces:
    """Encoder and decoder for the contents of a ``.model`` file that holds a
    BPE vocabulary with a piece for every byte."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as format

        spec = format.ModelProto()
        spec.ParseFromString(model)
        kinds = format.ModelProto.SentencePiece
        known = {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if spec.trainer_spec.model_type != format.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback or {p.type for p in spec.pieces} - known:
            raise ValueError("only BPE models with byte fallback and without user-defined pieces are read")
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.begin_id, self.end_id = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        self.pieces = {p.piece: (-p.score, i) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.bytes_of = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in spec.pieces]
        self.plain_ids = {i for _, i in self.pieces.values()}
        self.bytes_of[spec.trainer_spec.unk_id] = spec.trainer_spec.unk_surface.encode()
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        self.side_by_side = {p[k : k + 2] for p in self.pieces for k in range(len(p) - 1)}
        # Cuts that a pattern can find fast; the rest is cut when it is merged.
        if any(pair[1] == SPACE != pair[0] for pair in self.side_by_side):
            self.chunks = re.compile("(?s).+")
        else:
            alone = "" if any("\n" in pair for pair in self.side_by_side) else "\n"
            self.chunks = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|{alone}" if alone else ""))
        self.remembered: dict[str, bytes] = {}

        # For merging many words at once: what two ids merge to, the ids of single
        # letters, and cost and length of each id.  The last id, -1, is no piece.
        self.size = len(spec.pieces) + 1
        ids = {p: i for p, (_, i) in self.pieces.items()}
        merges = {ids[p[:k]] * self.size + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.pairs = np.array([*sorted(merges), np.iinfo(np.int64).max])
        self.merges = np.array([*(merges[pair] for pair in self.pairs[:-1].tolist()), -1])
        self.letters = np.full(0x110000, -1, np.int32)
        self.costs, self.lengths = np.full(self.size, np.inf), np.zeros(self.size, np.int64)
        for piece, (cost, i) in self.pieces.items():
            self.costs[i], self.lengths[i] = cost, len(piece)
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.single = {p for p in self.pieces if len(p) == 1}

    def normalized(self, text: str) -> Iterator[tuple[str, np.ndarray]]:
        """The normalised text in parts, each with the offset of the original
        byte that every character comes from and the offset of the part's end."""
        if self.map or self.squeeze:
            yield self._mapped(text)
            return
        start = offset = 0
        while start < len(text):
            cut = _WORD_END.search(text, start + PART_CHARS)
            end = cut.end() if cut else len(text)
            part = text[start:end]
            data = np.frombuffer(part.encode(), np.uint8)
            places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)) + offset
            part = part.replace(" ", SPACE)
            if self.prefix and not start:
                part, places = SPACE + part, np.insert(places, 0, 0)
            yield part, places
            start, offset = end, offset + len(data)

    def _mapped(self, text: str) -> tuple[str, np.ndarray]:
        data, place = text.encode(), 0

        def replaced() -> tuple[str, int]:
            if self.map and (found := self.map.longest(data, place)):
                return found
            length = 1 + (data[place] >= 0xC0) + (data[place] >= 0xE0) + (data[place] >= 0xF0)
            return data[place : place + length].decode(), length

        while self.squeeze and place < len(data) and (found := replaced())[0] == " ":
            place += found[1]
        out = [" "] if self.prefix and place < len(data) else []
        places = [place] * len(out)
        while place < len(data):
            new, length = replaced()
            if self.squeeze and (not out or out[-1] == " "):
                new = new.lstrip(" ")
            out += new
            places += [place] * len(new)
            place += length
        while self.squeeze and out and out[-1] in (" ", SPACE):
            out.pop()
            place = places.pop()
        return "".join(out).replace(" ", SPACE), np.array([*places, place])

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, best score first and then from the left."""
        parts, n = list(text), len(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            piece = parts[left] + parts[right]
            if piece in self.pieces:
                heapq.heappush(queue, (self.pieces[piece][0], left, right, piece))

        for k in range(n - 1):
            offer(k, k + 1)
        while queue:
            _, left, right, piece = heapq.heappop(queue)
            if not parts[left] or not parts[right] or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right] = piece, ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [p for p in parts if p]

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that pairs of ids merge to, -1 where they do not."""
        pairs = left * self.size + right
        places = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[places] == pairs, self.merges[places], -1)

    def _encode_short(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each of ``words`` with its :meth:`encode_chunk`, merged together.  All
        their letters must be pieces.

        Rows hold the ids of words that have the same number of them.  A step
        applies the best merge of every row, which shortens all rows by one; rows
        without a merge are done."""
        words = sorted(words, key=len, reverse=True)
        counts = np.bincount(list(map(len, words)))
        letters = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")].astype(np.int64)
        number, rows, merges = np.empty(0, np.int64), np.empty((0, len(counts) - 1), np.int64), np.empty((0, len(counts) - 2), np.int64)
        first = start = 0
        for width in range(len(counts) - 1, 0, -1):
            if counts[width]:
                new = letters[start : start + counts[width] * width].reshape(-1, width)
                number = np.append(number, np.arange(first, first + len(new)))
                rows, merges = np.concatenate([rows, new]), np.concatenate([merges, self._merge_of(new[:, :-1], new[:, 1:])])
                first, start = first + len(new), start + new.size
            best = self.costs[merges].argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            merged = merges[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), -1)
            done = merged < 0
            packed = np.stack([rows[done], self.lengths[rows[done]]], axis=2).astype("<u4").tobytes()
            for k, i in enumerate(number[done].tolist()):
                yield words[i], packed[8 * width * k : 8 * width * (k + 1)]
            if width > 1:
                on = ~done
                number, best, row = number[on], best[on], np.arange(np.count_nonzero(on))
                rows = rows[on][np.arange(width) != best[:, None] + 1].reshape(len(row), width - 1)
                merges = merges[on][np.arange(width - 1) != best[:, None]].reshape(len(row), width - 2)
                rows[row, best] = merged[on]
                for shift in (0, 1):  # the pairs before and after the new piece
                    some = row[best > 0] if shift == 0 else row[best < width - 2]
                    left = best[some] - 1 + shift
                    merges[some, left] = self._merge_of(rows[some, left], rows[some, left + 1])

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are not remembered."""
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        new = [chunk for chunk in chunks if chunk not in self.remembered]
        short = [chunk for chunk in new if len(chunk) <= SHORT and self.single.issuperset(chunk)]
        if short:
            self.remembered.update(self._encode_short(short))
        for chunk in new:
            if chunk not in self.remembered:
                self.remembered[chunk] = self.encode_chunk(chunk)

    def encode_chunk(self, chunk: str) -> bytes:
        """Pairs of id and number of characters, as 32-bit integers."""
        found, start = [], 0
        for end in range(1, len(chunk) + 1):
            if end == len(chunk) or chunk[end - 1 : end + 1] not in self.side_by_side:
                part = chunk[start:end]
                if part not in self.remembered:
                    self.remembered[part] = self._encode_part(part)
                found.append(self.remembered[part])
                start = end
        return b"".join(found)

    def _encode_part(self, part: str) -> bytes:
        """As :meth:`encode_chunk`, for text without places to cut it at.  Of the
        bytes that stand for one character, the last one counts it."""
        found = []
        for piece in self.merged(part) if len(part) > 1 else [part]:
            if piece in self.pieces:
                found += [self.pieces[piece][1], len(piece)]
            else:
                for byte in piece.encode():
                    found += [self.byte_ids[byte], 0]
                found[-1] = 1
        return np.array(found, "<u4").tobytes()

    def _chunked(self, text: str) -> Iterator[tuple[list[str], np.ndarray]]:
        """As :meth:`normalized`, with each part cut into chunks."""
        for part, places in self.normalized(text):
            yield self.chunks.findall(part), places

    def encode_texts(self, texts: Iterable[str]) -> Iterator[Iterator[tuple[np.ndarray, np.ndarray]]]:
        """:meth:`encode_parts` of each text.  What is new in several short texts
        is merged together."""
        group: list[str] = []
        size = 0
        for text in chain(texts, [None]):
            if group and (text is None or size + len(text) > PART_CHARS):
                chunked = [self._chunked(t) for t in group]
                if len(group) > 1:
                    chunked = list(map(list, chunked))
                    self.learn({chunk for parts in chunked for chunks, _ in parts for chunk in chunks})
                yield from map(self._looked_up, chunked)
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text)

    def encode_parts(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids, and begin and end of each piece in the bytes of ``text``, part by
        part."""
        return self._looked_up(self._chunked(text))

    def _looked_up(self, chunked: Iterable[tuple[list[str], np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunks, places in chunked:
            known = self.remembered
            try:
                packed = b"".join(map(known.__getitem__, chunks))
            except KeyError:
                self.learn(set(chunks))
                packed = b"".join(map(known.__getitem__, chunks))
            ids, lengths = np.frombuffer(packed, "<u4").reshape(-1, 2).T
            ends = np.cumsum(lengths, dtype=np.int64)
            yield ids, np.stack([places[ends - lengths], places[ends]], axis=1)

    def decode(self, ids: list[int], from_start: bool = True) -> str:
        """The text of ``ids``, which are those of a whole text or, if not
        ``from_start``, of a later part.  Begin and end ids have no text."""
        parts = list(map(self.bytes_of.__getitem__, ids))
        if from_start and (self.prefix or self.squeeze):
            for k, i in enumerate(ids):
                if i in self.plain_ids:
                    parts[k] = parts[k].removeprefix(b" ")
                if parts[k] or i in self.plain_ids and not self.squeeze:
                    break
        return b"".join(parts).decode("utf-8", "each_byte")


_WORD_END = re.compile(f"[^ {SPACE}](?= )")
_LOADED: dict[bytes, SentencePieces] = {}


def _codec(model: bytes) -> SentencePieces:
    """The codec of a model file's contents, built once per Python worker."""
    key = hashlib.sha256(model).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = SentencePieces(model)
    return _LOADED[key]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", with_pieces: bool = True) -> DataFrame:
    """Encode every text, with the begin and end ids of the model around it, and
    decode it again.

    ``model`` is the path of a SentencePiece ``.model`` file, read here once.
    Returns a row per row of ``docs``: the id column, ``ids`` with ``begins``
    and ``ends`` (the bytes of the original text that each piece stands for; all
    three only if ``with_pieces``), ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers), ``spans_sha256`` (of begin and end of each
    piece, as little-endian 64-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8).  NULL counts as an empty text, which has only the
    begin and end ids."""
    with open(model, "rb") as fh:
        contents = docs.sparkSession.sparkContext.broadcast(fh.read())
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(contents.value)
        for batch in batches:
            texts, sizes = batch.column("text"), pc.binary_length(batch.column("text")).to_pylist()
            found = [_encoded(codec, size, parts, with_pieces) for size, parts in zip(sizes, codec.encode_texts(text.as_py() for text in texts))]
            columns = {"id": batch.column("id")}
            for k, name in enumerate(("ids", "begins", "ends")[: 3 * with_pieces]):
                columns[name] = pa.array([row[4][k] for row in found], pa.list_(pa.int64() if k else pa.int32()))
            columns["n_tokens"] = pa.array([row[0] for row in found], pa.int64())
            for k, name in enumerate(("ids_sha256", "spans_sha256", "decoded_sha256"), 1):
                columns[name] = pa.array([row[k] for row in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    lists = "ids array<int>, begins array<long>, ends array<long>, " if with_pieces else ""
    schema = f"id {kind}, {lists}n_tokens long, ids_sha256 string, spans_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def _encoded(codec: SentencePieces, size: int, parts: Iterator[tuple[np.ndarray, np.ndarray]], with_pieces: bool) -> tuple:
    """Number of tokens, the three digests and the pieces (ids, begins, ends) of
    a text of ``size`` bytes with these encoded parts."""
    ids_hash, spans_hash, text_hash = hashlib.sha256(), hashlib.sha256(), hashlib.sha256()
    count, pieces = 0, []

    def add(ids: np.ndarray, spans: np.ndarray) -> None:
        nonlocal count
        count += len(ids)
        ids_hash.update(ids.astype("<u4").tobytes())
        spans_hash.update(spans.astype("<i8").tobytes())
        if with_pieces:
            pieces.append((ids.astype(np.int32), *spans.T))

    add(np.array([codec.begin_id]), np.array([[0, 0]]))
    for k, (ids, spans) in enumerate(parts):
        add(ids, spans)
        text_hash.update(codec.decode(ids.tolist(), from_start=k == 0).encode())
    add(np.array([codec.end_id]), np.full((1, 2), size))
    return count, ids_hash.hexdigest(), spans_hash.hexdigest(), text_hash.hexdigest(), [np.concatenate(p) for p in zip(*pieces)]
