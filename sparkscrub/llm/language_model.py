"""Scoring documents with a gated recurrent language model.

The model reads a document word by word, its state carried through to the end,
and gives every next word a probability in two factors: the word's class given
the state, then the word within its class.  Frequent words sit in small
classes of their own, within which the state decides too.  All other words are
classed by their last letters, and within such a class a word's share follows
from its count in the corpus, so that words of any rarity, and unseen ones,
have a probability.

Word counts are taken over all training documents, and the recurrent weights are
fitted to all of them by truncated backpropagation.  That goes by rounds.  In each
round every task fits a copy of the weights to its own documents, and the copies
are averaged.  An average of many copies needs a good start, so the first round is
one task with few documents, and later rounds grow until none are left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm import gru
from sparkscrub.session import saved, ship_package

HIDDEN = 24
#: Classes of frequent words, words in each, and classes of other words.
HEAD_CLASSES, CLASS_WORDS, TAIL_CLASSES = 32, 32, 64
CLASSES = HEAD_CLASSES + TAIL_CLASSES

#: Words that make up at least one in so many tokens are known to every task;
#: there can be no more of them than this.
COMMON = 1_000_000

#: Steps that errors are carried back.
WINDOW = 24

#: Tokens in the first round of fitting; how much more each later round has, and
#: by how many more tasks it is fitted.
FIRST_ROUND, MORE_TOKENS, MORE_TASKS = 1_000_000, 16, 8

#: Tokens that a task fits the weights to at once.
FITTED_AT_ONCE = 2_000_000

#: Documents that are scored side by side; the numbers of so many fit the cache.
SIDE_BY_SIDE = 256

#: Bytes of text that a task splits into words at once.
READ_AT_ONCE = 16_000_000

#: The token that ends a document; no word can be equal to it.
END = b"\n"


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lowered, then ``END``."""
    return [*text.encode().lower().split(), END]


def tail_class(word: bytes) -> int:
    """The class of a word that is not frequent: by its last three bytes."""
    return zlib.crc32(word[-3:]) % TAIL_CLASSES


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with some ``READ_AT_ONCE`` bytes of text; no text is cut."""
    sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // READ_AT_ONCE, prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def split_texts(texts: pa.Array) -> pa.ListArray:
    """:func:`tokens` of many texts, without ``END`` and with empty words at the
    edges of texts."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def count_words(rows: DataFrame) -> DataFrame:
    """``word``, ``key`` (its xxhash64), ``ending`` (its tail class) and ``c``
    (its count) for every distinct token of the texts in ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chain.from_iterable(map(pieces, batches)):
            words, counts = split_texts(piece.column("text")).flatten().value_counts().flatten()
            yield pa.RecordBatch.from_arrays([words, counts], ["word", "c"])
            yield pa.RecordBatch.from_pydict({"word": [END.decode()], "c": [len(piece)]})

    counts = rows.select("text").mapInArrow(count, "word string, c long").where("word <> ''").groupBy("word").agg(F.sum("c").alias("c"))
    data = F.col("word").cast("binary")
    ending = (F.crc32(F.substring(data, -3, 3)) % TAIL_CLASSES).cast("int")
    return counts.select("word", F.xxhash64("word").alias("key"), ending.alias("ending"), "c")


@dataclass
class Vocabulary:
    """What every task knows of words: the counts of common ones, the symbols
    of the frequent ones (``END`` is 0, then by count), the log10 of each tail
    class's total weight, and the tokens counted in all, distinct and not."""

    counts: dict[bytes, int]
    symbols: dict[bytes, int]
    tail_weight: np.ndarray
    total: int
    distinct: int

    def symbol(self, word: bytes) -> int:
        """What the network reads and predicts for ``word``."""
        known = self.symbols.get(word)
        return HEAD_CLASSES * CLASS_WORDS + tail_class(word) if known is None else known


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table made by :func:`count_words`."""
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = counts.where((F.col("c") * COMMON >= total) | (F.col("word") == END.decode())).select("word", "c").collect()
    known = {END: 0} | {r.word.encode(): r.c for r in sorted(common, key=lambda r: (-r.c, r.word))}
    frequent = [w for w in known if w != END][: HEAD_CLASSES * CLASS_WORDS - 1]
    weight = np.full(TAIL_CLASSES, 0.5)  # for a word never seen
    for r in counts.groupBy("ending").agg(F.sum(F.col("c") + 0.5).alias("w")).collect():
        weight[r.ending] += r.w
    for word in [*frequent, END] if distinct else []:
        weight[tail_class(word)] -= known[word] + 0.5
    return Vocabulary(known, {w: k for k, w in enumerate([END, *frequent])}, np.log10(np.maximum(weight, 0.5)), total, distinct)


class LanguageNet:
    """Embeds, carries the state on and predicts."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.1: (rng.standard_normal(shape) * scale).astype(np.float32)
        inputs = HEAD_CLASSES * CLASS_WORDS + TAIL_CLASSES
        self.p = {
            "x": normal(inputs, 3 * HIDDEN),
            "u": normal(HIDDEN, 3 * HIDDEN, scale=0.2),
            "bias": np.zeros(3 * HIDDEN, np.float32),
            "classes": normal(HIDDEN + 1, CLASSES),
            "words": normal(HEAD_CLASSES, HIDDEN + 1, CLASS_WORDS),
        }

    def packed(self) -> bytes:
        return b"".join(weights.tobytes() for weights in self.p.values())

    def unpack(self, data: bytes) -> None:
        """Take over weights from :meth:`packed`."""
        flat, start = np.frombuffer(data, np.float32), 0
        for name, weights in self.p.items():
            self.p[name] = flat[start : start + weights.size].reshape(weights.shape).copy()
            start += weights.size

    @staticmethod
    def split(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and place within it of input symbols; tail words have place 0."""
        tail = inputs >= HEAD_CLASSES * CLASS_WORDS
        return np.where(tail, inputs - HEAD_CLASSES * CLASS_WORDS + HEAD_CLASSES, inputs // CLASS_WORDS), np.where(tail, 0, inputs % CLASS_WORDS)

    def weights(self) -> np.ndarray:
        """The recurrent weights as :func:`gru.forward_wide` takes them."""
        return np.vstack([self.p["u"], self.p["bias"]]).T.copy()

    def read(self, inputs: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States before, between and after ``inputs``, ``(steps, texts)``, with a
        last row of ones; and what their gradients need."""
        states = np.ones((len(inputs) + 1, HIDDEN + 1, inputs.shape[1]), np.float32)
        states[0, :-1] = state
        x = (np.ascontiguousarray(self.p["x"].take(step, axis=0).T) for step in inputs.astype(np.int64))
        return states, gru.forward_wide(x, states, weights)

    def predict(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> np.ndarray:
        """Natural log-probability of each target symbol, ``(steps, texts)``, after
        its state; with ``grads``, adds gradients and puts those of the states in
        "states"."""
        classes, places = self.split(targets)
        found, columns = np.empty(targets.shape, np.float32), np.arange(targets.shape[1])
        by_class, ones = np.ascontiguousarray(self.p["classes"].T), np.ones(CLASSES, np.float32)
        share = np.float32(1 / max(targets.size, 1))
        if grads is not None:
            d_classes, grads["words"] = np.zeros_like(by_class), np.zeros_like(self.p["words"])
            d_states = np.empty_like(states)
        # States lie within -1 and 1, so exp cannot overflow with small weights.
        small = np.abs(by_class).sum(1).max() < 60
        exp = np.empty((CLASSES, targets.shape[1]), np.float32)
        for t, state in enumerate(states):
            np.matmul(by_class, state, out=exp)
            if not small:
                exp -= exp.max(0)
            place = (classes[t], columns)
            right = exp[place]
            total = ones @ np.exp(exp, out=exp)
            found[t] = right - np.log(total)
            if grads is not None:
                exp *= share / total
                exp[place] -= share
                d_classes += exp @ state.T
                np.matmul(self.p["classes"], exp, out=d_states[t])
        # Within classes of frequent words: the tokens of each class lie together.
        order = np.argsort(classes.ravel().astype(np.int8), kind="stable")
        edges = np.searchsorted(classes.ravel()[order], np.arange(HEAD_CLASSES + 1))
        order = order[: edges[-1]]
        own = states.transpose(0, 2, 1).reshape(-1, HIDDEN + 1)[order]
        parts = [(c, slice(*edges[c : c + 2])) for c in range(HEAD_CLASSES) if edges[c] < edges[c + 1]]
        exp = np.empty((len(order), CLASS_WORDS), np.float32)
        for c, mine in parts:
            np.matmul(own[mine], self.p["words"][c], out=exp[mine])
        if np.abs(self.p["words"]).sum(1).max() >= 60:
            exp -= exp.max(1, keepdims=True)
        place = (np.arange(len(order)), places.ravel()[order])
        right = exp[place]
        total = np.exp(exp, out=exp) @ ones[:CLASS_WORDS]
        found.ravel()[order] += right - np.log(total)
        if grads is not None:
            exp *= (share / total)[:, None]
            exp[place] -= share
            d_rows = np.zeros((targets.size, HIDDEN + 1), np.float32)
            d_own = np.empty_like(own)
            for c, mine in parts:
                np.matmul(own[mine].T, exp[mine], out=grads["words"][c])
                np.matmul(exp[mine], self.p["words"][c].T, out=d_own[mine])
            d_rows[order] = d_own
            d_states += d_rows.reshape(*targets.shape, -1).transpose(0, 2, 1)
            grads["classes"], grads["states"] = d_classes.T, d_states[:, :-1]
        return found

    def train(self, documents: list[np.ndarray], passes: int, rate: float = 0.01, seed: int = 0) -> None:
        """Truncated backpropagation: documents lie end to end in streams that
        are read side by side, the state carried from window to window."""
        adam, rng = gru.Adam(self.p, rate), np.random.default_rng(seed)
        # Wide steps cost less for each token, but few tokens need many steps.
        streams = min(max(sum(map(len, documents)) // (200 * WINDOW), 16), 256)
        for _ in range(passes if documents else 0):
            flat = np.concatenate([documents[k] for k in rng.permutation(len(documents))])
            steps = -(-len(flat) // streams)
            if steps < 2:
                streams, steps = 1, len(flat)
            # The last stream is filled up from the first, so that no token is left out.
            table = np.resize(flat, streams * steps).reshape(streams, steps).T
            state, last = np.zeros((HIDDEN, streams), np.float32), np.zeros((1, streams), table.dtype)  # END comes before every document
            for at in range(0, steps, WINDOW):
                targets = table[at : at + WINDOW]
                inputs, weights = np.vstack([last, targets[:-1]]), self.weights()
                states, kept = self.read(inputs, state, weights)
                grads: dict = {}
                self.predict(states[1:], targets, grads)
                dx, dweights = gru.backward_wide(grads.pop("states"), states, kept, weights)
                grads["u"], grads["bias"] = dweights[:, :-1].T, dweights[:, -1]
                grads["x"] = gru.sum_rows(inputs.ravel().astype(np.int64), dx.transpose(1, 0, 2).reshape(3 * HIDDEN, -1).T, len(self.p["x"]))
                adam.apply(grads)
                state, last = states[-1, :-1], targets[-1:]
            adam.rate /= 2

    def log_likelihood(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each document's symbols, read from its
        first to its last with one state.  Documents of like length go side by
        side, longest first, and leave as they end."""
        order = sorted(range(len(documents)), key=lambda k: -len(documents[k]))
        found, weights = np.zeros(len(documents)), self.weights()
        for first in range(0, len(order), SIDE_BY_SIDE):
            some = order[first : first + SIDE_BY_SIDE]
            sizes = np.array([len(documents[k]) for k in some])
            state = np.zeros((HIDDEN, len(some)), np.float32)
            last = np.zeros((1, len(some)), np.uint16)  # END comes before every document
            at = 0
            while at < sizes[0]:
                active = int(np.searchsorted(-sizes, -at, "left"))  # those longer than ``at``
                # Few texts are read further at once, and several steps predicted as one.
                joined = max(SIDE_BY_SIDE // active, 1)
                steps = joined * min(WINDOW, -(-int(sizes[0] - at) // joined))
                block = np.zeros((active, steps), np.uint16)
                for row, k in zip(block, some):
                    part = documents[k][at : at + steps]
                    row[: len(part)] = part
                targets, real = np.ascontiguousarray(block.T), np.arange(at, at + steps)[:, None] < sizes[:active]
                states, _ = self.read(np.vstack([last[:, :active], targets[:-1]]), state[:, :active], weights)
                wide = states[1:].reshape(-1, joined, HIDDEN + 1, active).transpose(0, 2, 1, 3).reshape(-1, HIDDEN + 1, joined * active)
                scores = self.predict(wide, targets.reshape(len(wide), -1)).reshape(targets.shape)
                found[some[:active]] += np.where(real, scores, 0).sum(0, dtype=float)
                state, last, at = states[-1, :-1], targets[-1:], at + steps
        return found


class Words:
    """The distinct words of some texts and what is known of them.

    ``at`` tells for each token which word it is; the tokens of text k are those
    from ``edges[k]`` to ``edges[k + 1]``."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        from xxhash import xxh64_intdigest

        split = split_texts(texts)
        coded = split.flatten().dictionary_encode()
        words, at = [*coded.dictionary.cast(pa.binary()).to_pylist(), END], coded.indices.to_numpy()
        real = at != words.index(b"") if b"" in words else np.ones(len(at), bool)
        ends = np.r_[0, np.cumsum(real)][split.offsets.to_numpy()]
        self.at, self.edges = np.insert(at[real], ends[1:], len(words) - 1), ends + np.arange(len(ends))
        n = len(words)
        symbols = np.fromiter(map(vocabulary.symbols.get, words, repeat(-1)), np.int64, n)
        counts = np.fromiter(map(vocabulary.counts.get, words, repeat(-1)), np.int64, n)
        classes = np.fromiter(map(tail_class, words), np.int64, n)
        tail, self.common = symbols < 0, counts >= 0
        self.symbols = np.where(tail, HEAD_CLASSES * CLASS_WORDS + classes, symbols).astype(np.uint16)
        #: log10(count + 0.5) of common words, else 0; and the same within the tail
        #: class, 0 for frequent words.
        self.base = np.log10(np.where(self.common, counts + 0.5, 1))
        self.within = np.where(tail, self.base - vocabulary.tail_weight[classes], 0)
        self.keys = np.fromiter(map(xxh64_intdigest, words, repeat(42)), np.uint64, n).view(np.int64)


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One set of weights out of many, each counted by its ``tokens``."""
    total, tokens = 0.0, 0
    for batch in batches:
        for n, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights")):
            total, tokens = total + n * np.frombuffer(weights.as_buffer(), np.float32).astype(float), tokens + n
    if tokens:
        yield pa.RecordBatch.from_pydict({"tokens": [tokens], "weights": [(total / tokens).astype(np.float32).tobytes()]})


def fit_network(documents: DataFrame, tokens: int, passes: int = 2) -> LanguageNet:
    """The network fitted to all ``documents``, which have ``tokens`` symbols in all.

    ``symbols`` holds those of a document as 16-bit integers.  ``place``, a hash,
    tells in which round a document is read; each is read in one round.  The first
    round makes ``passes`` passes, later ones make one."""
    net, spark = LanguageNet(), documents.sparkSession
    schema = "tokens long, weights binary"
    share = F.pmod("place", F.lit(1 << 40)) / float(1 << 40)
    done, size, tasks, rate = 0, FIRST_ROUND, 1, 0.01
    while done < tokens:
        upto = done + size if done + 2 * size < tokens else tokens
        few = documents.where((share >= done / tokens) & (share < upto / tokens)).select("place", "symbols")
        count = min(tasks, -(-(upto - done) // FIRST_ROUND))
        sent = spark.sparkContext.broadcast(net)

        def fit(batches: Iterator[pa.RecordBatch], sent=sent, rate=rate, passes=1 if done else passes) -> Iterator[pa.RecordBatch]:
            net, seen, waiting, some = LanguageNet(), 0, 0, []
            net.unpack(sent.value.packed())
            for batch in chain(batches, [None]):
                for symbols in batch.column("symbols") if batch else [None]:
                    if symbols is None or waiting >= FITTED_AT_ONCE:
                        net.train(some, passes, rate)
                        seen, waiting, some = seen + waiting, 0, []
                    if symbols is not None:
                        some.append(np.frombuffer(symbols.as_py(), np.uint16))
                        waiting += len(some[-1])
            yield pa.RecordBatch.from_pydict({"tokens": [seen], "weights": [net.packed()]})

        fitted = few.repartition(count, "place").sortWithinPartitions("place").mapInArrow(fit, schema)
        averages = fitted.repartition(-(-count // 64)).mapInArrow(_average, schema).toArrow()
        for batch in _average(iter(averages.to_batches())):
            net.unpack(batch.column("weights")[0].as_py())
        done, size, tasks, rate = upto, size * MORE_TOKENS, tasks * MORE_TASKS, rate / 2
    return net


def score_documents(docs: DataFrame, use: Column | None = None, id_col: str = "doc_id", text_col: str = "text", passes: int = 2) -> DataFrame:
    """Learn from the rows of ``docs`` that ``use`` admits (all without it) and
    score every row.

    Returns a row per row of ``docs``: the id column, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone, each count raised
    by one half) and ``score`` (the model's log10 probability).  NULL texts
    count as empty ones.  Counts and recurrent weights are learnt from all
    training documents, see :func:`fit_network` for ``passes``."""
    spark = docs.sparkSession
    ship_package(spark)
    learn = F.lit(True) if use is None else F.coalesce(use, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), learn.alias("learn"))
    counts = saved(count_words(rows.where("learn")), "word_counts")
    vocabulary = learn_vocabulary(counts)
    known = spark.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in chain.from_iterable(map(pieces, batches)):
            words = Words(piece.column("text"), known.value)
            at, edges, firsts = words.at, words.edges, words.edges[:-1]
            common, symbols = words.common[at], words.symbols[at]
            sums = [np.diff(edges), np.add.reduceat(common, firsts, dtype=np.int64), np.add.reduceat(words.base[at], firsts), np.add.reduceat(words.within[at], firsts)]
            rare = pa.ListArray.from_arrays(np.r_[0, np.cumsum(~common)][edges].astype(np.int32), words.keys[at[~common]])
            of_texts = pa.array([symbols[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            same = [piece.column(name) for name in ("id", "learn", "place")]
            yield pa.RecordBatch.from_arrays([*same, *map(pa.array, sums), of_texts, rare], ["id", "learn", "place", "n_tokens", "common", "base", "within", "symbols", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learn boolean, place long, n_tokens long, common long, base double, within double, symbols binary, rare array<long>"
    read_rows = rows.withColumn("place", F.xxhash64("id", "text")).mapInArrow(read, schema)
    read_rows = saved(read_rows.withColumn("row", F.monotonically_increasing_id()), "read_documents")
    fitted = spark.sparkContext.broadcast(fit_network(read_rows.where("learn"), vocabulary.total, passes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fitted.value.log_likelihood([np.frombuffer(s.as_py(), np.uint16) for s in batch.column("symbols")]) / np.log(10)
            yield batch.drop_columns(["symbols"]).append_column("by_symbols", pa.array(found.astype(float)))

    scored = read_rows.select("row", "id", "n_tokens", "common", "base", "within", "symbols")
    scored = scored.mapInArrow(score, f"row long, id {kind}, n_tokens long, common long, base double, within double, by_symbols double")
    # Words that are not common have few occurrences each, so their counts can
    # be joined by word without a hot key.
    uncommon = counts.where(F.col("c") * COMMON < vocabulary.total).select("key", "c")
    rare = read_rows.select("row", F.explode("rare").alias("key")).join(uncommon, "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("more"), F.count("c").alias("seen"))
    more, seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    unit = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("common") + seen if vocabulary.total else F.lit(0).cast("long")).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("by_symbols") + F.col("within") + more).alias("score"),
    )
