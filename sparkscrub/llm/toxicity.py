"""Toxicity by a small recurrent network over words and their letters.

A text is read in overlapping windows of words.  Each word enters as a learnt
vector of the word itself plus the mean of learnt vectors of its letter
groups, so unseen compounds of insulting stems are recognised.  A gated
recurrent layer reads the window in both directions, attention pools its
states, and a document is as toxic as its most toxic window.

The network is trained in numpy on a bounded sample of labelled documents;
scoring runs on the executors over all windows of all texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sparkscrub.llm import gru
from sparkscrub.llm.common import id_and_text
from sparkscrub.llm.labelled import labelled_sample
from sparkscrub.session import ship_package

WINDOW, STRIDE = 24, 16
HIDDEN, WIDTH = 8, 12
WORDS, GROUPS = 1 << 13, 1 << 14

#: Words whose projected inputs a worker remembers.
REMEMBERED_WORDS = 200_000

#: Words of a text that are scored at once.
PART_WORDS = 1 << 17

#: ASCII marks and white space, all of which end a word.
_MARKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class Features:
    """Hash buckets of a list of words: one for each word, and one for each of
    its letter groups of 3 to 5 bytes, with marks for its start and end.  Word
    0 is padding; bucket 0 stands for nothing."""

    def __init__(self, words: list[bytes]):
        marked = [b"<%s>" % w for w in words]
        self.words = np.array([0, *(zlib.crc32(w) % (WORDS - 1) + 1 for w in marked)])
        sizes = np.array([1, *map(len, marked)])
        self.starts = np.r_[0, np.cumsum(sizes)]
        data = np.frombuffer(b"\0" + b"".join(marked) + bytes(4), np.uint8).astype(np.uint32)
        left = np.repeat(self.starts[1:], sizes) - np.arange(self.starts[-1])  # bytes to the word's end
        self.groups = np.zeros((len(left), 3), np.int32)
        code = data[:-4] * np.uint32(65537) + data[1:-3] * np.uint32(257)
        for k in range(3):
            code = (code + data[k + 2 : len(data) - 2 + k][: len(left)]) * np.uint32(2654435761)
            self.groups[:, k] = np.where(left >= k + 3, (code >> np.uint32(12)) % np.uint32(GROUPS - 1) + 1, 0)
        self.groups[0] = 0
        self.counts = np.maximum(np.add.reduceat((self.groups > 0).sum(1), self.starts[:-1]), 1)

    def some(self, which: np.ndarray) -> Features:
        """The features of the words at ``which``."""
        part = object.__new__(Features)
        sizes = self.starts[which + 1] - self.starts[which]
        part.words, part.counts, part.starts = self.words[which], self.counts[which], np.r_[0, np.cumsum(sizes)]
        part.groups = self.groups[np.arange(part.starts[-1]) + np.repeat(self.starts[which] - part.starts[:-1], sizes)]
        return part


def windows(count: int) -> np.ndarray:
    """First word of every window over a text of ``count`` words; the last one
    reaches its end."""
    return np.arange(0, max(count - WINDOW + STRIDE, 1), STRIDE)


def split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_MARKS).split()


class ToxicityNet:
    """The network's parameters, with scoring and training."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.1: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"words": normal(WORDS, WIDTH), "groups": normal(GROUPS, WIDTH), "query": normal(2 * HIDDEN, 1), "out": normal(2 * HIDDEN, 1, scale=0.3), "out_bias": np.zeros((1, 1), np.float32)}
        self.p["groups"][0] = 0
        for d in ("ahead", "back"):
            self.p |= {f"{d}_in": normal(2 * WIDTH, 3 * HIDDEN, scale=0.3), f"{d}_u": normal(HIDDEN, 3 * HIDDEN, scale=0.3), f"{d}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self.slope, self.shift = 1.0, 0.0

    def vectors(self, features: Features) -> np.ndarray:
        """Input vector of each word: word part, then letter part."""
        letters = self.p["groups"][features.groups[:, 0]]
        letters += self.p["groups"][features.groups[:, 1]]
        letters += self.p["groups"][features.groups[:, 2]]
        letters = np.add.reduceat(letters, features.starts[:-1], axis=0) / features.counts[:, None]
        return np.hstack([self.p["words"][features.words], letters]).astype(np.float32)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Gate inputs of each word for both directions: (2, words, 3 HIDDEN)."""
        return np.stack([vectors @ self.p["ahead_in"], vectors @ self.p["back_in"]])

    def logits(self, table: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Log-odds of each window; ``index`` holds words of ``table`` (see
        :meth:`project`), shape (windows, WINDOW), word 0 for padding."""
        found = []
        for k in range(0, len(index), 4096):
            part = np.ascontiguousarray(index[k : k + 4096].T)
            states = np.empty((WINDOW, part.shape[1], 2 * HIDDEN), np.float32)
            for side, d, order, units in ((0, "ahead", range(WINDOW), slice(0, HIDDEN)), (1, "back", range(WINDOW)[::-1], slice(HIDDEN, None))):
                h = np.zeros((part.shape[1], HIDDEN), np.float32)
                for t in order:
                    h = gru.step(table[side][part[t]], h, self.p[f"{d}_u"], self.p[f"{d}_bias"])
                    states[t, :, units] = h
            found.append(self.pool(states, part)[0])
        return np.concatenate(found)

    def pool(self, states: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds, attention (WINDOW, windows) and pooled states."""
        weight = (states @ self.p["query"])[..., 0] * 4
        weight = np.where(index == 0, -30, weight)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return (pooled @ self.p["out"] + self.p["out_bias"])[:, 0], weight, pooled

    def train_step(self, adam: gru.Adam, features: Features, index: np.ndarray, labels: np.ndarray) -> None:
        """One step on a batch of windows; ``features`` are those of the rows
        that ``index`` names, the first for padding."""
        p, x = self.p, self.vectors(features)
        runs = {}
        zero = np.zeros((len(index), HIDDEN), np.float32)
        for d in ("ahead", "back"):
            rows = index.T if d == "ahead" else index.T[::-1]
            runs[d] = (rows, *gru.forward((x @ p[f"{d}_in"])[rows], zero, p[f"{d}_u"], p[f"{d}_bias"]))
        states = np.concatenate([runs["ahead"][1], runs["back"][1][::-1]], axis=2)
        logit, weight, pooled = self.pool(states, index.T)
        d_logit = ((gru.sigmoid(logit) - labels) / len(labels)).astype(np.float32)[:, None]
        d_pooled = d_logit @ p["out"].T
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = 4 * weight * (d_weight - (weight * d_weight).sum(0))
        d_states = weight[..., None] * d_pooled + d_score[..., None] * p["query"][:, 0]
        grads = {"out": pooled.T @ d_logit, "out_bias": d_logit.sum(0, keepdims=True), "query": np.einsum("tb,tbh->h", d_score, states)[:, None]}
        dx = np.zeros_like(x)
        for d, part in (("ahead", d_states[..., :HIDDEN]), ("back", d_states[::-1, :, HIDDEN:])):
            rows, _, kept = runs[d]
            d_in, grads[f"{d}_u"], grads[f"{d}_bias"] = gru.backward(part, kept, p[f"{d}_u"])
            per_word = gru.sum_rows(rows.ravel(), d_in.reshape(-1, 3 * HIDDEN), len(x))
            grads[f"{d}_in"] = x.T @ per_word
            dx += per_word @ p[f"{d}_in"].T
        grads["words"] = gru.sum_rows(features.words, dx[:, :WIDTH], WORDS)
        letters = np.repeat(dx[:, WIDTH:] / features.counts[:, None], np.diff(features.starts), axis=0)
        grads["groups"] = sum(gru.sum_rows(features.groups[:, k], letters, GROUPS) for k in range(3))
        grads["groups"][0] = 0
        adam.apply(grads)


def window_index(rows: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts that lie end to end in ``rows``: the words of each
    (0 beyond a text's end) and the text that it belongs to."""
    begins = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    firsts = [windows(n) for n in sizes]
    owner = np.repeat(np.arange(len(sizes)), [len(f) for f in firsts])
    at = (np.concatenate(firsts) + begins[owner])[:, None] + np.arange(WINDOW)
    inside = at < begins[owner + 1][:, None]
    return np.where(inside, np.r_[rows, 0][np.where(inside, at, -1)], 0), owner


class Scorer:
    """Scores texts with a net, remembering the projected inputs of words."""

    def __init__(self, net: ToxicityNet):
        self.net = net
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.table = self.net.project(self.net.vectors(Features([])))

    def lookup(self, words: list[bytes]) -> np.ndarray:
        if len(self.rows) > REMEMBERED_WORDS:
            self.clear()
        new = list(set(words).difference(self.rows))
        if new:
            start = len(self.rows) + 1
            self.rows.update(zip(new, range(start, start + len(new))))
            if start + len(new) > self.table.shape[1]:
                spare = np.zeros((2, start + 2 * len(new), 3 * HIDDEN), np.float32)
                self.table = np.concatenate([self.table, spare], axis=1)
            self.table[:, start : start + len(new)] = self.net.project(self.net.vectors(Features(new)))[:, 1:]
        return np.fromiter(map(self.rows.__getitem__, words), np.int32, len(words))

    def worst(self, texts: list[str]) -> np.ndarray:
        """Log-odds of each text's most toxic window."""
        best = np.full(len(texts), -np.inf)
        words: list[bytes] = []
        sizes: list[int] = []
        owners: list[int] = []
        for k, text in enumerate(texts):
            found = split_words(text)
            for start in range(0, max(len(found), 1), PART_WORDS):
                part = found[start : start + PART_WORDS + WINDOW]
                words += part
                sizes.append(len(part))
                owners.append(k)
                if len(words) >= PART_WORDS or k == len(texts) - 1:
                    index, owner = window_index(self.lookup(words), sizes)
                    np.maximum.at(best, np.array(owners)[owner], self.net.logits(self.table, index))
                    words, sizes, owners = [], [], []
        return best

    def scores(self, texts: list[str]) -> np.ndarray:
        return gru.sigmoid(self.net.slope * self.worst(texts) + self.net.shift)


def train(texts: list[str], labels: np.ndarray, rounds: int = 3, passes: int = 4, seed: int = 0) -> ToxicityNet:
    """Train on whole documents with one label each (1: toxic).

    Only some window of a toxic document is toxic.  The first guess is the one
    whose words and letter groups are most typical of toxic documents; after
    each round the net picks the window itself.  Clean documents give a random
    window and the one that looks worst.  Last, the scale of the document
    score is fitted.  Without both labels the net keeps its start values."""
    rng, net = np.random.default_rng(seed), ToxicityNet(seed)
    if len(labels) == 0 or labels.min() == labels.max():
        net.slope, net.shift = 0.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        return net
    vocabulary: dict[bytes, int] = {}
    documents = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(t)], np.int32) for t in texts]
    features = Features(list(vocabulary))
    # How much more often toxic documents have each letter group.
    seen = np.full((2, GROUPS), 0.5)
    for words, label in zip(documents, labels):
        if len(words):
            seen[int(label), np.unique(features.some(np.unique(words)).groups)] += 1
    odds = np.log(seen[1] / (labels.sum() + 1)) - np.log(seen[0] / ((1 - labels).sum() + 1))
    odds[0] = -np.inf
    guess = np.maximum.reduceat(odds[features.groups].max(1), features.starts[:-1])

    index, owner = window_index(np.concatenate(documents), [len(d) for d in documents])
    first = np.searchsorted(owner, np.arange(len(labels) + 1))
    pick = lambda values: np.array([a + values[a:b].argmax() for a, b in zip(first, first[1:])])
    choose = pick(guess[index].max(1))
    adam = gru.Adam(net.p, 0.01)
    passes = max(passes, min(12, 4_000 // len(labels)))  # few documents are read more often
    for round_ in range(rounds):
        for _ in range(passes):
            clean = np.flatnonzero(labels == 0)
            items = rng.permutation(np.r_[choose, rng.integers(first[clean], first[clean + 1])])
            for at in range(0, len(items), 128):
                batch = items[at : at + 128]
                used, rows = np.unique(np.r_[0, index[batch].ravel()], return_inverse=True)
                net.train_step(adam, features.some(used), rows[1:].reshape(-1, WINDOW), labels[owner[batch]])
        adam.rate /= 2
        logits = net.logits(net.project(net.vectors(features)), index)
        choose = pick(logits)
    worst = logits[choose]
    slope, shift = 1.0, 0.0
    spread = max(worst.std(), 1e-6)
    x = (worst - worst.mean()) / spread
    for _ in range(2000):  # logistic fit of label to worst window
        error = gru.sigmoid(slope * x + shift) - labels
        slope, shift = slope - 0.5 * (error * x).mean(), shift - 0.5 * error.mean()
    net.slope, net.shift = float(slope / spread), float(shift - slope * worst.mean() / spread)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", use: Column | None = None, per_label: int = 1_500, longest: int = 20_000) -> ToxicityNet:
    """Train on at most ``per_label`` documents of each label with up to
    ``longest`` characters; ``use`` limits which rows of ``labels`` count."""
    from pyspark.sql import functions as F

    short = docs.where(F.length(text_col) <= longest)
    rows = sorted((r.text, r.label) for r in labelled_sample(short, labels, id_col, text_col, label_col, use, per_label).collect())
    return train([t for t, _ in rows], np.array([k for _, k in rows], float))


def score_toxicity(docs: DataFrame, net: ToxicityNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: likelier toxic) of every
    row of ``docs``.  Texts without words, NULL included, are scored as one
    window of padding."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(net)
    rows = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            scores = scorer.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "score": pa.array(scores, pa.float64())})

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
