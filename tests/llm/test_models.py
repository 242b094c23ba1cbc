"""Models trained on small made-up rows, and word counts by brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkscrub.llm import gru, language_model, quality, toxicity
from sparkscrub.llm.common import is_fold

WORDS = "casa perro azul norte lento mesa rojo tren luna papel sol agua fuego viento nube".split()


@pytest.fixture(scope="module")
def tables(spark):
    """Documents and labels: toxic ones hold a made-up insult, poor ones marks."""
    rng, docs, labels = random.Random(0), [], []
    for k in range(400):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 80))]
        toxic, good = int(k % 4 == 0), int(k % 5 != 0)
        if toxic:
            words[rng.randrange(len(words))] = "zoquete" + rng.choice(["", "s", "ón"])
        text = " ".join(words) if good else "$$$ ".join(words)
        docs.append((k, text, "x"))
        labels.append((k, good, toxic))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, "casa", "x"), (5, docs[5][1], "x")]
    labels += [(None, 1, 1), (2000, None, None), (5, 0, None)]
    return spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    net = toxicity.fit_toxicity(docs, labels, use=~is_fold("doc_id", 4, 2))
    scores = toxicity.score_toxicity(docs, net)
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    rows = scores.where(is_fold("doc_id", 4, 2)).collect()
    right = sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in rows if r.doc_id < 400)
    assert right >= 0.95 * len(rows)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).where("score = 0.5").count() == docs.count()


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    model = quality.fit_quality(docs, labels, use=~is_fold("doc_id", 5, 0))
    scores = quality.score_quality(docs, model)
    assert scores.count() == docs.count() and scores.where("score is null").count() == 0
    rows = scores.where(is_fold("doc_id", 5, 0)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 != 0) for r in rows if r.doc_id < 400)
    kept = quality.keep_good(docs, model, 0.3)
    assert kept.columns == docs.columns and kept.count() == scores.where("score >= 0.3").count()
    assert quality.fit_quality(docs, labels.limit(0)).rules == ()


def test_language_model(tables):
    docs, _ = tables
    rows = language_model.score_documents(docs, use=~is_fold("doc_id", 5, 1)).collect()
    texts = docs.select("doc_id", "text", is_fold("doc_id", 5, 1).alias("out")).collect()
    count = Counter(w for r in texts if not r.out for w in language_model.tokens(r.text or ""))
    n, v = sum(count.values()), len(count)
    expected = sorted((str(r.doc_id), sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in language_model.tokens(r.text or ""))) for r in texts)
    got = sorted((str(r.doc_id), r.base_score) for r in rows)
    assert [k for k, _ in got] == [k for k, _ in expected]
    assert all(abs(a[1] - b[1]) < 1e-6 for a, b in zip(got, expected))
    assert all(r.score < 0 and r.train_tokens == n for r in rows)
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_language_model_probabilities_add_up(spark):
    # The model's probabilities of all next words, unseen ones included.
    docs = spark.createDataFrame([(1, "a b a c"), (2, "b a")], "doc_id long, text string")
    words = ["", "a", "b", "c"]
    rows = language_model.score_documents(docs.unionAll(spark.createDataFrame([(10 + k, w) for k, w in enumerate(words)], docs.schema)), use=F.col("doc_id") < 10)
    assert all(10 ** r.score < 1 for r in rows.collect())


def test_language_model_learns_from_all_documents(spark, monkeypatch):
    # Long texts count like short ones, in whichever round they are read.
    monkeypatch.setattr(language_model, "FIRST_ROUND", 40_000)
    docs = spark.createDataFrame([(k, "x y " * 6_000) for k in range(8)] + [(8, "x y " * 50)], "doc_id long, text string")
    row = language_model.score_documents(docs, use=F.col("doc_id") < 8).where("doc_id = 8").first()
    assert row.train_tokens == 8 * 12_001
    assert row.score > row.base_score / 4


def test_wide_layer_equals_plain_layer():
    rng = np.random.default_rng(0)
    x, first, u, bias, ups = (rng.standard_normal(shape) for shape in [(5, 7, 12), (7, 4), (4, 12), 12, (5, 7, 4)])
    expected, kept = gru.forward(x, first, u, bias)
    weights, states = np.vstack([u, bias]).T.copy(), np.ones((6, 5, 7))
    states[0, :-1] = first.T
    wide = gru.forward_wide(x.transpose(0, 2, 1), states, weights)
    assert np.allclose(states[1:, :-1], expected.transpose(0, 2, 1))
    dx, du, dbias = gru.backward(ups, kept, u)
    wide_dx, dweights = gru.backward_wide(ups.transpose(0, 2, 1), states, wide, weights)
    assert np.allclose(wide_dx, dx.transpose(0, 2, 1)) and np.allclose(dweights, np.vstack([du, dbias]).T)


def test_documents_are_scored_alike_alone_and_side_by_side():
    rng, net = np.random.default_rng(0), language_model.LanguageNet()
    documents = [rng.integers(0, len(net.p["x"]), n).astype(np.uint16) for n in [1, 700, 24, 25, *rng.integers(1, 90, 300)]]
    net.train(documents, 1)
    alone = [net.log_likelihood([symbols])[0] for symbols in documents]
    assert np.allclose(net.log_likelihood(documents), alone, rtol=1e-5)
    assert len(net.log_likelihood([])) == 0


def test_many_texts_are_split_like_one(monkeypatch):
    monkeypatch.setattr(language_model, "READ_AT_ONCE", 30)
    texts = ["", " ", "A b\tB", " É\u00a0Ñ x\u2003y ", "".join(map(chr, range(128))), "a" * 100, "\n\x0b\x0cÀ", "", "Z"]
    words = {language_model.END: 5, b"a": 4, b"b": 1}
    vocabulary = language_model.Vocabulary(words, {language_model.END: 0, b"a": 1}, np.zeros(language_model.TAIL_CLASSES), 10, 4)
    parts = [p.column("text") for p in language_model.pieces(pa.RecordBatch.from_pydict({"text": texts}))]
    assert len(parts) > 2 and [t for part in parts for t in part.to_pylist()] == texts
    for part in parts:
        found = language_model.Words(part, vocabulary)
        for text, start, end in zip(part.to_pylist(), found.edges, found.edges[1:]):
            at, expected = found.at[start:end], language_model.tokens(text)
            assert found.symbols[at].tolist() == [vocabulary.symbol(w) for w in expected]
            assert np.allclose(found.base[at], [math.log10(words[w] + 0.5) if w in words else 0 for w in expected])
