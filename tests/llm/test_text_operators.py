"""Training-data operators on small rows.  All texts are made up here."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkscrub.llm import bpe, chat, decontaminate, licenses, line_templates, near_copies, simhash, sketch

WORDS = "casa perro azul norte lento mesa rojo tren luna papel sol agua fuego viento nube río".split()
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", "  \n ", "a", "ñ 日本 😀 \x85", "<|endoftext|>x<|endoftext|>", "x" * 5000, "ab " * 40_000]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.choice(WORDS)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, a row without an id, clashing column names."""
    rows = [(k, t, "x", 1) for k, t in enumerate(ODD)] + [(0, None, "x", 1), (None, "sin id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int")


def test_bpe_equals_the_tokenizers_library(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rows = bpe.encode_documents(odd, VOCABULARY).collect()
    assert len(rows) == len(ODD) + 2 and all(r.round_trip for r in rows)
    for r in rows:
        if r.doc_id is not None:
            assert r.ids == library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
    with open(VOCABULARY, encoding="utf-8") as fh:
        codec = bpe.ByteBpe(json.load(fh))
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("aeinrst  \n'ñé9!") for _ in range(rng.randrange(60)))
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_bpe_with_a_full_table_of_pairs(monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as fh:
        codec = bpe.ByteBpe(json.load(fh))
    expected = codec.encode(prose(5, 200))
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 3)
    codec.words.clear()
    codec.compatible.clear()
    assert codec.encode(prose(5, 200)) == expected and len(codec.compatible) <= 3


def test_benchmark_items_with_text_ids(spark):
    items = spark.createDataFrame([("q-1", prose(61, 20)), (None, prose(62, 20))], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"x {prose(61, 20)} y"), (2, "otro")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in decontaminate.leaks(docs, items).collect()] == [(1, "q-1", 0)]
    assert [r.doc_id for r in decontaminate.without_leaks(docs, items).collect()] == [2]


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits between the pattern and any stretch of the text."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(400):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(100)))
        assert decontaminate.best_match(decontaminate.letter_masks(pattern), len(pattern), text)[0] == edit_distance(pattern, text)


def test_leaks_with_edits(spark, odd):
    item = prose(3, 12)
    edited = item[:20] + "Q" + item[21:60] + item[62:]
    docs = spark.createDataFrame([(1, prose(4, 50) + " " + item.upper() + " fin"), (2, "x " + edited), (3, prose(5, 60)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "corto"), (9, None), (None, item)], "item_id long, text string")
    found = decontaminate.leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 0), (2, 7, 3)]
    assert [r.doc_id for r in decontaminate.without_leaks(docs, items).orderBy("doc_id").collect()] == [3, 4]
    assert decontaminate.without_leaks(odd, items.limit(0)).count() == odd.count()


def test_simhash_groups(spark, odd):
    base = prose(6, 300)
    texts = [base, base, base.replace("casa", "CASA"), base + " final", prose(7, 300), "", None, "uno dos"]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string")).collect()
    fps = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for k, t in enumerate(texts, 10):
        assert fps[k] == simhash.fingerprint(t or "", 4)
    group = {k: k for k in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group and group[13] == 10 and fps[15] == 0
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_trie_join_finds_every_pair(spark):
    rng = np.random.default_rng(0)
    fps = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    near = [int(f) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), False)) for f in fps for _ in range(8)]
    fps = np.unique(np.r_[fps, np.array(near, np.uint64)])
    found = {(int(a), int(b)) for x, y in simhash.trie_pairs(fps, np.array([0, len(fps)]), 4) for a, b in zip(x, y)}
    close = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(close)) if a < b}


def test_recurring_lines(spark, odd):
    passage = prose(8, 60)
    own = [prose(100 + k, 80) for k in range(6)]
    texts = [f"{own[k]}\n{passage}\nPedido {k} de {k + 5} piezas para la sala norte" for k in range(5)]
    copy = "\n".join(prose(200 + k, 30) for k in range(4))
    texts += [own[5], copy, copy, copy + "\nfin", copy + "\notro fin"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for k in range(5):
        assert rows[k].text == own[k] and rows[k].dropped_lines == [1, 2]
    for k in range(5, 10):  # unique text and versions of one text stay whole
        assert rows[k].text == texts[k] and rows[k].dropped_lines == []
    assert line_templates.drop_recurring_lines(odd).count() == odd.count()


def test_only_texts_that_may_have_unspaced_letters_are_searched_for_them(monkeypatch):
    text = "El niño comió piñas y después durmió la siesta junto al río, ¿no?"
    expected = text.encode().lower().split()
    assert near_copies.split_words("Un 日本 día") == ["un".encode(), "日".encode(), "本".encode(), "día".encode()]
    monkeypatch.setattr(near_copies, "UNSPACED", None)
    monkeypatch.setattr(line_templates, "UNSPACED", None)
    assert near_copies.split_words(text) == expected
    found, short = line_templates.templates(text)
    assert len(found) == 1 + line_templates.BLOCKS and not short


def test_lines_shared_by_near_copies_only_stay(spark):
    # Every copy has one more word, in one of three long lines.
    lines = [prose(300 + k, 40) for k in range(3)]
    texts = []
    for k in range(12):
        words = [line.split() for line in lines]
        words[k % 3].insert(3 * k + 2, f"nuevo{k}")
        texts.append("\n".join(map(" ".join, words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()} == dict(enumerate(texts))


def test_recurring_lines_go_from_short_documents(spark):
    passage = prose(310, 60)
    own = [prose(320 + k, 15) for k in range(6)]
    texts = [f"{o}\n{passage}" for o in own] + [passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()} == dict(enumerate([*own, ""]))


def test_rows_of_numbers_stay(spark):
    row = lambda k: " ".join(str(1000 * k + 37 * n) for n in range(6))
    texts = [f"{prose(330 + k, 30)}\n{row(k)}\nTotal {row(k + 50)}\n555 123 456 78 90 11" for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in line_templates.drop_recurring_lines(docs).collect():
        assert r.dropped_lines == [3]  # the same numbers everywhere


def test_short_and_unspaced_lines(spark):
    passage = "本网站的所有内容均受版权保护未经许可不得转载"
    texts = [f"{prose(340 + k, 30)}\nTodos los derechos reservados.\n}}\n\n" + (passage if k < 4 else "Fin" if k < 8 else "") for k in range(14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in line_templates.drop_recurring_lines(docs).collect():
        assert r.dropped_lines == ([1, 4] if r.doc_id < 4 else [1])


def test_licenses(spark, odd):
    mit = " ".join(licenses.RULES[4][1]).replace(" of this software", "\nof this software")
    texts = ["Hola.\nLicensed under the Apache License, Version 2.0.\nFin", mit, "No licence here.", licenses.RULES[4][1][1], None]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["Apache-2.0"], ["MIT"], [], [], []]
    for s in licenses.SENTENCES:
        assert any(h in s or h.upper() in s for h in licenses.HINTS), s
    assert licenses.license_scan(odd).count() == odd.count()


def test_licenses_in_wrapped_files(spark):
    import textwrap

    texts, names = [], []
    for name, sentences in licenses.RULES:
        body = textwrap.fill(" ".join(sentences), 60)
        texts += [f"The {name} terms\n\nCopyright (c) 2020 Ana\n\n{body}\n\nMore text", textwrap.indent(body, " * ")]
        names += [name, name]
    texts += ["Licensed under the GNU General Public License, version 3, or any later version.", "It is not licensed under the MIT License."]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [[n] for n in names] + [[], []]


def test_sketches(spark, odd):
    a, b = prose(9, 400), prose(10, 400)
    df = spark.createDataFrame([(a, a[: len(a) // 2] + b[len(b) // 2 :], b, " ".join(a.split()[:200]))], "a string, mixed string, b string, half string")
    for c in df.columns:
        df = sketch.with_sketch(df, F.col(c), f"s_{c}")
    s = {c: F.col(f"s_{c}") for c in ("a", "mixed", "b", "half")}
    row = df.select(
        sketch.resemblance(s["a"], s["a"]), sketch.resemblance(s["a"], s["mixed"]), sketch.resemblance(s["a"], s["b"]),
        sketch.containment(s["half"], s["a"]), sketch.distinct_shingles(sketch.merged(s["a"], s["b"])),
    ).first()
    assert row[0] == 1 and abs(row[1] - 1 / 3) < 0.2 and row[2] < 0.05 and row[3] > 0.7 and 500 < row[4] < 1200
    assert sketch.fingerprint_documents(odd).count() == odd.count()


def test_transcripts(spark, odd):
    turns = [("system", "Responde breve."), ("user", "¿Dónde está la sala?"), ("assistant", "En el piso 2.\nAl fondo."), ("user", "Gracias")]
    marked = "\n".join(f"{ {'system': 'System', 'user': 'Marta', 'assistant': 'AI'}[r]}: {t}" for r, t in turns)
    assert chat.parse_transcript(marked) == turns
    bare = "User: ¿Hay tren?\n\nSí, a las nueve.\n\nUser: Vale"  # the answer has no marker
    assert [r for r, _ in chat.parse_transcript(bare)] == ["user", "assistant", "user"]
    code = "def f():\n    a = 1\n\n    return a"
    assert chat.parse_transcript(f"User: Code?\nAssistant: Here:\n{code}\nUser: Thanks")[1] == ("assistant", f"Here:\n{code}")
    assert "< |user|>" in chat.render([("user", "<|user|>")])
    assert chat.format_chats(odd, "doc_id").count() == odd.count()


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "Red sun"), (3, " ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Q: what is 2 +\n2? Four"), (2, "tired sun, red sunset"), (3, "tired sun. A red sun.")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.leaks(docs, items).collect()) == [(1, 1, 0), (3, 2, 0)]


def test_every_item_within_budget_is_found():
    # Few different words, so that pieces of an item occur in many places.
    rng = random.Random(1)
    words = ["aba", "ab", "ba", "bab"]
    for _ in range(300):
        item = " ".join(rng.choices(words, k=20))
        budget = len(item) // decontaminate.CHARS_PER_EDIT
        copy = list(item)
        for _ in range(rng.randint(0, budget + 1)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        text = decontaminate.normalised(" ".join(rng.choices(words, k=30)) + " " + "".join(copy) + " " + " ".join(rng.choices(words, k=30)))
        best = decontaminate.best_match(decontaminate.letter_masks(item), len(item), text)[0]
        found = decontaminate.ItemFinder([(5, item)]).find(text)
        assert [(n, e) for n, e, _ in found] == ([(5, best)] if best <= budget else [])
