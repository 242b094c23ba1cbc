"""SentencePiece encoding and token alignment, against the libraries.  All texts
are made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sparkscrub.llm import alignment, sentence_pieces
from sparkscrub.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
LETTERS = [*"aeinrstTh  \n\t'ñé9!.▁A", "́", "ﬁ", "①", "　", "日本", "🦄", "が", "ｶﾞ", "\x00", "\r", "½", "​", "\xa0", "<s>", "<|endoftext|>", " the", "\x1c"]
ODD = [None, "", "  \n ", "a", "ñ 日本 😀 \x85", "<|endoftext|>x</s>", "x" * 5000, "ab, ab. " * 40_000, "▁ab", "\nab"]


def made_up(rng: random.Random, longest: int = 40) -> str:
    return "".join(rng.choice(LETTERS) for _ in range(rng.randrange(longest)))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, a row without an id, clashing column names."""
    rows = [(k, t, "x", 1, 2) for k, t in enumerate(ODD)] + [(0, None, "x", 1, 2), (None, "sin id", None, None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row int, a int")


def variant(rule: str | None, squeeze: bool, prefix: bool) -> bytes:
    """The model with other normalisation rules."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format

    spec = format.ModelProto()
    with open(MODEL, "rb") as fh:
        spec.ParseFromString(fh.read())
    if rule:
        rules = format.ModelProto()
        rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces, spec.normalizer_spec.add_dummy_prefix = squeeze, prefix
    return spec.SerializeToString()


@pytest.mark.parametrize("rule,squeeze,prefix", [(None, False, True), (None, True, True), ("nmt_nfkc", False, True), ("nmt_nfkc", True, True), ("nfkc_cf", True, False)])
def test_pieces_and_spans_equal_the_library(rule, squeeze, prefix):
    import sentencepiece

    model = variant(rule, squeeze, prefix)
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.SentencePieces(model)
    rng = random.Random(4)
    for _ in range(400):
        text = made_up(rng)
        expected = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert [(i, *span) for ids, spans in codec.encode_parts(text) for i, span in zip(ids.tolist(), spans.tolist())] == expected
        ids = [p[0] for p in expected]
        assert codec.decode(ids) == library.decode(ids)
        ids = [rng.randrange(rng.choice([260, 32_000])) for _ in range(8)]
        assert codec.decode(ids) == library.decode(ids)


def test_long_texts_are_normalised_in_parts(monkeypatch):
    with open(MODEL, "rb") as fh:
        codec = sentence_pieces.SentencePieces(fh.read())
    text = "un día  más, ▁ 日本 y ya. " * 30
    whole = [row for ids, spans in codec.encode_parts(text) for row in zip(ids.tolist(), spans.tolist())]
    monkeypatch.setattr(sentence_pieces, "PART_CHARS", 7)
    parts = list(codec.encode_parts(text))
    assert len(parts) > 20 and [row for ids, spans in parts for row in zip(ids.tolist(), spans.tolist())] == whole


def test_new_words_of_several_texts_are_merged_together(monkeypatch):
    import sentencepiece

    with open(MODEL, "rb") as fh:
        model = fh.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.SentencePieces(model)
    monkeypatch.setattr(codec, "merged", None)  # merges one word
    texts = ["Un día xqzzk", "", "a", "dos  días, aaaaaaa y thonthereing", "xqzzk"] * 3
    ids = lambda parts: [i for found, _ in parts for i in found.tolist()]
    assert list(map(ids, codec.encode_texts(texts))) == library.encode(texts)
    monkeypatch.setattr(sentence_pieces, "PART_CHARS", 20)
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 2)
    assert list(map(ids, codec.encode_texts(texts))) == library.encode(texts)


def test_encoded_documents(spark, odd):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = sentence_pieces.encode_pieces(odd, MODEL).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        text = ODD[r.doc_id] or "" if r.doc_id is not None else "sin id"
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert r.ids == ids and r.n_tokens == len(ids) and (r.begins[-1], r.ends[-1]) == (len(text.encode()),) * 2
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    short = sentence_pieces.encode_pieces(odd, MODEL, with_pieces=False)
    assert "ids" not in short.columns and sorted(r.spans_sha256 for r in short.collect()) == sorted(r.spans_sha256 for r in rows)
    assert sentence_pieces.encode_pieces(odd.where("false"), MODEL).count() == 0


class Plain:
    """Alignment straight from the definition, over whole texts."""

    def __init__(self):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.entries = {i: bytes(letters.get(c, 0) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}

    def ranges(self, tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    def align(self, text: str | None) -> tuple[str, list[tuple[int, int]], int, int, int]:
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        a = [(i, self.entries[i]) for i in self.a.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in self.b.encode(text or "")]
        if not text or any(b"".join(t[1] for t in side) != (" " + text).encode() for side in (a, b)):
            return "", [], 0, 0, 0
        a, b = self.ranges(a), self.ranges(b)
        ends = sorted({t[2] for t in a} & {t[2] for t in b})
        inside = lambda side, start, end: ",".join(str(i) for i, _, e in side if start < e <= end)
        groups = [f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if max(s, s2) < min(e, e2)]
        return ";".join(groups), links, len(a), len(b), len(groups)


def test_alignment_equals_the_definition(spark):
    rng, plain = random.Random(5), Plain()
    texts = [made_up(rng, 30) for _ in range(500)] + [t for t in ODD if t is None or len(t) < 100] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    expected = {k: plain.align(t) for k, t in enumerate(texts)}
    counts = Counter(link for _, links, *_ in expected.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for r in alignment.align_texts(docs, VOCABULARY, MODEL, "k").collect():
        groups, links, *numbers = expected[r.k]
        assert (r.groups, [r.n_a, r.n_b, r.n_groups], r.n_links) == (groups, numbers, len(links))
        assert Counter(links) == {(a, b): n for a, b, n in zip(r.a, r.b, r.times)}
        assert len(r.group_ends) == r.n_groups and (not groups or r.group_ends[-1] == len(texts[r.k].encode()))
    for r in alignment.alignment_scores(docs, VOCABULARY, MODEL, "k").collect():
        groups, links, *_ = expected[r.k]
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_alignment_asks_the_tokenizers_for_ids_only():
    """Offsets take longer to get than the ids themselves."""
    with open(VOCABULARY, encoding="utf-8") as vocabulary, open(MODEL, "rb") as model:
        aligner = alignment.Aligner(vocabulary.read(), model.read())
    a, b, plain = aligner.a, aligner.b, Plain()
    aligner.a = SimpleNamespace(encode=lambda text, add_special_tokens: SimpleNamespace(ids=a.encode(text, add_special_tokens=add_special_tokens).ids))
    aligner.b = SimpleNamespace(encode=lambda text: b.encode(text))
    for text in ("un día 日本 🦄, y ya.\nab", "x"):
        groups, links, *numbers = plain.align(text)
        parts = list(zip(*aligner.align(text)))
        assert "".join(parts[0]) == groups + ";" and [sum(n) for n in parts[3:]] == numbers and len(b"".join(parts[1])) == 8 * len(links)


def test_alignment_scores_without_a_broadcast(odd, monkeypatch):
    small = alignment.alignment_scores(odd, VOCABULARY, MODEL)
    assert small.count() == len(ODD) + 2
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    order = lambda df: sorted(map(str, df.collect()))
    assert order(alignment.alignment_scores(odd, VOCABULARY, MODEL)) == order(small)
    assert alignment.alignment_scores(odd.where(F.lit(False)), VOCABULARY, MODEL).count() == 0
