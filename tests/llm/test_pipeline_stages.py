"""The stages of the corpus pipeline on small rows, all made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sparkscrub.llm import common, quality
from sparkscrub.llm.line_templates import drop_recurring_lines
from sparkscrub.session import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["casa", "perro", "azul", "norte", "lento", "mesa"]) + str(rng.randrange(1000)) for _ in range(n))


@pytest.mark.parametrize("limit", [common.BROADCAST_ROWS, 0])
def test_one_row_of_each_group_stays(spark, monkeypatch, limit):
    monkeypatch.setattr(common, "BROADCAST_ROWS", limit)
    texts = [(7, prose(1, 200)), (7, prose(1, 200)), (3, prose(1, 200) + "."), (None, prose(1, 200)), (None, prose(2, 50)), (None, prose(2, 50)), (9, prose(3, 50)), (10, None), (11, "")]
    docs = saved(spark.createDataFrame([(k, t, "es", "web", 1) for k, t in texts], SCHEMA), "docs")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(3, prose(1, 200) + "."), (0, prose(2, 50)), (9, prose(3, 50)), (10, "")])


def test_names_of_other_columns_do_not_matter(spark):
    passage = prose(8, 60)
    rows = [(k, f"{prose(20 + k, 40)}\n{passage}", 1, 2, 3, 4) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `__n` int, `a.b` int, `__lines` int, row int")
    dropped = drop_recurring_lines(docs)
    assert dropped.columns == [*docs.columns, "dropped_lines"]
    assert all(r.dropped_lines == [1] and tuple(r)[2:6] == (1, 2, 3, 4) for r in dropped.collect())
    good = quality.keep_good(docs, quality.RuleModel(1.0, ()), 0.5)
    assert good.schema == docs.schema and good.count() == 5
    assert quality.keep_good(docs, quality.RuleModel(-1.0, ()), 0.5).count() == 0
