"""Held-out accuracy of the classifiers, and their parts on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from plumbline.llm.labelled import in_fold
from plumbline.llm.quality_classifier import isotonic_curve, quality_scores
from plumbline.llm.quality_rules import apply_quality_rules, train_forest
from plumbline.llm.text_stats import COUNTS, text_row
from plumbline.llm.toxicity import toxic_stems, toxicity, toxicity_scores, train_toxicity

from conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet")) for name in ("documents", "labels")]


def held_out_accuracy(scored, labels, label, held_out, threshold=0.3):
    rows = scored.join(labels, "doc_id").where(held_out).select("score", label).collect()
    hit = np.array([r["score"] >= threshold for r in rows])
    true = np.array([r[label] == 1 for r in rows])
    return (hit & true).sum() / true.sum(), (~hit & ~true).sum() / (~true).sum()


def test_toxicity_of_unseen_documents(tables):
    docs, labels = tables
    held_out = in_fold("doc_id", 4, 2)
    found, spared = held_out_accuracy(toxicity(docs, labels.where(~held_out)), labels, "toxic", held_out)
    assert found > 0.65 and spared > 0.93


def test_short_words_mark_toxic_texts():
    """The insult "zog" is made up for the test."""
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choices("abcdefghi", k=draw.randrange(2, 8))) for _ in range(60))
    texts = [prose() + (" zog " + prose() + " you zog" if i % 4 == 0 else "") for i in range(1200)]
    labels = [int(i % 4 == 0) for i in range(1200)]
    assert b"zog" in toxic_stems([t for t, x in zip(texts, labels) if x], [t for t, x in zip(texts, labels) if not x])
    scores = toxicity_scores(texts[800:], train_toxicity(texts[:800], labels[:800]))
    assert ((scores >= 0.3) == np.array(labels[800:])).mean() > 0.95


def test_quality_of_unseen_documents(tables):
    docs, labels = tables
    held_out = in_fold("doc_id", 5, 0)
    kept, dropped = held_out_accuracy(quality_scores(docs, labels.where(~held_out)), labels, "quality", held_out)
    assert kept > 0.98 and dropped > 0.95
    rules = apply_quality_rules(docs, labels.where(~held_out)).selectExpr("doc_id", "rules.score")
    kept, dropped = held_out_accuracy(rules, labels, "quality", held_out)
    assert kept > 0.98 and dropped > 0.95


def test_isotonic_curve_pools_violators():
    levels, shares = isotonic_curve(np.array([1.0, 2, 3, 4, 4]), np.array([0.0, 1, 0, 1, 1]))
    assert levels.tolist() == [1, 2, 3, 4]
    assert (np.diff(shares) >= 0).all() and shares[1] == shares[2] and shares[0] < shares[1] < shares[3]


def test_forest_is_monotone_where_asked():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(4000, 3))
    labels = (np.sin(3 * x[:, 0]) + x[:, 1] + draw.normal(size=4000) > 0).astype(float)
    forest = train_forest(x, labels, np.array([1, 0, -1]))
    line = np.linspace(-3, 3, 200)
    for feature, slope in ((0, 1), (2, -1)):
        for row in x[:50]:
            walk = np.tile(row, (200, 1))
            walk[:, feature] = line
            assert (np.diff(forest.margins(walk)) * slope >= -1e-9).all()
    assert ((forest.scores(x) > 0.5) == labels).mean() > 0.7


def test_counts_of_a_text():
    text = "a b c\n\na b c\n \ndé #$ a b c\nx"
    counts = dict(zip(COUNTS, text_row(text)[0]))
    assert counts == {"n_words": 12, "word_chars": 14, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 9}
    assert dict(zip(COUNTS, text_row("a a a a")[0]))["n_repeat_words"] == 4
    assert text_row(None) == text_row(" \n") and sum(text_row("")[0]) == 0


def test_without_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (2, "w " * 60, 7)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r["score"] for r in toxicity(docs, labels).collect()} == {0.0}
    assert {r["score"] for r in quality_scores(docs, labels).collect()} == {0.5}
    assert [r["rules"]["kept"] for r in apply_quality_rules(docs, labels).collect()] == [False, False, False]
    one = spark.createDataFrame([(2, 1, 1)], labels.schema)
    for scored in (toxicity(docs, one), quality_scores(docs, one), apply_quality_rules(docs, one)):
        assert scored.count() == 3 and scored.limit(0).count() == 0


