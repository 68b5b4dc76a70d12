"""The mix of sources: targets, budget and whole documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from plumbline.llm.mixing import mix_documents, mixed_words


def targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Shares the budget by weight, again and again for what passes a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, out, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = (budget - sum(out.values())) / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        out |= {s: most * sizes[s] for s in full} if full else {s: level * weight[s] for s in free}
        free = free - full if full else set()
    return out


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(3000):
        source = draw.choice(["big"] * 12 + ["é", "small", "tiny", None, ""])
        rows.append((i, source, None if i % 97 == 0 else "w " * draw.randrange(0, 60)))
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_targets_and_taken_words(docs):
    rows = mixed_words(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    want = targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
    for s, target in want.items():
        assert abs(taken[s] - target) <= 120, s  # two documents
    assert sum(taken.values()) <= 1.5 * sum(sizes.values()) + 1
    assert sorted(rows) == sorted(mixed_words(docs.repartition(5)).collect())


def test_documents_are_repeated_as_planned(docs):
    taken = {r["doc_id"]: r["taken"] for r in mixed_words(docs).collect()}
    words = defaultdict(int)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r["doc_id"]] += len((r["text"] or "").split())
    assert {i: words[i] for i in taken} == taken


def test_odd_tables(spark, docs):
    assert mixed_words(docs.limit(0)).count() == 0 and mix_documents(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert [r["taken"] for r in mixed_words(blank).collect()] == [0, 0]
    clash = docs.selectExpr("doc_id", "source", "text", "1 as size", "2 as place", "3 as of")
    assert mix_documents(clash).columns == clash.columns and mix_documents(clash).count() == mix_documents(docs).count()
