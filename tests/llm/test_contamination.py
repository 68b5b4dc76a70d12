"""Benchmark passages in documents against a search of every place."""

from __future__ import annotations

import random

from plumbline.llm import contamination
from plumbline.llm.contamination import Benchmark, find_contamination, is_contaminated, search_shard
from plumbline.llm.text_stats import plain_words


def brute_force(docs, items, window):
    out = []
    for words in docs:
        hit, found, starts = [False] * len(words), set(), set()
        for name, text in items:
            test = plain_words(text)
            for start in range(max(1, len(test) - window + 1) if test else 0):
                part = test[start : start + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        found.add(name)
                        starts.add(at)
                        hit[at : at + len(part)] = [True] * len(part)
        runs = {tuple(t[i:j]) for t in (plain_words(text) for _, text in items) for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        matches = [(i - j, i) for i in starts for j in range(i + 1, len(words) + 1) if all(hit[i:j]) and tuple(words[i:j]) in runs]
        less, start = min(matches, default=(0, 0))
        out.append((hit, found, start, -less))
    return out


def test_search_finds_every_window():
    draw = random.Random(3)
    for _ in range(150):
        letters = "abcde"[: draw.randrange(2, 6)]
        items = [(str(i), " ".join(draw.choice(letters) for _ in range(draw.randrange(0, 9)))) for i in range(6)]
        docs = [[draw.choice(letters + "z").encode() for _ in range(draw.randrange(0, 40))] for _ in range(6)]
        window = draw.randrange(1, 5)
        got = search_shard(docs, Benchmark(items, window))
        assert [(covered.tolist(), *more) for covered, *more in got] == brute_force(docs, items, window)


def rows_of(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, tests).withColumn("bad", is_contaminated()).orderBy("doc_id")
    return [(r["contamination"], r["bad"]) for r in found.collect()]


def test_matches_in_tables(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [f"Before. {passage.upper()}! after", "x " * 700 + passage, "short item, no more", None, "", "w0 w1 w2"]
    items = [(10, passage), (9, "Short-item"), (None, None), (3, "..."), (9, "no more")]
    for block_chars in (contamination.BLOCK_CHARS, 40):  # at once, and in blocks
        monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
        got = rows_of(spark, texts, items)
        assert [(x["n_words"], x["n_hit"], x["items"], bad) for x, bad in got] == [
            (32, 30, ["10"], True), (730, 30, ["10"], False), (4, 4, ["9"], True), (0, 0, [], False), (0, 0, [], False), (3, 0, [], False),
        ]
        assert (got[1][0]["match_start"], got[1][0]["match_words"]) == (700, 30)


def test_longest_match_among_items_with_one_beginning(spark):
    start = " ".join(f"w{i}" for i in range(13))
    ends = [" ".join(f"{c}{i}" for i in range(20)) for c in "abc"]
    found, _ = rows_of(spark, [f"x {start} y {start} {ends[1]} {ends[0]}"], [(i, f"{start} {end}") for i, end in enumerate(ends)])[0]
    assert (found["match_start"], found["match_words"]) == (15, 33)


def test_empty_tables(spark):
    assert rows_of(spark, [], [(1, "a")]) == []
    assert [x["n_hit"] for x, _ in rows_of(spark, ["a b"], [])] == [0]
