"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from plumbline.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: list[str | None]) -> set[tuple]:
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(text or "" for text in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    close = {word: [other for other in counts if near(word, other)] for word in counts}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(close[word]), counts.get(form[word])))
    return rows


def made_up_texts() -> list[str | None]:
    draw = random.Random(1)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(5, 8))) for _ in range(150)]
    texts = [f"{word} " * draw.choice([4, 5, 26, 130, 700]) for word in words]
    return [*texts, None, "", "Äpfel-Bäume, ÄPFELBÄUME " * 6, "letter letters lettes " * 7, "aabbaa abbaa aabbaaa " * 5, "ß" * 300 + " ", ("y" * 3000 + " ") * 5]


def test_variants_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string").repartition(3)
    want = expected(texts)
    assert sum(row[1] is not None for row in want) > 20
    assert any(row[1] and row[1] != row[2] for row in want)
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect()), key=str) == sorted(want, key=str)
    # A vocabulary of several passes gives the same.
    monkeypatch.setattr(spelling, "PASS_WORDS", 40)
    assert set(map(tuple, spelling.spelling_variants(docs).collect())) == want


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("rare words only",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
