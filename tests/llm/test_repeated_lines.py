"""Removal of repeated line runs against a brute-force search."""

from __future__ import annotations

import random

from plumbline.llm.repeated_lines import drop_repeated_lines


def brute_force(texts: list[str | None], least_words: int) -> list[str | None]:
    """Marks every run of enough words that stands earlier, too, line by line."""
    docs = [[(i, line) for i, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    seen: set[tuple[str, ...]] = set()
    gone: set[tuple[int, int]] = set()
    for row, lines in enumerate(docs):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(line.split()) for line in run) >= least_words:
                    if run in seen:
                        gone |= {(row, i) for i, _ in lines[start:end]}
                    seen.add(run)
    out = []
    for row, text in enumerate(texts):
        kept = [line for i, line in enumerate((text or "").split("\n")) if (row, i) not in gone]
        out.append(None if text is None else "\n".join(kept))
    return out


def cleaned(spark, texts, least_words):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = drop_repeated_lines(docs, least_words=least_words).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_same_as_brute_force(spark):
    # Few different lines, so that runs repeat across and within texts.
    draw = random.Random(5)
    lines = ["a b c", "d e", "f", "g h i j k", "", "  ", "l m n o p q r"]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randrange(0, 14))) for _ in range(60)]
    texts += [None, "", "\n\n", texts[3], texts[3], "x\n" * 40, "x\n" * 40]
    for least_words in (1, 6, 11):
        assert cleaned(spark, texts, least_words) == brute_force(texts, least_words)


def test_long_passage_goes_and_short_lines_stay(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"first\n{passage}\nshared end", f"second\n\n{passage}\nother", "shared end", "shared end"]
    assert cleaned(spark, texts, 50) == [texts[0], "second\n\nother", "shared end", "shared end"]


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([], "row long, line string, text string, removed int")
    out = drop_repeated_lines(docs)
    assert out.columns == ["row", "line", "text", "removed", "removed_lines"] and out.count() == 0
