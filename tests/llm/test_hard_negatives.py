"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from plumbline.llm import hard_negatives as mining


def expected(rows: list[tuple]) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in {row[0]: row for row in usable if row[0] % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, other, kind in usable if i != anchor)
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [(i, -s) for s, i, kind in scored if kind != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found += [(anchor, positive_id, rank, i, -positive, s) for rank, (i, s) in enumerate(fitting[:3], 1)]
    return sorted(found)


def made_up_vectors(size: int = 600) -> list[tuple]:
    draw = random.Random(1)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(size):
        spread, length = draw.choice([0, 0.05, 1]), draw.choice([0.1, 1, 1, 30])
        rows.append((i, [length * (x + draw.gauss(0, spread)) for x in draw.choice(centres)], draw.randrange(3)))
    # Ties, short and empty vectors, and rows that take no part.
    rows += [(size + i, rows[i][1], i % 3) for i in range(20)]
    rows += [(700, [1.0, 2.0], 0), (701, [], 1), (710, [0.0] * 6, 1), (711, None, 1), (712, [1.0, None], 1), (713, [math.nan] * 6, 0), (714, [math.inf] * 6, 0), (None, [1.0] * 6, 1), (720, [1.0] * 6, None)]
    return rows


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    return sorted(map(tuple, mining.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()))


def test_every_anchor_gets_its_hardest_negatives(spark, monkeypatch):
    rows = made_up_vectors()
    want = expected(rows)
    assert len(want) > 300
    monkeypatch.setattr(mining, "STEP", 16)
    monkeypatch.setattr(mining, "GROUP_ANCHORS", 8)
    assert mined(spark, rows) == want
    monkeypatch.setattr(mining, "PASS_ANCHORS", 25)
    assert mined(spark, rows) == want


def test_walks_end_early():
    import numpy as np

    draw = np.random.default_rng(1)
    near, far = draw.normal(0, 1, (200, 16)) + 40, draw.normal(0, 1, (5000, 16)) - 40
    vectors = np.concatenate([near, far])
    group = mining.Group(np.arange(8), np.zeros(8), near[:8], np.full((8, 1), -np.inf), np.full((8, 1), np.inf), 5, True)
    compared = []
    keep = group._keep
    group._keep = lambda anchor, score, ids: (compared.append(len(score)), keep(anchor, score, ids))
    group.walk(np.arange(len(vectors)), np.zeros(len(vectors)), vectors, np.linalg.norm(vectors, axis=1))
    assert len(compared) == 1 and len(group.found[0]) == 40


def test_tables_without_anchors(spark):
    assert mined(spark, [(1, [1.0], 0), (2, [1.0], 1)]) == []
    assert mined(spark, []) == []
