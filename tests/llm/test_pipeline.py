"""The corpus stages end to end on built rows; toxic phrases and benchmark items are made up for the test."""

from __future__ import annotations

import random


import corpus_pipeline


def test_stages_drop_what_they_should(spark, scratch):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9))) for _ in range(3000)]
    text = lambda n=120: " ".join(draw.choice(words) for _ in range(n))
    insults = ["scoundrelish", "blockheaded", "nincompoop"]
    toxic = lambda: " ".join(w if i % 9 else draw.choice(insults) for i, w in enumerate(text().split()))
    rows = [(i, toxic() if i % 5 == 0 else text(), f"s{i % 4}", "en") for i in range(600)]
    item = text(40)
    rows += [(1001, rows[1][1], "s1", "en"), (1002, text(60) + " " + item, "s2", "en")]
    schema = "doc_id long, text string, source string, lang string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "source", "lang"]
        kept.append({r["doc_id"] for r in docs.collect()})
    clean = {i for i in range(600) if i % 5}
    assert len(kept[0] & clean) > 0.97 * len(clean) and len(kept[0] - clean - {1001, 1002}) < 6
    assert kept[0] - kept[1] == {1001} and kept[1] - kept[2] == {1002}
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {r["doc_id"] for r in tokens.collect()} <= kept[2]


def test_other_columns_come_through(spark, scratch):
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "never found " * 20)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(7.5, i, None if i == 3 else f"plain text {i}", "x", None) for i in range(40)] + [(1.5, None, "", "y", "s")]
    docs = spark.createDataFrame(rows, "score double, doc_id long, text string, contamination string, source string")
    for _, stage in (corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[2]):
        kept = stage(spark, docs, scratch)
        assert kept.schema == docs.schema
        assert set(map(tuple, kept.collect())) == set(rows)
        assert stage(spark, docs.limit(0), scratch).count() == 0
