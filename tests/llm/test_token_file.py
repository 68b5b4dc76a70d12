"""Token files: exact round trip, random access and document places."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from plumbline.llm.token_file import decode_levels, encode_levels, token_at, token_documents, write_token_file

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_levels_round_trip():
    draw = random.Random(1)
    for ids in ([], [0], [draw.choice([3, 255, 256, 50_000, 70_000, 2**32 - 1]) for _ in range(3000)]):
        levels = encode_levels(np.array(ids, "<u4"))
        assert decode_levels(levels).tolist() == ids
        assert [token_at(levels, i) for i in range(len(ids))] == ids


def test_documents_read_back(spark, scratch):
    texts = ["b a", None, "", "same", "same", "x " * 50_000, "naïve text, here."]
    docs = spark.createDataFrame([(9 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    write_token_file(docs.repartition(3), f"{scratch}/tokens", FILE)
    plain, start, want = Tokenizer.from_file(FILE), 0, []
    for doc_id, text in sorted((9 - i, t or "") for i, t in enumerate(texts)):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_documents(spark, f"{scratch}/tokens").collect())) == want


def test_odd_tables(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (None, None)], "doc_id long, text string")
    write_token_file(docs, f"{scratch}/ties", FILE)
    rows = token_documents(spark, f"{scratch}/ties").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 1, 1]
    assert [r["start"] for r in rows] == list(np.cumsum([0] + [r["n_tokens"] for r in rows[:-1]]))
    write_token_file(docs.limit(0), f"{scratch}/empty", FILE)
    assert token_documents(spark, f"{scratch}/empty").count() == 0
