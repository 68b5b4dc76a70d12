"""Byte-pair encoding against the tokenizers library, with texts cut at every kind of place."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from plumbline.llm import bpe
from plumbline.llm.queries import document_encodings

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(FILE)
SIGNS = [" ", " ", "\n", "\t", "a", "word", "é", "12", "'s", "!", ",", " ", "　", "字", "\r", "<|endoftext|>", "\x1c", "\x85", "  ", "ab" * 9, "\n\n"]


def cut_and_joined(pairs: bpe.BytePairs, text: str, size: int) -> list[int]:
    parts = pairs.cut(text, size)
    assert "".join(part for _, part in parts) == text
    assert all(len(part) <= size for _, part in parts)
    ids, runs = [], {}
    for number, (run, part) in enumerate(parts):
        runs.setdefault(("whole", number) if run is None else run, []).append(part)
    for run, cut in runs.items():
        ids += pairs.encode(cut[0]).tolist() if isinstance(run, tuple) else pairs.join_all([pairs.encode_unsplit(part.encode()) for part in cut])
    return ids


def test_cut_texts_give_the_tokenizers_ids():
    draw, pairs = random.Random(2), bpe.BytePairs(FILE)
    texts = ["".join(draw.choice(SIGNS) for _ in range(draw.randrange(0, 60))) for _ in range(2000)]
    for text, found in zip(texts, PLAIN.encode_batch(texts, add_special_tokens=False)):
        assert pairs.encode(text).tolist() == found.ids
        assert cut_and_joined(pairs, text, 16) == found.ids
        assert pairs.decode(found.ids) == PLAIN.decode(found.ids, skip_special_tokens=False)


def test_unsplit_runs_join_exactly():
    draw, pairs = random.Random(3), bpe.BytePairs(FILE)
    for letters in ("a", "ab", "the", "abcdefghij", "éa", "字符", " ", "=-"):
        for length in (40, 700, 5000):
            text = "".join(draw.choice(letters) for _ in range(length))
            assert cut_and_joined(pairs, text, 37) == PLAIN.encode(text, add_special_tokens=False).ids


def test_damaged_ids_decode_like_the_tokenizer():
    pairs, draw = bpe.BytePairs(FILE), random.Random(4)
    for _ in range(300):
        ids = [draw.choice([draw.randrange(50257), draw.randrange(94, 256)]) for _ in range(draw.randrange(9))]
        assert pairs.decode(ids) == PLAIN.decode(ids, skip_special_tokens=False)


def test_other_tokenizers_are_refused():
    with pytest.raises((ValueError, KeyError)):
        bpe.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_texts_of_every_length(spark):
    run = "".join(random.Random(5).choice("abcde") for _ in range(3 * bpe.PART_CHARS))
    texts = ["some words", None, "", "same", "same", "plain words " * 9000, run, f"\n\n{run} end", "字" * (bpe.PART_CHARS + 1)]
    docs = spark.createDataFrame([(i // 2, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, token_ids int")
    coded = bpe.encode_texts(docs, FILE)
    assert coded.columns == ["doc_id", "text", "token_ids", "token_ids_"]
    rows = bpe.decode_ids(coded, FILE, "token_ids_").collect()
    want = sorted((i // 2, text, PLAIN.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts) if text)
    assert sorted((r["doc_id"], r["text"], r["token_ids_"]) for r in rows if r["text"]) == want
    assert all(r["decoded"] == (r["text"] or "") and r["token_ids"] == 1 for r in rows)
    assert len(rows) == len(texts)
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), FILE), FILE).count() == 0


def test_digests_of_documents(spark, scratch):
    import hashlib

    texts = ["two words", None, "x" * 100]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = []
    for i, text in enumerate(texts):
        ids = PLAIN.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        want.append((i, len(ids), *digests))
    assert sorted(map(tuple, document_encodings(spark, scratch).collect())) == want
