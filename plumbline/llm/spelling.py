"""Rare spellings grouped under the frequent words that they are one character away from.

Every word's neighbours are generated instead of compared: the word without one
letter, and the word with one letter replaced. Almost none of them are words, so
each is first looked up in a Bloom filter of the words of its length, which every
executor holds. Only what passes goes through a shuffle and is joined with the
vocabulary itself, which removes the filter's mistakes. The filters of one pass
hold at most ``PASS_WORDS`` words; a larger vocabulary takes several passes.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.storage import stored

MIN_CHARS = 6
MIN_COUNT = 5
# A word's form is at least this many times as frequent.
FORM_RATIO = 5
WORD = re.compile(rf"[a-zÀ-ÿ]{{{MIN_CHARS},}}")
# Words in the filters that are broadcast at once: 24 bits each, 48 MB.
PASS_WORDS = 1 << 24
FILTER_BITS = 24
# Letters that a worker looks at in one step, and different words it counts before handing them on.
STEP_LETTERS = 1 << 17
COUNTED_WORDS = 200_000
# Any odd number serves as the base of the hash, and any fixed numbers as its letters' values.
BASE = 0x9E3779B97F4A7C15
LETTER_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, "uint64")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of the vocabulary: runs of Latin letters, with A to Z in lower case, that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes change the case of A to Z alone.
                found.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


@functools.lru_cache(maxsize=64)
def powers(length: int) -> np.ndarray:
    """Powers of the hash base, one for each place of a word."""
    return np.cumprod(np.array([1, *[BASE] * (length - 1)], "uint64"), dtype="uint64")


def letters_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length in ``words``, and their letters as a matrix; a few words at a time."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        rows = max(1, STEP_LETTERS // length)
        for start in range(0, len(places), rows):
            some = places[start : start + rows]
            text = "".join(words[i] for i in some).encode("latin-1")
            yield some, np.frombuffer(text, "u1").reshape(len(some), length)


def places_and_marks(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of a filter that each hash belongs to, and the four bits it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    one, marks = np.uint64(1), np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        marks |= one << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(blocks), marks


def length_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length, made in tasks and merged by Spark."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    blocks = {length: math.ceil(count * FILTER_BITS / 64) for length, count in sizes.items()}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in letters_by_length(batch.column(0).to_pylist()):
                length = letters.shape[1]
                block, marks = places_and_marks((LETTER_VALUES[letters] * powers(length)).sum(1, dtype="uint64"), blocks[length])
                columns = [np.full(len(block), length, "int32"), block.astype("int64"), marks.view("int64")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["length", "block", "marks"])

    marked = words.select("word").mapInArrow(mark, "length int, block long, marks long")
    merged = marked.groupBy("length", "block").agg(F.bit_or("marks").alias("marks")).toArrow()
    length, block, marks = (merged.column(name).to_numpy() for name in ("length", "block", "marks"))
    filters = {size: np.zeros(count, "uint64") for size, count in blocks.items()}
    for size, bits in filters.items():
        bits[block[length == size]] = marks[length == size].view("uint64")
    return filters


def probe(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int | None]]:
    """Row, place and new letter of each edit that may be a word; no letter stands for a deletion."""
    length = letters.shape[1]
    power = powers(length)
    values = LETTER_VALUES[letters]
    terms = values * power
    whole = terms.sum(1, dtype="uint64")[:, None]

    def passing(hashes: np.ndarray, bits: np.ndarray, sensible: np.ndarray) -> Iterator[tuple[int, int]]:
        block, marks = places_and_marks(hashes, len(bits))
        return zip(*(found.tolist() for found in np.nonzero(((bits[block] & marks) == marks) & sensible)))

    if length - 1 in filters:
        # Letters before the deleted one keep their places, those after it move up by one.
        moved = values[:, 1:] * power[:-1]
        after = np.zeros_like(terms)
        after[:, :-1] = np.cumsum(moved[:, ::-1], 1, dtype="uint64")[:, ::-1]
        before = np.cumsum(terms, 1, dtype="uint64") - terms
        # Either of two equal neighbours leaves the same word.
        differs = np.ones(letters.shape, bool)
        differs[:, 1:] = letters[:, 1:] != letters[:, :-1]
        for row, place in passing(before + after, filters[length - 1], differs):
            yield row, place, None
    if length in filters:
        for letter in alphabet:
            hashes = whole - terms + LETTER_VALUES[letter] * power
            for row, place in passing(hashes, filters[length], letters != letter):
                yield row, place, int(letter)


def near_words(vocabulary: DataFrame, size: int) -> DataFrame:
    """``word, n, near, near_n`` of all words, each with every word one inserted, deleted or replaced letter away.

    ``vocabulary`` is a stored table ``word, n`` with ``size`` rows.
    """
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct()
    # At most the 90 letters that words are made of.
    alphabet = np.array([ord(r["letter"]) for r in letters.collect()], "u1")
    passes = max(1, math.ceil(size / PASS_WORDS))
    found = None
    for number in range(passes):
        known = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == number)
        filters = vocabulary.sparkSession.sparkContext.broadcast(length_filters(known))

        def edits(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
                for places, some in letters_by_length(words):
                    rows = []
                    for row, at, letter in probe(some, alphabet, filters.value):
                        word = words[places[row]]
                        near = word[:at] + ("" if letter is None else chr(letter)) + word[at + 1 :]
                        rows.append((word, counts[places[row]], near, letter is None))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["word", "n", "near", "shorter"])

        # Few bytes mean much work here, so the number of parts follows the words.
        parts = vocabulary.repartition(1 + size // 5000, "word")
        probed = parts.mapInArrow(edits, "word string, n long, near string, shorter boolean")
        pairs = probed.join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        found = pairs if found is None else found.unionByName(pairs)
    # Replacements are found from both words, deletions from the longer one only.
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))
    return found.select(F.inline(both))


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of the vocabulary.

    ``form`` is the most frequent word one letter away (of equal ones the first
    in code-point order) if it is at least ``FORM_RATIO`` times as frequent,
    else NULL; ``root`` is where the chain of forms ends. NULL and empty texts
    have no words, repeated rows count each time, other columns play no part,
    and an empty table has no words.
    """
    vocabulary = stored(word_counts(docs, text_col), "vocabulary")
    size = vocabulary.count()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary, size).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= FORM_RATIO * F.col("n")
    words = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    # A chain's counts grow by the ratio at each step, which bounds its length; every round doubles the steps taken.
    most = words.agg(F.max("form_n")).first()[0] or 0
    steps = math.ceil(math.log(max(most / MIN_COUNT, 1), FORM_RATIO)) + 1
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        roots = stored(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
