"""Benchmark passages in training documents, by suffix arrays.

Each shard of the documents gets a suffix array over its words. Every suffix
of the benchmark is searched in it by bisection, which finds all places of its
first words at once. From there the longest verbatim match is looked up in the
benchmark's own sorted suffixes. Suffixes that run into a word unknown to the
benchmark before the shortest match could end are left out of the array; none of
them can match.

The documents stay where they are. Only the benchmark travels, in blocks of
bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.llm.storage import stored
from plumbline.llm.text_stats import plain_words

WINDOW_WORDS = 13
# A document is contaminated if matches cover at least one word in this many.
ONE_WORD_IN = 20
# Benchmark text that every task holds at a time, and words of a suffix array.
BLOCK_CHARS = 16_000_000
SHARD_WORDS = 1 << 20

FOUND = "n_words long, n_hit long, items array<string>, match_start long, match_words long, hit_bits binary"


def sorted_suffixes(words: np.ndarray, longest: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``longest`` words, by prefix doubling."""
    rank, step = words, 1
    while True:
        after = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), rank.dtype)])
        order = np.lexsort((after, rank))
        if 2 * step >= longest:
            return order.astype("i4")
        differs = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)
        rank = np.empty(len(words), "i8")
        rank[order] = np.concatenate([[1], 1 + np.cumsum(differs)])
        step *= 2


class Benchmark:
    """The windows of a block of benchmark items, ready to be searched, and its sorted suffixes.

    ``first`` and ``last`` bound each different window, as word numbers from 1.
    ``words`` has the numbers of all items, each item ended by 0.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window, self.numbers = window, {}
        owners: dict[bytes, set[str]] = {}
        texts = []
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            row = np.array([*ids, 0], ">u4")
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                key = row[start : min(start + window, len(ids))].tobytes()
                owners.setdefault(key, set()).add(item)
            texts.append(row)
        self.words = np.concatenate([*texts, np.zeros(1, ">u4")])
        self.bytes = self.words.astype(">u4").tobytes()  # sort like their words
        self.order = sorted_suffixes(self.words.astype("i8"), max(map(len, texts), default=1))
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(k) // 4 for k in owners], int)
        self.shortest = int(self.lengths.min()) if owners else 0
        width = 4 * window
        # As bytes, windows sort like their words; a shorter one spans all that it begins.
        self.first = np.array([k.ljust(width, b"\0") for k in owners], f"S{width}")
        self.last = np.array([k.ljust(width, b"\xff") for k in owners], f"S{width}")


def suffix_array(words: np.ndarray, depth: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order of their first ``depth`` words, with those words as bytes.

    Word 0 ends a suffix; those with fewer than ``shortest`` words are left out.
    """
    padded = np.concatenate([words, np.zeros(depth, words.dtype)])
    ends = np.flatnonzero(padded == 0)
    starts = np.flatnonzero(words)
    starts = starts[ends[np.searchsorted(ends, starts)] - starts >= shortest]
    rows = np.lib.stride_tricks.sliding_window_view(padded.astype(">u4"), depth)[starts]
    keys = np.ascontiguousarray(rows).view(f"S{4 * depth}").ravel()
    order = np.argsort(keys, kind="stable")
    return starts[order], keys[order]


def longest_match(words: np.ndarray, places: np.ndarray, covered: np.ndarray, tests: Benchmark) -> tuple[int, int]:
    """Start and length of the longest run of covered words that stands in the benchmark; the first of equals.

    ``places`` are the starts of windows, in order.
    """
    text, best, best_at = words.astype(">u4"), 0, 0
    gaps = np.append(np.flatnonzero(~covered), len(covered))
    ends = gaps[np.searchsorted(gaps, places)]
    for at, end in zip(places.tolist(), ends.tolist()):
        size = best + 1
        # Most places can't beat the longest so far and need one look at most.
        while size <= end - at:
            part = text[at : at + size]
            i = bisect_left(tests.order, part.tobytes(), key=lambda b: tests.bytes[4 * b : 4 * (b + size)])
            for b in tests.order[max(0, i - 1) : i + 1].tolist():
                there = tests.words[b : b + size]
                same = part[: len(there)] == there
                length = len(same) if same.all() else int(same.argmin())
                if length > best:
                    best, best_at = length, at
            if best < size or size == end - at:
                break
            size = min(2 * size, end - at)
    return best_at, best


def search_shard(docs: list[list[bytes]], tests: Benchmark) -> list[tuple[np.ndarray, set[str], int, int]]:
    """Per document: which words matches cover, items found, and start and length of the longest match."""
    sizes = np.array([len(d) for d in docs])
    starts = np.cumsum(sizes + 1) - sizes - 1
    number = tests.numbers.get
    words = np.fromiter((n for d in docs for n in (*(number(w, 0) for w in d), 0)), "i8", int((sizes + 1).sum()))
    found = [(np.zeros(n, bool), set(), 0, 0) for n in sizes]
    if not tests.owners:
        return found
    suffixes, keys = suffix_array(words, tests.window, tests.shortest)
    low, high = np.searchsorted(keys, tests.first, "left"), np.searchsorted(keys, tests.last, "right")
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    places = suffixes[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(window))]
    edges = np.zeros(len(words) + 1, int)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + tests.lengths[window], -1)
    covered = edges.cumsum() > 0
    owner = np.searchsorted(starts, places, "right") - 1
    order = np.lexsort((places, owner))
    docs_hit, firsts = np.unique(owner[order], return_index=True)
    for doc, mine in zip(docs_hit, np.split(order, firsts[1:])):
        inside = slice(starts[doc], starts[doc] + sizes[doc])
        items = {item for w in np.unique(window[mine]) for item in tests.owners[w]}
        longest = longest_match(words[inside], np.unique(places[mine]) - starts[doc], covered[inside], tests)
        found[doc] = covered[inside], items, *longest
    return found


def _shards(docs: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for words in docs:
        shard.append(words)
        size += len(words)
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    yield shard


def _search(tests: Benchmark):
    """Finds of a block of the benchmark, added to those of the blocks before."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = []
            hits = (hit for shard in _shards([plain_words(t) for t in texts]) for hit in search_shard(shard, tests))
            for (covered, items, start, length), bits, more, longest in zip(
                hits, before["hit_bits"], before["items"], before[["match_words", "match_start"]].itertuples(index=False)
            ):
                if bits is not None:
                    covered = covered | np.unpackbits(np.frombuffer(bits, "u1"), count=len(covered)).view(bool)
                    items = items.union(more)
                    length, start = max((length, start), tuple(longest))
                rows.append(
                    (len(covered), int(covered.sum()), sorted(items), start, length, np.packbits(covered).tobytes())
                )
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in FOUND.split(", ")])

    return search


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with a struct ``contamination`` of the benchmark passages in each text.

    A passage is ``window`` consecutive words of an item, or a shorter item as a
    whole. The struct holds ``n_words``, ``n_hit`` (words that passages cover),
    ``items`` (ids of items with a passage here, sorted as strings), and the place
    and length in words of the longest match. NULL and empty texts have no words,
    items without words are nowhere found, and an item without an id is listed
    as an empty string.
    """
    tests = benchmark.select(
        F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{item_text_col}`").alias("text")
    )
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    out = docs.withColumn("contamination", F.lit(None).cast(StructType.fromDDL(FOUND)))
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        search = _search(Benchmark([(r["item"], r["text"]) for r in rows], window))
        out = out.withColumn("contamination", search(F.col(f"`{text_col}`"), F.col("contamination")))
        if blocks > 1:
            # No task holds more than one block of the benchmark.
            out = stored(out, "searched")
    return out


def is_contaminated(found: str = "contamination") -> Column:
    """Whether matches cover enough of a document's words."""
    return (F.col(f"{found}.n_hit") > 0) & (F.col(f"{found}.n_hit") * ONE_WORD_IN >= F.col(f"{found}.n_words"))
