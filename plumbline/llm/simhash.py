"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

Two 64-bit fingerprints link when they differ in at most two bits. To find
all links without comparing all pairs, the codewords of the [63, 57] Hamming
code serve as anchors. The code has covering radius 1: every 63-bit word is
within one bit of an anchor. Two linked fingerprints have a midpoint within
half the threshold (one bit) of both, and the midpoint has an anchor within
one bit, so both lie within two bits of a common anchor. Each fingerprint is
copied to its anchors within that distance, 32 at most, and compared per
anchor. Only distinct fingerprints take part, and no more than 4,034 of them
fit within two bits of one anchor, so no group outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.storage import stored
from plumbline.operators.graph import connected_components

MAX_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at once; bounds memory for very long texts.
COUNT_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), COUNT_BLOCK):
        block = hashes[at : at + COUNT_BLOCK].view("u1").reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each text over its word shingles, repeats included.

    A-Z count as lower case, words end at ASCII white space, and each shingle
    is hashed with XXH64. A bit is set if more than half of the hashes set it.
    NULL and texts without words give 0; a text shorter than a shingle is one
    shingle.
    """

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _anchors(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, anchor``: every Hamming codeword within two bits.

    Bit p - 1 stands for position p of the code. The XOR of the set positions
    is the syndrome s; flipping positions i and i ^ s gives a codeword for
    every i, where position 0 stands for no flip.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << 63) - 1))
    syndrome = F.lit(0)
    for j in range(6):
        mask = sum(1 << (p - 1) for p in range(1, 64) if p >> j & 1)
        syndrome = syndrome + F.bit_count(low.bitwiseAND(F.lit(mask))) % 2 * (1 << j)
    flip = lambda p: F.when(p == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("long"), (p - 1).cast("int"))
    )
    i, partner = F.col("i"), F.col("i").bitwiseXOR(F.col("syndrome"))
    return (
        fingerprints.select("fingerprint", low.alias("low"), syndrome.cast("int").alias("syndrome"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where((i < partner) | ((i == 0) & (F.col("syndrome") == 0)))
        .select("fingerprint", F.col("low").bitwiseXOR(flip(i)).bitwiseXOR(flip(partner)).alias("anchor"))
    )


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints differ in few bits; numpy counts those of signed numbers without their sign."""
    return np.bitwise_count((a ^ b).view("u8")) <= max_bits


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same members as all close pairs do, one fewer than members at most."""
    links, left = [], members
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _close(left, at, max_bits)
            found, left = left[near], left[~near]
            links += [(int(at), int(x)) for x in found]
            queue += list(found)
    return links


def _compare(max_bits: int):
    """Compares the fingerprints of each anchor; rows must come sorted by anchor."""

    def links(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.array([], int)
        sizes = np.diff(np.r_[starts, len(anchors)])
        pairs = starts[sizes == 2]
        close = _close(prints[pairs], prints[pairs + 1], max_bits)
        src, dst = list(prints[pairs[close]]), list(prints[pairs[close] + 1])
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for a, b in spanning_links(prints[at : at + size], max_bits):
                src.append(a)
                dst.append(b)
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, prints = np.array([], "i8"), np.array([], "i8")
        for batch in batches:
            anchors = np.r_[anchors, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy()]
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            yield links(anchors[:whole], prints[:whole])
            anchors, prints = anchors[whole:], prints[whole:]
        yield links(anchors, prints)

    return run


def near_duplicate_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: links that connect distinct fingerprints as all close pairs would."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}: the anchors cover no more")
    return (
        _anchors(fingerprints)
        .select("anchor", "fingerprint")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(max_bits), "src long, dst long")
        .distinct()
    )


def near_duplicate_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, component`` for each of the distinct fingerprints of a stored table.

    ``component`` is the smallest fingerprint that links reach, itself
    included. An empty table gives an empty one.
    """
    links = stored(near_duplicate_links(fingerprints, max_bits), "links")
    linked = connected_components(links.select(F.col("src").alias("node")), links)
    return fingerprints.join(
        linked.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def simhash_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``<id_col>, fingerprint, component_id``, one row per document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id in the document's group. NULL ids count only where a group has no
    other; repeated rows each get their row, and other columns are ignored.
    """
    marked = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprinted",
    )
    classes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprints")
    groups = stored(near_duplicate_groups(classes.select("fingerprint"), max_bits), "groups")
    members = classes.join(groups, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = groups.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    NULL ids come last, and of rows that tie one stays. Returns the columns of
    ``docs``, which may have any names.
    """
    # Row numbers are fixed once the table is written.
    rows = stored(
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        ),
        "fingerprinted",
    )
    rank = F.struct(F.col(f"doc.`{id_col}`").isNull(), F.col(f"doc.`{id_col}`"), F.col("row").alias("row"))
    classes = stored(rows.groupBy("fingerprint").agg(F.min(rank).alias("best")), "fingerprints")
    groups = near_duplicate_groups(classes.select("fingerprint"), max_bits)
    kept = classes.join(groups, "fingerprint").groupBy("component").agg(F.min("best").alias("best"))
    return rows.join(kept.select("best.row"), "row", "left_semi").select("doc.*")
