"""Token ids in directly addressable files.

A token file is a Parquet table of segments, each a run of whole documents in
id order. Within a segment the ids are directly addressable codes: an id is
split into bytes, the lowest byte of every id forms level 0, and a bitmap
marks the ids that go on in the next level. A directory holds the number of
marks before each block of the bitmap, so the place of an id's next byte, and
with it any token, is found without decoding its neighbours.

Segments are rows, so that Spark's writer commits them: a task that is run
again leaves no half-written file, and any store that Spark writes to serves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm.bpe import worker_pairs
from plumbline.llm.storage import small_side

END_ID = 2
# A segment ends with the document that brings it to this many tokens.
SEGMENT_TOKENS = 1 << 20
# Bits of a bitmap that one entry of its directory covers.
RANK_BLOCK = 512


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned ids: chunks, bitmap and rank directory per level."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype="<u4") if len(more) else np.array([], "<u4")
        levels.append(
            {
                "chunks": rest.astype("u1").tobytes(),
                "marks": bits.tobytes(),
                "ranks": (np.cumsum(counts, dtype="<u4") - counts).astype("<u4").tobytes(),
            }
        )
        rest = rest[more] >> 8
    return levels


def token_at(levels: list, place: int) -> int:
    """One token of a segment."""
    token, shift = 0, 0
    for level in levels:
        token |= level["chunks"][place] << shift
        if not level["marks"][place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BLOCK
        marks = int.from_bytes(level["marks"][block * RANK_BLOCK // 8 : (place >> 3) + 1], "little")
        before = marks & ((1 << (place - block * RANK_BLOCK)) - 1)
        place = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
        shift += 8
    return token


def decode_levels(levels: list) -> np.ndarray:
    """All tokens of a segment as unsigned 32-bit integers."""
    ids = np.array([], "<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], "u1").astype("<u4")
        more = np.unpackbits(np.frombuffer(level["marks"], "u1"), count=len(chunks), bitorder="little").view(bool)
        chunks[more] |= ids << 8
        ids = chunks
    return ids


def _pack(tokenizer_file: str, end_id: int, schema: pa.Schema):
    def segment(part: int, number: int, ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
        levels = encode_levels(np.concatenate(tokens))
        row = {
            "part": part,
            "segment": number,
            "doc_ids": ids,
            "lengths": [len(t) for t in tokens],
            "n_tokens": sum(map(len, tokens)),
            "levels": levels,
        }
        return pa.RecordBatch.from_pylist([row], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = worker_pairs(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = batch.slice(at, 256)
                for doc_id, text in zip(block.column(0).to_pylist(), block.column(1).to_pylist()):
                    ids.append(doc_id)
                    tokens.append(np.append(encode(text or ""), np.uint32(end_id)))
                    size += len(tokens[-1])
                    if size >= SEGMENT_TOKENS:
                        yield segment(part, number, ids, tokens)
                        ids, tokens, size, number = [], [], 0, number + 1
        if ids:
            yield segment(part, number, ids, tokens)

    return run


def write_token_file(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Writes the tokens of all texts to a new token file, in ascending id order.

    Each document ends with ``end_id``. NULL texts count as empty, NULL ids come
    first, and documents with equal ids follow each other in the order of a hash
    of their texts. An empty table gives a file without segments. Every
    executor reads ``tokenizer_file``, so it must lie at the same place on each.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        f"part int, segment int, doc_ids array<{id_type}>, lengths array<long>, n_tokens long, "
        "levels array<struct<chunks: binary, marks: binary, ranks: binary>>"
    )
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pack(tokenizer_file, end_id, arrow), schema)
    # Stored as they are, so that a reader can address the bytes.
    packed.write.option("compression", "none").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file, each with ``start``, the number of tokens before it."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        segments.select("part", "segment", "n_tokens")
        .withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .join(parts, "part")
        .select("part", "segment", (F.col("part_start") + F.col("within")).alias("start"))
    )
    return segments.join(small_side(starts), ["part", "segment"])


def token_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``<id_col>, start, n_tokens, ids_crc32`` of each document in a token file.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    taken over its ids as little-endian unsigned 32-bit integers.
    """
    segments = read_token_file(spark, path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_ids, lengths, levels, start in batch.itertuples(index=False):
                tokens, ends = decode_levels(list(levels)), np.cumsum(lengths)
                yield pd.DataFrame(
                    {
                        "id": doc_ids,
                        "start": start + ends - lengths,
                        "n_tokens": lengths,
                        "crc": [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(ends - lengths, ends)],
                    }
                )

    return (
        segments.select("doc_ids", "lengths", "levels", "start")
        .mapInPandas(documents, f"id {id_type}, start long, n_tokens long, crc long")
        .toDF(id_col, "start", "n_tokens", "ids_crc32")
    )
