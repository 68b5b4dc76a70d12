"""Byte-pair encoding and decoding of whole texts, exactly as a tokenizer file defines it.

Most texts are encoded where they lie. A long text is cut so that its parts are
encoded in parallel, and the parts' ids are put together again. A cut costs
nothing where the tokenizer splits the text anyway. Text that it never splits,
such as a long run of letters without spaces, is cut in halves until each is
short. The ids beside such a cut may differ from those of the whole run, so
they are mended by encoding a window around the cut anew. The window grows
until its first and its last token equal the tokens that stand there already.
In a byte-pair encoding every two neighbours that are right make a right
whole, so what lies outside the window is then right as well.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from plumbline.llm.storage import free_name, stored

# Texts of more characters are cut into parts of at most this many.
PART_CHARS = 1 << 15
# Tokens on each side of a cut that are encoded anew at first.
WINDOW_TOKENS = 4
# Rows that a worker encodes or decodes before it hands them on.
ROWS_AT_ONCE = 256
# How byte-level tokenizers split a text before they merge pairs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Byte-level vocabularies write a byte as its Latin-1 character where that is
# visible, and the other bytes, in order, as the characters from 256 on.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
SIGN_BYTES = {chr(b): b for b in range(256) if b not in HIDDEN_BYTES} | {chr(256 + i): b for i, b in enumerate(HIDDEN_BYTES)}
# A space between two other characters; the tokenizer always splits before it.
BREAK = re.compile(r"(?<=\S) (?=\S)")


class BytePairs:
    """Encodes and decodes by the vocabulary of one tokenizer file.

    The file must hold a byte-level vocabulary whose ids follow the order of
    its merges; any other file is refused.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model, splitter = settings["model"], settings["pre_tokenizer"]
        vocab = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        in_order = all(vocab[a + b] == i for i, (a, b) in enumerate(pairs, len(SIGN_BYTES)))
        plain = settings["normalizer"] is None and splitter["type"] == "ByteLevel" and splitter["use_regex"]
        if not (in_order and plain) or splitter["add_prefix_space"]:
            raise ValueError(f"not a plain byte-level vocabulary in the order of its merges: {tokenizer_file}")
        ranks = {bytes(map(SIGN_BYTES.__getitem__, word)): i for word, i in vocab.items()}
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        ranks = {word: i for word, i in ranks.items() if i not in added.values()}
        self.coding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.bytes_of = {i: word for word, i in ranks.items()} | {i: text.encode() for text, i in added.items()}
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.tokenizer_file = tokenizer_file

    @functools.cached_property
    def split(self) -> Callable[[str], list]:
        """The tokenizer's own splitter, which few texts need."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.tokenizer_file).pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; tokens added to the vocabulary count where they stand in it."""
        return self.coding.encode_to_numpy(text, allowed_special="all")

    def encode_unsplit(self, data: bytes) -> list[int]:
        """Ids of bytes that the tokenizer doesn't split before it merges pairs."""
        return self.coding._encode_single_piece(data) if data else []

    def decode(self, ids: list[int]) -> str:
        return self._joined(ids).decode("utf-8", "replace")

    def _joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def cut(self, text: str, size: int = PART_CHARS) -> list[tuple[int | None, str]]:
        """The text in parts of at most ``size`` characters, each with the number of the unsplit run that it is cut from, if any."""
        parts, start = [], 0
        while len(text) - start > size:
            breaks = [m.start() for m in BREAK.finditer(text, start + size // 2, start + size)]
            if breaks:
                parts.append((None, text[start : breaks[-1]]))
                start = breaks[-1]
                continue
            next_break = BREAK.search(text, start + size)
            end = next_break.start() if next_break else len(text)
            parts += self._unbroken(text[start:end], size, len(parts))
            start = end
        return [*parts, (None, text[start:])]

    def _unbroken(self, text: str, size: int, first_run: int) -> list[tuple[int | None, str]]:
        """Parts of text without a break: short pieces together, long ones in halves."""
        parts, waiting, length = [], [], 0
        for piece in [*self._pieces(text), None]:
            if piece is None or length + len(piece) > size:
                # White space before a cut would be split in another way, so it is encoded as it was split here.
                spaces = []
                while waiting and waiting[-1].isspace():
                    spaces.insert(0, waiting.pop())
                parts.append((None, "".join(waiting)))
                parts += [(first_run + len(parts) + i, space) for i, space in enumerate(spaces)]
                waiting, length = [], 0
            if piece and len(piece) > size:
                run = first_run + len(parts)
                parts += [(run, half) for half in halves(piece, size)]
            elif piece:
                waiting.append(piece)
                length += len(piece)
        return parts

    def _pieces(self, text: str) -> list[str]:
        """The text as the tokenizer splits it, added tokens apart."""
        pieces, at = [], 0
        for added in [*self.added.finditer(text), None]:
            plain = text[at : added.start() if added else len(text)]
            pieces += [plain[a:b] for _, (a, b) in self.split(plain)]
            if added:
                pieces.append(added[0])
                at = added.end()
        return pieces

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbouring parts of one unsplit run, put together."""
        width = WINDOW_TOKENS
        while True:
            a, b = left[-width:], right[:width]
            window = self.encode_unsplit(self._joined(a) + self._joined(b))
            left_agrees = width >= len(left) or window[0] == a[0]
            right_agrees = width >= len(right) or window[-1] == b[-1]
            if left_agrees and right_agrees:
                return left[:-width] + window + right[width:]
            width *= 2

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """Ids of all parts of an unsplit run; neighbours are joined first, then their joins."""
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]


def halves(text: str, size: int) -> list[str]:
    """The text halved until no part has more than ``size`` characters."""
    if len(text) <= size:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], size) + halves(text[middle:], size)


@functools.cache
def worker_pairs(tokenizer_file: str) -> BytePairs:
    """One vocabulary for all tasks of a Python worker."""
    return BytePairs(tokenizer_file)


def id_lists(found: list[np.ndarray] | list[list[int]]) -> pa.Array:
    """Lists of ids as an Arrow column."""
    ends = np.cumsum([0, *map(len, found)], dtype="int32")
    flat = np.concatenate([np.empty(0, "int32"), *found], dtype="int32", casting="unsafe")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def with_column(df: DataFrame, name: str, kind: DataType, values: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with a column made from a few rows at a time, so that a worker never holds the ids of a whole batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*rows.columns, values(rows)], names=[*rows.schema.names, name])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(name, kind)]))


def _cutter(tokenizer_file: str) -> Callable[..., Column]:
    kind = pa.list_(pa.struct([("run", pa.int32()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<run: int, text: string>>")
    def cut(text: pa.Array) -> pa.Array:
        pairs = worker_pairs(tokenizer_file)
        return pa.array([[{"run": run, "text": part} for run, part in pairs.cut(t)] for t in text.to_pylist()], kind)

    return cut


def _joiner(tokenizer_file: str) -> Callable[..., Column]:
    @F.arrow_udf("array<int>")
    def join(parts: pa.Array) -> pa.Array:
        pairs, found = worker_pairs(tokenizer_file), []
        for text in parts.to_pylist():
            ids, at = [], 0
            while at < len(text):
                run, end = text[at]["run"], at + 1
                while run is not None and end < len(text) and text[end]["run"] == run:
                    end += 1
                ids += pairs.join_all([part["ids"] for part in text[at:end]])
                at = end
            found.append(ids)
        return id_lists(found)

    return join


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every text as an array of integers.

    A NULL or empty text has no ids. Repeated rows stay, each with its ids, and
    an empty table stays empty. If ``docs`` has a column ``ids_col`` already,
    the new column's name gets an underscore at its end. Every executor reads
    ``tokenizer_file``, so it must lie at the same place on each.
    """
    text, name = F.col(f"`{text_col}`"), free_name(docs, ids_col)
    short = F.coalesce(F.length(text), F.lit(0)) <= PART_CHARS
    place = docs.columns.index(text_col)

    def encode(rows: pa.RecordBatch) -> pa.Array:
        pairs = worker_pairs(tokenizer_file)
        return id_lists([pairs.encode(found.as_py() or "") for found in rows.column(place)])

    def encode_part(rows: pa.RecordBatch) -> pa.Array:
        pairs = worker_pairs(tokenizer_file)
        parts = zip(rows.column("run").to_pylist(), rows.column("text").to_pylist())
        return id_lists([pairs.encode(part) if run is None else pairs.encode_unsplit(part.encode()) for run, part in parts])

    ids = ArrayType(IntegerType())
    done = with_column(docs.where(short), name, ids, encode)
    # Kept as a table, so that the number given to a row stays with it.
    row = free_name(docs, "row_key")
    long = stored(docs.where(~short).withColumn(row, F.monotonically_increasing_id()), "long-texts")
    parts = long.select(F.col(row).alias("row"), F.posexplode(_cutter(tokenizer_file)(text)).alias("part", "cut"))
    coded = with_column(parts.select("row", "part", "cut.*").repartition("row", "part"), "ids", ids, encode_part)
    whole = coded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "run", "ids"))).alias("parts"))
    joined = long.join(whole.select(F.col("row").alias(row), _joiner(tokenizer_file)("parts").alias(name)), row)
    return done.unionByName(joined.select(*(F.col(f"`{c}`") for c in docs.columns), name))


def decode_ids(coded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``coded`` with the text of every array of token ids.

    NULL and empty arrays give an empty text, and bytes that aren't UTF-8 the
    replacement character. An id outside the vocabulary is an error. If
    ``coded`` has a column ``text_col`` already, the new column's name gets an
    underscore at its end.
    """

    place = coded.columns.index(ids_col)

    def decode(rows: pa.RecordBatch) -> pa.Array:
        pairs = worker_pairs(tokenizer_file)
        found = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in rows.column(place))
        return pa.array(map(pairs.decode, found), pa.string())

    return with_column(coded, free_name(coded, text_col), StringType(), decode)
