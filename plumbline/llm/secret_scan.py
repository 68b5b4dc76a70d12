"""Secrets in texts, also inside nested encodings.

Every text is searched for credentials, then unwrapped: URL escapes, Unicode
escapes, base64 runs and compressed data become new layers, which wait in a
worklist until they too are searched and unwrapped. A layer that was seen
before at the same place is skipped, so data that unpacks to itself ends the
loop. Each layer knows where its characters came from, so every find has a span
in the text.

Compressed data is unpacked as a stream. A large layer comes in blocks that are
cut where no find, encoded run or packed data goes on, one block at a time.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The order also breaks ties between finds that start together.
KINDS = ("assign", "access", "hex", "oversized")
ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

# Repeated escapes of the escape sign itself ("%2525...") are undone at once.
URL_ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
URL_ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE_ESCAPES = re.compile(r"(?:\\(?:u005[cC])*(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}|U000[0-9A-Fa-f]{5}))+")
UNICODE_ESCAPE = re.compile(r"\\(?:u005[cC])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2})|U([0-9A-Fa-f]{8}))")
# Encoded data may be wrapped at 60 characters or more. A shorter last line
# counts if it is padded or nothing but a closing sign follows it.
BASE64 = re.compile(
    r"""(?:[A-Za-z0-9+/_-]{60,}+\r?\n)++[A-Za-z0-9+/_-]{1,15}+(?:={1,2}|(?![^\r\n"'`<)\]}]))"""
    r"""|(?:[A-Za-z0-9+/_-]{60,}+\r?\n)*[A-Za-z0-9+/_-]{16,}={0,2}"""
)
# Every find, escape and encoded run is ASCII, and the shortest that can hold a
# find has twelve characters ("token=" and a value), so other bytes only separate.
READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12,}")

# Unpacked bytes that are searched at once.
BLOCK = 16 << 20
# Where a block may end: after a byte that is part of no find and no encoding, or between two plain words.
LAST_CUT = re.compile(rb"""(?s:.*)(?:[^A-Za-z0-9+/_.=\-"':%\\ \r\n]|[G-Zg-z] (?=[A-Za-z0-9]))""")
# Data without such a place is cut here, after all, and reported as a find of its own, as is what
# unpacks to more than any real file would: only data made to stall its readers does.
LONGEST_RUN = 64 << 20
MAX_UNPACKED = 1 << 30
# Bytes that blocks share where data had to be cut.
OVERLAP = 1 << 16


class Layer(NamedTuple):
    """Text with the places in the original of each character, or of all; ``None``: the original itself."""

    text: str
    starts: np.ndarray | int | None
    ends: np.ndarray | int | None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        if isinstance(self.starts, int):
            return self.starts, self.ends
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def base_finds(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the credentials that stand in a text as they are."""
    finds = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= SHORTEST_VALUE]
    finds += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    finds += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(finds)


def _url_text(escapes: str) -> str:
    return bytes(int(x, 16) for x in URL_ESCAPE.findall(escapes)).decode(errors="replace")


def _unicode_text(escapes: str) -> str | None:
    codes = [int(a or b or c, 16) for a, b, c in UNICODE_ESCAPE.findall(escapes)]
    if any(c > 0x10FFFF for c in codes):
        return None
    text = "".join(map(chr, codes))
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _unescaped(layer: Layer, escapes: re.Pattern, decode) -> Layer | None:
    """The layer with all escapes of one kind replaced, so that finds may cross their edges."""
    if isinstance(layer.starts, int):
        text = escapes.sub(lambda m: m[0] if (plain := decode(m[0])) is None else plain, layer.text)
        return None if text == layer.text else layer._replace(text=text)
    parts, starts, ends, at = [], [], [], 0

    def keep(a: int, b: int) -> None:
        parts.append(layer.text[a:b])
        starts.append(np.arange(a, b, dtype="i4") if layer.starts is None else layer.starts[a:b])
        ends.append(np.arange(a + 1, b + 1, dtype="i4") if layer.ends is None else layer.ends[a:b])

    for m in escapes.finditer(layer.text):
        if (plain := decode(m[0])) is not None:
            keep(at, m.start())
            start, end = layer.span(*m.span())
            parts.append(plain)
            starts.append(np.full(len(plain), start, "i4"))
            ends.append(np.full(len(plain), end, "i4"))
            at = m.end()
    if not at:
        return None
    keep(at, len(layer.text))
    return Layer("".join(parts), np.concatenate(starts), np.concatenate(ends))


def _zstd() -> zstandard.ZstdDecompressionObj:
    return zstandard.ZstdDecompressor().decompressobj()


UNPACKERS = {
    b"\x1f\x8b": lambda: zlib.decompressobj(31),
    b"\x78\x01": zlib.decompressobj,
    b"\x78\x5e": zlib.decompressobj,
    b"\x78\x9c": zlib.decompressobj,
    b"\x78\xda": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ": lzma.LZMADecompressor,
    b"\x28\xb5\x2f\xfd": _zstd,
}
SIGN = re.compile(b"|".join(map(re.escape, UNPACKERS)))
# Packed bytes taken and unpacked bytes given at a time; what came out before a damaged place is kept.
STEP = 1024
PIECE = 1 << 20


def _member(data: bytes, at: int, sign: bytes) -> Generator[bytes | None, None, int | None]:
    """What the compressed data at a place unpacks to, piece by piece; ``None`` at last if that is too much.

    Returns its end, which lies past the end of ``data`` if more was to come, or ``None`` for damaged data.
    """
    unpacker, size = UNPACKERS[sign](), 0
    limit = () if UNPACKERS[sign] is _zstd else (PIECE,)
    try:
        for at in range(at, len(data), STEP):
            packed, more = data[at : at + STEP], True
            while more and not unpacker.eof:
                piece = unpacker.decompress(packed, *limit)
                packed = getattr(unpacker, "unconsumed_tail", b"")
                more = packed or (limit and len(piece) == PIECE)
                size += len(piece)
                if piece:
                    yield piece
                if size > MAX_UNPACKED:
                    yield None
                    return None
            if unpacker.eof:
                return min(at + STEP, len(data)) - len(unpacker.unused_data)
    except (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError, ValueError):
        return None
    return len(data) + 1


def _stretches(data: bytes) -> Iterator[bytes | None]:
    """The pieces of all compressed data, with an empty one before each stretch of members that follow each other."""
    end, at = None, 0
    while m := SIGN.search(data, at):
        # Members may have zeros between them.
        if end is None or data[end : m.start()].strip(b"\0"):
            yield b""
        end = yield from _member(data, m.start(), m[0])
        at = end or m.start() + 1


def _unfinished(data: bytes) -> int:
    """Start of the first compressed data that goes on after the end, or the end."""
    at = 0
    while m := SIGN.search(data, at):
        member = _member(data, m.start(), m[0])
        try:
            while True:
                next(member)
        except StopIteration as done:
            end = done.value
        if end and end > len(data):
            return m.start()
        at = end or m.start() + 1
    return len(data)


def _unpacked(data: bytes) -> Iterator[bytes | None]:
    """Each stretch of compressed data in blocks; ``None`` for one that had to be cut."""
    parts, size, full = [], 0, BLOCK
    for piece in _stretches(data):
        if piece is None:
            yield None
        elif not piece:
            if size:
                yield b"".join(parts)
            parts, size, full = [], 0, BLOCK
        else:
            parts.append(piece)
            size += len(piece)
            if size >= full:
                block = b"".join(parts)
                cut = LAST_CUT.match(block, 0, _unfinished(block))
                if cut:
                    yield block[: cut.end()]
                    block = block[cut.end() :]
                elif size >= LONGEST_RUN:
                    yield block
                    yield None
                    block = block[-OVERLAP:]
                parts, size, full = [block], len(block), len(block) + BLOCK
    if size:
        yield b"".join(parts)


def _decoded(layer: Layer, m: re.Match, seen: set) -> Iterator[Layer | None]:
    """The readable text in a base64 run and in all that it unpacks to; ``None`` for data that had to be cut."""
    run = re.sub(r"[\r\n=]", "", m[0]).replace("-", "+").replace("_", "/")
    start, end = layer.span(*m.span())
    # Letters and signs before the data may belong to the run, so it is read from each of four places.
    work = [(binascii.a2b_base64(run[k : len(run) - ((len(run) - k) % 4 == 1)] + "=" * (-(len(run) - k) % 4 % 3)) for k in range(4))]
    while work:
        for data in work[-1]:
            if data is None:
                yield None
            # Equal bytes and text have equal hashes; the type keeps them apart.
            elif (mark := hash((bytes, data, start))) not in seen:
                seen.add(mark)
                if readable := READABLE.findall(data):
                    yield Layer(b"\0".join(readable).decode("ascii"), start, end)
                work.append(_unpacked(data))
                break
        else:
            work.pop()


def _layers_below(layer: Layer, seen: set, finds: set) -> Iterator[Layer]:
    """What one step of unwrapping gives; data that had to be cut joins the finds."""
    if "%" in layer.text and (plain := _unescaped(layer, URL_ESCAPES, _url_text)):
        yield plain
    if "\\" in layer.text and (plain := _unescaped(layer, UNICODE_ESCAPES, _unicode_text)):
        yield plain
    for m in BASE64.finditer(layer.text):
        for inner in _decoded(layer, m, seen):
            if inner:
                yield inner
            else:
                a, b = layer.span(*m.span())
                finds.add((a, KINDS.index("oversized"), b))


def all_finds(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The base finds and those in every layer below, by start and kind."""
    finds, seen = set(base), set()
    # Layers are made when their turn comes, so few are held at once.
    work = [_layers_below(Layer(text, None, None), seen, finds)]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        mark = hash((layer.text, layer.span(0, 1)[0] if layer.text else 0))
        if mark not in seen:
            seen.add(mark)
            finds.update((a, kind, b) for start, kind, end in base_finds(layer.text) for a, b in [layer.span(start, end)])
            work.append(_layers_below(layer, seen, finds))
    return sorted(finds)


def _listed(finds: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in finds)


def scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        text = text or ""
        base = base_finds(text)
        kinds = [kind for _, kind, _ in base]
        rows.append((kinds.count(0), kinds.count(1), kinds.count(2), _listed(base), _listed(all_finds(text, base))))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans"])


def secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``secrets`` of the credentials in each text.

    It holds the numbers of plain finds per kind (``n_assign``, ``n_access``,
    ``n_hex``), their spans (``base_spans``) and those of all layers
    (``spans``), as ``kind:start:end`` in code points, comma-joined. A find in
    an encoded part spans the whole encoded run. NULL and empty texts have none.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_spans string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield scan(texts)

    return docs.withColumn("secrets", found(F.col(f"`{text_col}`")))
