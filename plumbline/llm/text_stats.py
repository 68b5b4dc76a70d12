"""Statistics of whole texts that the quality models and rules share."""

from __future__ import annotations

import numpy as np

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
# Rows: bytes of a class. A code point counts once, by its first byte.
CLASSES = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digits": range(0x30, 0x3A),
    "symbols": SYMBOLS,
    "stops": b".!?",
    "exclamations": b"!",
    "commas": b",;:",
    "spaces": SPACES,
    "starts": [*range(0x80), *range(0xC0, 0x100)],
    "foreign": range(0xC0, 0x100),
}
CLASS_MATRIX = np.zeros((256, len(CLASSES)), "i8")
for _column, _bytes in enumerate(CLASSES.values()):
    CLASS_MATRIX[list(_bytes), _column] = 1

# Lower case, with everything but letters, digits and bytes above ASCII as spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the models see: shares, so that they hold for texts of any length.
FEATURES = (
    "log_words", "word_length", "upper", "digits", "symbols", "stops", "exclamations", "commas", "foreign",
    "different_words", "commonest_word", "repeated_words", "repeated_lines", "line_words", "bare_signs",
)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(PLAIN).split()


def repeated_window_words(ids: np.ndarray, window: int = 3) -> int:
    """Words that stand in a window of words found twice or more."""
    if len(ids) <= window:
        return 0
    names = ids
    for shift in range(1, window):
        # Names stay below the number of words, so a pair of them fits in 64 bits.
        names = np.unique(names[:-1] * (len(ids) + 1) + ids[shift:], return_inverse=True)[1]
    repeated = np.bincount(names)[names] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(window):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def text_row(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and features of one text; all 0 for NULL and texts without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    n = dict(zip(CLASSES, (np.bincount(np.frombuffer(raw, "u1"), minlength=256) @ CLASS_MATRIX).tolist()))
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_words, chars = len(words), n["starts"] - n["spaces"]
    counts = [n_words, chars, n["symbols"], len(lines) - len(set(lines)), repeated_window_words(ids)]
    per_char = [n[k] / chars for k in ("upper", "digits", "symbols", "stops", "exclamations", "commas", "foreign")]
    features = [
        np.log1p(n_words), chars / n_words, *per_char, len(numbers) / n_words, np.bincount(ids).max() / n_words,
        counts[4] / n_words, counts[3] / len(lines), np.log1p(n_words / len(lines)),
        words.count(b"|") / n_words,
    ]
    return counts, features


def text_rows(texts) -> tuple[np.ndarray, np.ndarray]:
    """Counts and features of many texts, a row for each."""
    rows = [text_row(t) for t in texts]
    return (
        np.array([r[0] for r in rows], "i8").reshape(-1, len(COUNTS)),
        np.array([r[1] for r in rows], float).reshape(-1, len(FEATURES)),
    )
