"""Toxic texts by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the
words that mark toxic text. Each short window of a document is compressed with
the ordinary dictionary alone and with both. A window that holds abuse gets
shorter by the toxic dictionary; any other stays about as it was. A logistic
curve, fitted on labelled documents that the dictionaries haven't seen, turns
a document's savings into a score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.labelled import labelled_sample, logistic_weights
from plumbline.llm.text_stats import plain_words

# Labelled documents to learn from: half for the dictionaries, half for the curve.
SAMPLE_ROWS = 8_000
THRESHOLD = 0.3
ORDINARY_BYTES = 16_384
ORDINARY_PASSAGES = 40_000
TOXIC_BYTES = 1_536
WINDOW_BYTES = 48
# A window also holds the start of the next, so that no word is cut in both.
OVERLAP_BYTES = 12
LEVEL = 3


def _stem_places(texts: list[str]) -> Counter:
    """Beginnings of words with the number of different words before them.

    Copies of a passage repeat both words, so they count once.
    """
    numbers: dict[bytes, int] = {}
    pairs = [np.array([], "u8")]
    for text in texts:
        words = plain_words(text)
        before = np.fromiter(map(zlib.crc32, [b"", *words[:-1]] if words else []), "u8", len(words))
        for n in (4, 5):
            stems = np.fromiter((numbers.setdefault(w[:n], len(numbers)) for w in words), "u8", len(words))
            # A shorter word is its own beginning.
            long_enough = np.fromiter(map(len, words), int, len(words)) >= (1 if n == 4 else n)
            pairs.append((stems << np.uint64(32) | before)[long_enough])
        if len(pairs) > 1000:
            pairs = [np.unique(np.concatenate(pairs))]
    places = np.bincount((np.unique(np.concatenate(pairs)) >> np.uint64(32)).astype(int), minlength=len(numbers))
    return Counter({stem: int(places[i]) for stem, i in numbers.items() if places[i]})


def toxic_stems(toxic: list[str], ordinary: list[str], least_z: float = 4, least_ratio: float = 5) -> set[bytes]:
    """Beginnings of words that stand in clearly more places in toxic texts than in ordinary ones."""
    here, there = _stem_places(toxic), _stem_places(ordinary)
    n, m = max(1, here.total()), max(1, there.total())
    found = set()
    for stem, k in here.items():
        share = (k + there[stem]) / (n + m)
        z = (k - n * share) / np.sqrt(n * share * (1 - share) * m / (n + m) + 1e-9)
        if k >= 3 and z > least_z and k / n > least_ratio * (there[stem] + 0.5) / m:
            found.add(stem)
    return found


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(dict.fromkeys(samples))[-size:]


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        write_content_size=False,
        write_dict_id=False,
    )


def savings(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Per text, what the toxic dictionary saves in its best windows and on average."""
    ordinary, both = _compressor(model.ordinary).compress, _compressor(model.ordinary + model.toxic).compress
    rows = np.zeros((len(texts), 5))
    for row, text in zip(rows, texts):
        plain = b" " + b" ".join(plain_words(text)) + b" "
        windows = [plain[at : at + WINDOW_BYTES + OVERLAP_BYTES] for at in range(0, len(plain), WINDOW_BYTES)]
        saved = np.sort([len(ordinary(w)) - len(both(w)) for w in windows])[::-1]
        row[:] = saved[0], saved[:2].sum(), saved[:4].sum(), saved.clip(0).mean() * 4, np.log(len(saved))
    return rows


def train_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fits dictionaries on the first half of the labelled texts and the curve on the second."""
    half = len(texts) // 2
    toxic = [t for t, label in zip(texts[:half], labels) if label]
    ordinary = [t for t, label in zip(texts[:half], labels) if not label]
    stems = toxic_stems(toxic, ordinary)
    marks = [b" ".join(w for w in plain_words(t) if w[:4] in stems or w[:5] in stems) for t in toxic]
    joined = [b" ".join(plain_words(t)) for t in ordinary]
    step = 256 * (1 + sum(map(len, joined)) // (256 * ORDINARY_PASSAGES))
    model = ToxicityModel(
        _dictionary([t[at : at + 256] for t in joined for at in range(0, len(t), step)], ORDINARY_BYTES),
        _dictionary([b" " + m + b" " for m in marks if m], TOXIC_BYTES),
        np.zeros(6),
    )
    if half == len(texts):
        return model._replace(weights=np.array([0, 0, 0, 0, 0, -30.0]))
    return model._replace(weights=logistic_weights(savings(texts[half:], model), np.array(labels[half:])))


def toxicity_scores(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    x = savings(texts, model) @ model.weights[:-1] + model.weights[-1]
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trains on the whole sample, which is bounded, in one task; only the model goes to the driver."""
    sample = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *batches])
    if len(sample):
        places = sample["id"].map(lambda i: zlib.crc32(str(i).encode()))
        sample = sample.iloc[np.lexsort((sample["text"], places))]
        model = train_toxicity(list(sample["text"]), list(sample["label"].astype(int)))
        yield pd.DataFrame([model._replace(weights=model.weights.tolist())])


def toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely a text is toxic.

    Learns from a sample of at most ``SAMPLE_ROWS`` labelled documents. NULL
    and empty texts get the score of a text without savings. Without any label
    every score is 0.
    """
    sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, id_col, text_col)
    model = sample.coalesce(1).mapInPandas(_fit, "ordinary binary, toxic binary, weights array<double>").first()
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    model = ToxicityModel(bytes(model["ordinary"]), bytes(model["toxic"]), np.array(model["weights"]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(toxicity_scores(list(texts), model), dtype=float)

    return docs.withColumn("score", score(F.col(f"`{text_col}`")))
