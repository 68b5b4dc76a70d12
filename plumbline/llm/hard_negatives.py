"""Hard negatives: vectors of another label that are nearly as similar to an anchor as its positives.

Anchors are grouped by direction. For a group, the candidates of a table part are
sorted once by the highest score that any anchor of the group can reach with them,
which follows from the angle between candidate and group centre and from the
group's width. All anchors of the group walk this one list, and each stops as soon
as the next candidate can't displace what it has found. So no result is missed,
however many candidates were skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
# Components are cut to steps of 1 / SCALE, so that scores are whole numbers and reruns agree.
SCALE = 256
# A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
# Anchors that are broadcast at once, and anchors of a group on average.
PASS_ANCHORS = 1 << 14
GROUP_ANCHORS = 64
# Candidates that a group compares before it looks whether it may stop.
STEP = 1024


def whole_vectors(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    found = np.zeros((len(column), int(lengths.max(initial=0))))
    found[np.arange(found.shape[1]) < lengths[:, None]] = np.floor(SCALE * values.astype("f8"))
    return found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, in the short float type where that is exact."""
    width = min(a.shape[1], b.shape[1])
    largest = math.sqrt((a**2).sum(1).max(initial=0) * (b**2).sum(1).max(initial=0))
    kind = "f4" if largest < 1 << 24 else "f8"
    return (a[:, :width].astype(kind) @ b[:, :width].astype(kind).T).astype("f8")


def best_of(seeker: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each seeker's highest scores, of equal ones those with the smallest ids."""
    order = np.lexsort((ids, -score, seeker))
    sorted_seekers = seeker[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_seekers, sorted_seekers) < count]


class Group:
    """Anchors of similar direction and the best candidates each has met so far.

    An anchor has one or more ranges of scores and looks for the ``count``
    highest in each of them.
    """

    def __init__(self, ids, labels, vectors, lows, highs, count: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.lows, self.highs = ids, labels, vectors, lows, highs
        self.count, self.same_label = count, same_label
        self.norms = np.linalg.norm(vectors, axis=1)
        directions = vectors / np.maximum(self.norms, 1e-300)[:, None]
        centre = directions.sum(0)
        self.centre = centre / max(np.linalg.norm(centre), 1e-300)
        self.width = np.arccos(np.clip(directions @ self.centre, -1, 1)).max()
        # Seeker, score and id of what was found; a seeker is an anchor's place times its ranges plus the range's.
        self.found = [np.empty(0, "i8"), np.empty(0), np.empty(0, "i8")]
        self.least = lows.copy()

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        """Compares the anchors with candidates, the most promising first."""
        width = min(len(self.centre), vectors.shape[1])
        cosines = vectors[:, :width] @ self.centre[:width] / np.maximum(norms, 1e-300)
        angles = np.arccos(np.clip(cosines, -1, 1)) - self.width
        # A little higher than exact, so that rounding never ends a walk too early.
        bounds = norms * (np.cos(np.clip(angles, 0, np.pi)) + 1e-6)
        order = np.argsort(-bounds)
        for start in range(0, len(order), STEP):
            active = np.flatnonzero(self.norms * bounds[order[start]] >= self.least.min(1))
            if not len(active):
                return
            some = order[start : start + STEP]
            scores = products(self.vectors[active], vectors[some])
            fits = (self.labels[active, None] == labels[some]) == self.same_label
            fits &= (self.ids[active, None] != ids[some]) & (scores >= self.least[active].min(1)[:, None])
            row, column = np.nonzero(fits)
            self._keep(active[row], scores[row, column], ids[some[column]])

    def _keep(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        ranges = self.lows.shape[1]
        for number in range(ranges):
            inside = (score >= self.least[anchor, number]) & (score <= self.highs[anchor, number])
            new = (anchor[inside] * ranges + number, score[inside], ids[inside])
            self.found = [np.concatenate(pair) for pair in zip(self.found, new)]
        kept = best_of(*self.found, self.count)
        self.found = [values[kept] for values in self.found]
        seekers, first, counts = np.unique(self.found[0], return_index=True, return_counts=True)
        full = counts == self.count
        self.least.reshape(-1)[seekers[full]] = self.found[1][first[full] + self.count - 1]


def grouped(vectors: np.ndarray) -> list[np.ndarray]:
    """Places of the anchors of each group: those nearest to the same one of a few anchors."""
    if not len(vectors):
        return []
    directions = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    chosen = directions[::GROUP_ANCHORS]
    nearest = (directions @ chosen.T).argmax(1)
    return [np.flatnonzero(nearest == group) for group in np.unique(nearest)]


def best_matches(rows: DataFrame, anchors: pa.Table, lows: np.ndarray, highs: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """``anchor_id, range, match_id, score, rank`` of the best candidates in every range of every anchor."""
    ids, labels = (anchors.column(name).to_numpy() for name in ("id", "label"))
    vectors = whole_vectors(anchors.column("vector").combine_chunks())
    groups = rows.sparkSession.sparkContext.broadcast(
        [(ids[g], labels[g], vectors[g], lows[g], highs[g], count, same_label) for g in grouped(vectors)]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walking = [Group(*group) for group in groups.value]
        for batch in batches:
            found = whole_vectors(batch.column(2))
            norms = np.linalg.norm(found, axis=1)
            for group in walking:
                group.walk(batch.column(0).to_numpy(), batch.column(1).to_numpy(), found, norms)
        for group in walking:
            seeker, score, match = group.found
            anchor, number = np.divmod(seeker, group.lows.shape[1])
            columns = [group.ids[anchor], number.astype("i4"), match, score.astype("i8")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "range", "match_id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, range int, match_id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    table: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding"
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the rows of its label with the highest inner
    products. For each of them, the negatives are the rows of other labels with
    the highest scores in the range that ``LOWEST`` and ``HIGHEST`` give; of
    equal scores the smaller id comes first. Rows with a NULL id, label or
    vector, or with a component that is NULL or not finite, take no part, and a
    shorter vector counts as if it ended in zeros. Ids and labels are whole
    numbers. Rows with an anchor's id are never its matches, and of anchors with
    equal ids one counts. An empty table, or one without anchors, gives no rows.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = table.where(finite & F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull())
    columns = [F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), vector.alias("vector")]
    rows = usable.select(columns)
    anchors = stored(usable.where(is_anchor).select(columns).dropDuplicates(["id"]), "anchors")
    passes = max(1, math.ceil(anchors.count() / PASS_ANCHORS))
    mined = None
    for number in range(passes):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        found = _mine(rows, some)
        mined = found if mined is None else mined.unionByName(found)
    return mined


def _mine(rows: DataFrame, anchors: pa.Table) -> DataFrame:
    """Hard negatives of a bounded number of anchors."""
    shape = (len(anchors), 1)
    positives = stored(best_matches(rows, anchors, np.full(shape, -np.inf), np.full(shape, np.inf), POSITIVES, True), "positives")
    known = positives.select("anchor_id", "rank", "score").toArrow()
    anchor, rank, score = (known.column(name).to_numpy() for name in ("anchor_id", "rank", "score"))
    ids = anchors.column("id").to_numpy()
    order = np.argsort(ids)
    place = order[np.searchsorted(ids, anchor, sorter=order)] if len(ids) else anchor
    # Ranges without a positive stay empty.
    lows, highs = np.full((len(ids), POSITIVES), np.inf), np.full((len(ids), POSITIVES), -np.inf)
    lows[place, rank - 1] = -((-LOWEST * score) // 100)
    highs[place, rank - 1] = HIGHEST * score // 100
    lows[lows > highs] = np.inf
    negatives = best_matches(rows, anchors, lows, highs, NEGATIVES, False)
    matched = positives.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(matched, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
