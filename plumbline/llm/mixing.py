"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent when the
document ends, divided by the source's target. Sorting all documents by that
time interleaves the sources in proportion to their targets; the mix is the
sorted queue up to the total budget. Sources that need more words than they
have send their documents again, up to ``max_copies`` times.

No step gathers a source, or the queue, in one task. Running totals are taken
within small ranges of the order, on top of totals of the ranges before, and
ranges number about the square root of the rows. Texts are never shuffled: a
source's part of the mix is a prefix of its shuffled order, so two hash values
per source decide each document where it lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.storage import small_side, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
SHUFFLE_SEED = 20_011


def word_count(text: Column) -> Column:
    """Number of words, which end at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Weights repeat over the sources in code-point order, NULL last. Together
    the targets are ``share`` of all words. None passes ``max_copies`` times its
    source's size; the excess goes to the others by weight. That fills all
    sources to one level per weight, found here from the order in which
    sources reach their limit.
    """
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double")
    by_limit = everything.orderBy("fills_at", "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_copies))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_no", "source_size", "target")
    )


def _order(id_col: str, text_col: str) -> Column:
    """Place of a document in its source's shuffled order, the same in every run."""
    return F.xxhash64(F.lit(SHUFFLE_SEED), F.col(id_col), F.col(text_col))


def _finish_times(max_copies: int) -> Column:
    """Virtual finish time of each copy of a document."""
    sent = lambda copy: F.col("sent") + F.col("source_size") * copy
    return F.array(*(sent(copy) / F.col("target") for copy in range(max_copies)))


def _cut(queue: DataFrame, budget: float, ranges: int) -> float:
    """The last virtual finish time at which the sorted queue stays within the budget."""
    # Times have no upper bound; this maps them to ranges without changing their order.
    part = F.floor(F.col("finish") / (F.col("finish") + 1) * ranges)
    parts = stored(
        queue.groupBy(part.alias("part")).agg(F.sum("size").alias("size"), F.max("finish").alias("last")), "queue-ranges"
    )
    running = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("part"))
    totals = parts.withColumn("total", running)
    within = totals.where(F.col("total") <= budget).agg(F.max("last"), F.max("total")).first()
    last, total = within[0] if within[0] is not None else -1.0, within[1] or 0
    crossing = totals.where(F.col("total") > budget).agg(F.min("part")).first()[0]
    if crossing is None:
        return last
    times = queue.where(part == crossing).groupBy("finish").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("finish"))
    inside = times.withColumn("total", running + total).where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return last if inside is None else inside


def mix_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
) -> tuple[DataFrame, DataFrame]:
    """``(sized, plan)``: documents with their place and size, and the mix's plan per source.

    ``sized`` is a stored table ``id, source, size, place``. ``plan`` has
    ``source, source_size, target`` and ``until``, the last place that each copy
    reaches. Documents without words cost nothing and are in the mix once. An
    empty table gives two empty ones.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _order(id_col, text_col).alias("place"),
        ),
        "sized",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, max_copies), "targets")
    # A power of two near the square root of the rows, so that ranges are both few and short.
    bits = max(1, math.ceil(math.log2(max(2, sized.count())) / 2))
    placed = (
        sized.where("size > 0")
        .join(small_side(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
        .select("source_no", "source_size", "target", "size", "place", F.shiftright("place", 64 - bits).alias("part"))
    )
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("place"))
    queue = stored(
        placed.join(parts, ["source_no", "part"])
        .withColumn("sent", F.col("before") + within)
        .select("source_no", "place", "size", _finish_times(max_copies).alias("finish")),
        "queue",
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # Half a word of slack for the rounding of the targets' sum.
    cut = _cut(queue.select("size", F.explode("finish").alias("finish")), budget + 0.5, 2 << bits)
    until = F.array(*(F.max(F.when(F.col("finish")[copy] <= cut, F.col("place"))) for copy in range(max_copies)))
    reached = queue.groupBy("source_no").agg(until.alias("until"))
    plan = targets.join(reached, "source_no", "left").select("source", "source_size", "target", "until")
    return sized, stored(plan, "mix-plan")


def _copies(max_copies: int) -> Column:
    """Times that the mix takes a document, from its place and its source's plan."""
    taken = [F.coalesce((F.col("place") <= F.col("until")[copy]).cast("int"), F.lit(0)) for copy in range(max_copies)]
    return F.when(F.col("size") == 0, 1).otherwise(sum(taken, F.lit(0)))


def mixed_words(docs: DataFrame, max_copies: int = MAX_COPIES, id_col: str = "doc_id", **options) -> DataFrame:
    """``<id_col>, size, source_size, target, taken``, one row per document.

    ``taken`` counts the words that the mix takes of the document, repeats
    included. NULL texts have size 0 and NULL sources form one source. Rows
    that agree in id and text are taken alike.
    """
    sized, plan = mix_copies(docs, id_col=id_col, max_copies=max_copies, **options)
    plan = small_side(plan.withColumnRenamed("source", "of"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _copies(max_copies)).alias("taken")
    )


def mix_documents(
    docs: DataFrame,
    max_copies: int = MAX_COPIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    _, plan = mix_copies(docs, id_col, text_col, source_col, max_copies=max_copies, **options)
    plan = small_side(plan.withColumnRenamed("source", "of"))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _order(id_col, text_col).alias("place"),
    )
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", _copies(max_copies))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc.*")
    )
