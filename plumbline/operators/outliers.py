"""Outliers: amounts ranked for drill-down and robust per-group scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import cents_to_dollars
from plumbline.operators.skew import common_keys

# Ranks in a quantile sketch are off by at most one row in this many; the bounds of a median keep ten times that distance.
SKETCH_ACCURACY = 10_000
MEDIAN_MARGIN = 0.001


def rank_amounts(df: DataFrame, key: str, cents: str, above: int | None = None) -> DataFrame:
    """``<key>, cost_in_cents, dollar_cost`` by amount descending, NULL amounts first.

    With ``above``, only amounts strictly greater are kept (NULL excluded),
    and the filter reaches the Parquet scan. The sort is a range-partitioned
    distributed sort; the result stays partitioned.
    """
    out = df
    if above is not None:
        out = out.where(F.col(cents) > F.lit(above))
    # The key spreads rows without an amount, or with a common one, over partitions.
    return out.orderBy(F.col(cents).desc_nulls_first(), key).select(
        F.col(key),
        F.col(cents).alias("cost_in_cents"),
        cents_to_dollars(F.col(cents)).alias("dollar_cost"),
    )


def lower_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``<group>, rows, median``: the value at rank ceil(rows / 2) of each group, for groups that fit one task."""
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    upward = Window.partitionBy(group).orderBy(value)
    return (
        counts.withColumn("__upto", F.sum("n").over(upward))
        .withColumn("__all", F.sum("n").over(Window.partitionBy(group)))
        .groupBy(group)
        .agg(F.max("__all").alias("rows"), F.min(F.when(F.col("__upto") * 2 >= F.col("__all"), F.col(value))).alias("median"))
    )


def large_group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The same for at most ``COMMON_KEYS`` groups of any size.

    Quantile sketches, merged over all tasks, give a lower and an upper bound of
    each median. Only the values between the bounds, a few in a thousand, are
    sorted; of those below only the number is needed.
    """
    share = F.array(F.lit(0.5 - MEDIAN_MARGIN), F.lit(0.5 + MEDIAN_MARGIN))
    bounds = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx(value, share, SKETCH_ACCURACY).alias("__bounds"))
    near = rows.join(F.broadcast(bounds), group).where(F.col(value) <= F.col("__bounds")[1])
    # Values below the bounds count together, as one that sorts first.
    counts = near.groupBy(group, "rows", F.when(F.col(value) >= F.col("__bounds")[0], F.col(value)).alias("__near")).agg(F.count(F.lit(1)).alias("n"))
    upward = Window.partitionBy(group).orderBy(F.col("__near").asc_nulls_first())
    reached = F.sum("n").over(upward) * 2 >= F.col("rows")
    return counts.withColumn("__reached", reached).where("__reached").groupBy(group, "rows").agg(F.min("__near").alias("median"))


def robust_scores(
    df: DataFrame,
    group: str,
    value: Column,
    min_rows: int,
    threshold: float,
    keep: list[str],
) -> DataFrame:
    """Robust z-scores of ``value`` against its group's median and MAD.

    Groups with fewer than ``min_rows`` values are not scored. The median and
    the median absolute deviation are exact lower medians. The most common
    groups are scored where their rows lie, so none of them fills a task. Output:
    ``keep`` columns, ``score`` (NULL when the MAD is 0) and ``is_anomaly``
    (|score| > threshold).
    """
    base = df.where(F.col(group).isNotNull() & value.isNotNull()).withColumn("__v", value)
    common = F.broadcast(common_keys(base, group))

    def scored(rows: DataFrame, medians: Callable, side: Callable) -> DataFrame:
        middle = medians(rows, group, "__v").where(F.col("rows") >= min_rows)
        moved = rows.join(side(middle.select(group, F.col("median").alias("__med"))), group)
        moved = moved.withColumn("__dev", F.abs(F.col("__v") - F.col("__med")))
        return moved.join(side(medians(moved, group, "__dev").select(group, F.col("median").alias("__mad"))), group)

    large = scored(base.join(common, group, "left_semi"), large_group_medians, F.broadcast)
    small = scored(base.join(common, group, "left_anti"), lower_medians, lambda table: table)
    score = F.when(F.col("__mad") != 0, (F.col("__v") - F.col("__med")) / (F.lit(1.4826) * F.col("__mad")))
    return large.unionByName(small).select(
        *keep,
        score.alias("score"),
        F.coalesce(F.abs(score) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
