"""Histories: the versions of each key with the time in which each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.skew import common_keys


def _from_other_months(months: DataFrame, key: str, edge: Column, name: str) -> DataFrame:
    """Per key and month, ``edge`` as seen over the months of the key that have versions."""
    found = edge.over(Window.partitionBy(key).orderBy("month")).alias(name)
    return F.broadcast(months.select(F.col(key).alias("__key"), F.col("month").alias("__month"), found))


def validity_periods(versions: DataFrame, key: str, at: str, row: str) -> DataFrame:
    """``versions`` that differ from the one before, with ``valid_from`` and ``valid_to``.

    ``versions`` has one struct ``row`` per ``key`` and time ``at``, and should be
    stored, as it is read several times. ``valid_to`` is NULL for a key's last
    version. The most common keys are compared month by month, so that no task
    sorts all versions of such a key; what a month's first and last version need
    to know of the months around it is one row per month of at most 256 keys.
    """
    common = F.broadcast(common_keys(versions, key).withColumn("__common", F.lit(True)))
    month = F.when(F.col("__common"), F.trunc(F.to_date(at), "month"))
    split = versions.join(common, key, "left").select(key, at, row, month.alias("month"))
    inside = Window.partitionBy(key, "month").orderBy(at)

    def joined(rows: DataFrame, beyond: DataFrame) -> DataFrame:
        return rows.join(beyond, (F.col(key) == F.col("__key")) & (F.col("month") == F.col("__month")), "left").drop("__key", "__month")

    def months(rows: DataFrame, edge: Column) -> DataFrame:
        return rows.where(F.col("month").isNotNull()).groupBy(key, "month").agg(edge.alias("edge"))

    before = _from_other_months(months(split, F.max_by(row, at)), key, F.lag("edge"), "before")
    previous = F.coalesce("previous", "before")
    changed = joined(split.withColumn("previous", F.lag(row).over(inside)), before)
    changed = changed.where(~F.col(row).eqNullSafe(previous)).select(key, at, row, "month")
    after = _from_other_months(months(changed, F.min(at)), key, F.lead("edge"), "after")
    ended = joined(changed.withColumn("next", F.lead(at).over(inside)), after)
    return ended.select(key, row, F.col(at).alias("valid_from"), F.coalesce("next", "after").alias("valid_to"))
