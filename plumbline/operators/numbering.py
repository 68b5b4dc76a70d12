"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.skew import common_keys
from plumbline.sources import store

# Equal rows are written out in chunks of this many.
CHUNK_ROWS = 100_000


def number_rows(df: DataFrame, key: str, order: Sequence[str], name: str, work_path: str) -> DataFrame:
    """Every row of ``df`` with its number within its ``key``, from 1, ascending by ``order``.

    ``key`` and ``order`` together must be all columns of ``df``, so that tied
    rows are equal. NULL is a key of its own and sorts first.

    The rows of a key meet in one task, which numbers them after a single
    shuffle. A few of the most common keys, and NULL, may hold most rows; those
    are numbered over all tasks, for which they are stored at ``work_path``.
    """
    columns = [key, *order]
    # Collected, so that both parts split the rows by the same keys.
    found = [row[0] for row in common_keys(df, key).collect()]
    common = F.col(key).isNull() | F.col(key).isin(found)
    number = F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")
    rest = df.where(~common).select(*columns, number.alias(name))
    return rest.unionByName(_number_common(df.where(common), key, order, name, work_path))


def _number_common(df: DataFrame, key: str, order: Sequence[str], name: str, work_path: str) -> DataFrame:
    """The same for few keys of any size.

    Rows are sorted over all tasks, numbered within their part of the sort, and
    moved on by what earlier parts hold of the same key. That is at most one key
    per part, the one which the part starts with, so these moves are broadcast.
    The sorted rows are stored at ``work_path``, so a task that is run again
    finds the same parts.
    """
    columns = [key, *order]
    parts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies")).repartitionByRange(*columns)
    store.overwrite(parts.withColumn("__part", F.spark_partition_id()), work_path)
    parts = store.read(df.sparkSession, work_path)

    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    moved = (
        parts.groupBy("__part", key)
        .agg(F.sum("__copies").alias("__rows"))
        .select("__part", F.col(key).alias("__key"), F.sum("__rows").over(earlier).alias("__moved"))
        .where(F.col("__moved") > 0)
    )
    within = Window.partitionBy("__part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("__before", F.coalesce(F.sum("__copies").over(within), F.lit(0)))
    same = (placed["__part"] == moved["__part"]) & placed[key].eqNullSafe(moved["__key"])
    last = F.col("__before") + F.col("__copies")
    return (
        placed.join(F.broadcast(moved), same, "left")
        .select(*columns, (F.col("__before") + F.coalesce("__moved", F.lit(0))).alias("__before"), "__copies")
        .select(*columns, last.alias("__last"), F.explode(F.sequence(F.col("__before") + 1, last, F.lit(CHUNK_ROWS))).alias("__first"))
        .select(*columns, F.explode(F.sequence("__first", F.least("__last", F.col("__first") + CHUNK_ROWS - 1))).alias(name))
    )
