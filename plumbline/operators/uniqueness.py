"""Uniqueness checks: repeated keys, surplus rows, repeated value combinations.

Every operator groups with Spark's two-phase hash aggregate, so a key held by
a large share of the rows is combined inside each map task before the
shuffle; no task ever receives more than one partial row per key and input
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numeric import percent_text


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key value: ``key, n``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def duplicate_key_count(df: DataFrame, key: str, alias: str = "duplicates") -> DataFrame:
    """Number of distinct non-NULL keys that occur on two or more rows."""
    return key_counts(df, key).agg(F.count_if(F.col("n") > 1).alias(alias))


def duplicate_rate(df: DataFrame, key: str) -> DataFrame:
    """``all_orders, distinct_orders, duplicate_order_percentage``.

    Surplus rows as a share of the rows with a key, as exact percent text.
    Counting distinct keys by a grouped count keeps the hot-key combine on
    the map side, where a ``COUNT(DISTINCT)`` would expand the rows.
    """
    kc = key_counts(df, key).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("all_orders"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_orders"),
    )
    return kc.select(
        "all_orders",
        "distinct_orders",
        percent_text(F.col("all_orders") - F.col("distinct_orders"), F.col("all_orders")).alias(
            "duplicate_order_percentage"
        ),
    )


def duplicate_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Value combinations of ``cols`` on more than one row, most frequent first.

    NULLs group together, as in SQL ``GROUP BY``.
    """
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .orderBy(F.col("count").desc(), *cols)  # most counts tie; the values spread them over partitions
    )


def heavy_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` non-NULL keys with most rows; ties by key ascending.

    ``orderBy(...).limit(k)`` plans as a distributed top-k
    (``TakeOrderedAndProject``), so only k rows per partition reach the
    final merge.
    """
    return (
        key_counts(df, key)
        .select(F.col(key), F.col("n").alias("count"))
        .orderBy(F.col("count").desc(), F.col(key).asc())
        .limit(k)
    )


def latest_per_key(df: DataFrame, key: str, version: Column, count_alias: str | None = None) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``version``.

    ``max_by`` over a struct of all columns is an ordinary partial aggregate,
    so a key repeated on many rows is reduced map-side; no window sorts the
    rows of a key together.
    """
    cols = df.columns
    agg = [F.max_by(F.struct(*[F.col(c) for c in cols]), version).alias("__row")]
    if count_alias:
        agg.append(F.count(F.lit(1)).alias(count_alias))
    out = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(*agg)
    extra = [F.col(count_alias).cast("bigint").alias(count_alias)] if count_alias else []
    return out.select(*[F.col("__row")[c].alias(c) for c in cols], *extra)


def version_conflicts(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per key on two or more rows: ``rows, versions, differing_fields``.

    ``versions`` counts distinct rows over ``fields`` (NULLs equal each
    other); ``differing_fields`` names the fields with two or more distinct
    values, NULL counting as a value, in ascending order.

    The first aggregate collapses exact replays, the second compares the
    surviving versions with min/max per field, which avoids one distinct
    aggregate (and one row expansion) per field.
    """
    versions = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"), *fields)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_field = []
    for f in fields:
        c = F.col(f)
        if dict(versions.dtypes)[f] == "boolean":
            c = c.cast("int")
        per_field += [
            F.min(c).alias(f"__min_{f}"),
            F.max(c).alias(f"__max_{f}"),
            F.count(c).alias(f"__nn_{f}"),
        ]
    g = versions.groupBy("__key").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        *per_field,
    )
    g = g.where(F.col("rows") > 1)

    def differs(f: str) -> Column:
        some_null_some_value = (F.col(f"__nn_{f}") > 0) & (F.col(f"__nn_{f}") < F.col("versions"))
        return (F.col(f"__min_{f}") != F.col(f"__max_{f}")) | some_null_some_value

    names = F.array_compact(F.array(*[F.when(differs(f), F.lit(f)) for f in sorted(fields)]))
    return g.select(
        F.col("__key").alias(key),
        "rows",
        "versions",
        names.alias("differing_fields"),
    )
