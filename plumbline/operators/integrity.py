"""Cross-table integrity: orphans, childless parents and related pairs.

Keys are never assumed unique on either side. Where only membership
matters, the parent side is reduced to its distinct keys before the join.
Child rows with a very common key, or without one, are matched where they lie
(see ``skew``). Summaries join per-key counts, one
row per key on each side, so a key that holds a large share of the child
rows costs one row in the join instead of a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline.operators.skew import look_up


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def orphans(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    pad_parent: T.StructType | None = None,
    pad_prefix: str = "",
) -> DataFrame:
    """Child rows whose key matches no parent row, a NULL key included.

    With ``pad_parent``, the parent's columns follow as typed NULLs under
    ``pad_prefix``, the shape of an outer join that found no match.
    Rows are ordered by key descending, NULL keys first.
    """
    out = look_up(child, distinct_keys(parent, key).withColumn("__matched", F.lit(True)), key)
    out = out.where(F.col("__matched").isNull()).drop("__matched")
    if pad_parent is not None:
        out = out.select(
            *child.columns,
            *[F.lit(None).cast(f.dataType).alias(pad_prefix + f.name) for f in pad_parent.fields],
        )
    # The other columns spread rows without a key over partitions.
    return out.orderBy(F.col(key).desc_nulls_first(), *[c for c in child.columns if c != key])


def childless(parent: DataFrame, child: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """Parent rows with a non-NULL key that no child row names."""
    return (
        parent.where(F.col(key).isNotNull())
        .join(distinct_keys(child, key), on=key, how="left_anti")
        .select(*keep)
    )


def related_pairs(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    parent_filter: Column,
    child_filter: Column,
    child_prefix: str,
) -> DataFrame:
    """Every (parent row, child row) pair with equal non-NULL keys passing both filters.

    Child columns are renamed with ``child_prefix``. The output is the pair
    set itself, so a hot key contributes its true number of pairs; adaptive
    execution splits a skewed child partition across tasks.
    """
    p = parent.where(parent_filter & F.col(key).isNotNull())
    c = child.where(child_filter & F.col(key).isNotNull()).select(
        *[F.col(n).alias(child_prefix + n) for n in child.columns]
    )
    return p.join(c, p[key] == c[child_prefix + key], "inner")


def key_match_summary(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """``line_rows, matched_lines, null_key_lines, orphan_lines, order_rows, orders_without_lines``.

    Both sides are first counted per key (map-side combine), then the two
    count tables meet in one full outer join with at most one row per key on
    each side.
    """
    cc = child.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__c"))
    pc = parent.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__p"))
    j = cc.join(pc, on="__k", how="full_outer")
    k, c, p = F.col("__k"), F.col("__c"), F.col("__p")
    z = F.lit(0)
    out = j.agg(
        F.coalesce(F.sum(c), z).alias("line_rows"),
        F.coalesce(F.sum(F.when(k.isNotNull() & p.isNotNull(), c)), z).alias("matched_lines"),
        F.coalesce(F.sum(F.when(k.isNull(), c)), z).alias("null_key_lines"),
        F.coalesce(F.sum(F.when(k.isNotNull() & p.isNull(), c)), z).alias("orphan_lines"),
        F.coalesce(F.sum(p), z).alias("order_rows"),
        F.coalesce(F.sum(F.when(k.isNotNull() & c.isNull(), p)), z).alias("orders_without_lines"),
    )
    return out.select(*[F.col(n).cast("bigint").alias(n) for n in out.columns])


def flag_unmatched(child: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``child`` with a boolean ``flag``: non-NULL key that matches no parent key."""
    j = look_up(child, distinct_keys(parent, key).withColumn("__matched", F.lit(True)), key)
    return j.withColumn(
        flag, F.col(key).isNotNull() & F.col("__matched").isNull()
    ).drop("__matched")
