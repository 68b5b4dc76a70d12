"""Completeness: the share of non-NULL values per field over a population.

A population is a parent table joined to the child rows that qualify it.
When each parent row counts once per qualifying child row (``grain="pair"``),
the pairs themselves are never built: the child side is first reduced to a
weight per key (rows that qualify), and the parent rows are joined to those
weights, one row per key. Sums of weights then equal counts over the pairs.
This keeps the join free of the fan-out and skew of a key that holds a large
share of the child rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.numeric import floor_percent


def child_weights(child: DataFrame, key: str, child_filter: Column) -> DataFrame:
    """``key, __w``: qualifying child rows per non-NULL key."""
    return (
        child.where(child_filter & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__w"))
    )


def filled_fields(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``key`` and, for each other field, true where it has a value and else NULL.

    Completeness needs no more, and a join moves it at a fraction of the size.
    """
    return df.select(key, *[F.when(F.col(f).isNotNull(), F.lit(True)).alias(f) for f in fields if f != key])


def cohort_weights(parent: DataFrame, child: DataFrame, key: str, child_filter: Column, grain: str = "pair") -> DataFrame:
    """Parent rows of the population with a weight column ``__w``.

    ``grain="pair"``: weight = qualifying child rows of the key (each pair
    counts). ``grain="parent"``: weight 1 for every parent row with at least
    one qualifying child row.
    """
    w = child_weights(child, key, child_filter)
    if grain == "pair":
        return parent.join(w, on=key, how="inner")
    if grain == "parent":
        return parent.join(w.select(key), on=key, how="left_semi").withColumn("__w", F.lit(1))
    raise ValueError(f"unknown grain {grain!r}")


def weighted_counts(weighted: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row: ``__n`` (population size) and ``__nn_<f>`` (non-NULL weight per field)."""
    w = F.col("__w")
    return weighted.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("__n"),
        *[F.coalesce(F.sum(F.when(F.col(f).isNotNull(), w)), F.lit(0)).alias(f"__nn_{f}") for f in fields],
    )


def completeness_row(counts: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """One row of ``floor(100 * non-NULL / n)`` per field, named by ``names[field]``."""
    n = F.col("__n")
    return counts.select(*[floor_percent(F.col(f"__nn_{f}"), n).alias(a) for f, a in names.items()])


def completeness_ranking(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``field, completeness_pct, completeness_rank`` with the field in upper case.

    Rank 1 is the least complete field; NULL percentages first; ties by field.
    The window has no partition, which is safe: it sees one row per field.
    """
    n = F.col("__n")
    pairs = ", ".join(f"'{f.upper()}', `__nn_{f}`" for f in fields)
    long = counts.select(n, F.expr(f"stack({len(fields)}, {pairs}) AS (field, __nn)"))
    pct = long.select("field", floor_percent(F.col("__nn"), n).alias("completeness_pct"))
    rank = F.row_number().over(Window.orderBy(F.col("completeness_pct").asc_nulls_first(), F.col("field")))
    return pct.select("field", "completeness_pct", rank.cast("bigint").alias("completeness_rank"))


def completeness_by(df: DataFrame, group: Mapping[str, Column], fields: Sequence[str], rows_alias: str = "rows") -> DataFrame:
    """Per group and field: ``<group...>, field, rows, completeness_pct`` over all rows."""
    agg = df.groupBy(*[c.alias(k) for k, c in group.items()]).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.col(f)).alias(f"__nn_{f}") for f in fields],
    )
    pairs = ", ".join(f"'{f}', `__nn_{f}`" for f in fields)
    long = agg.select(*group, "__n", F.expr(f"stack({len(fields)}, {pairs}) AS (field, __nn)"))
    return long.select(
        *group,
        "field",
        F.col("__n").cast("bigint").alias(rows_alias),
        floor_percent(F.col("__nn"), F.col("__n")).alias("completeness_pct"),
    )
