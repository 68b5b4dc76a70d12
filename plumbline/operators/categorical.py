"""Categorical consistency: value domains, frequencies and spelling variants.

Text domains stay small while row counts grow, so every operator here first
reduces the rows to distinct raw values with counts (a partial aggregate) and
only then applies regular expressions or windows to those few values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.text import fold_spelling


def value_counts(
    df: DataFrame,
    c: str,
    normalizer: Callable[[Column], Column] | None = None,
    alias: str | None = None,
    min_count: int = 1,
    order: str | None = None,
    rows: str | None = None,
) -> DataFrame:
    """Rows per value of ``c`` (optionally normalized), NULL as its own group.

    ``rows`` names a column that says how many rows each row of ``df`` stands for.
    ``order``: ``None``, ``"value_desc"`` (value descending, NULL first) or
    ``"count_desc"``.
    """
    name = alias or c
    raw = df.groupBy(F.col(c).alias("__v")).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("count"))
    if normalizer is not None:
        raw = raw.groupBy(normalizer(F.col("__v")).alias("__v")).agg(F.sum("count").alias("count"))
    out = raw.select(F.col("__v").alias(name), F.col("count").cast("bigint").alias("count"))
    if min_count > 1:
        out = out.where(F.col("count") >= min_count)
    if order == "value_desc":
        out = out.orderBy(F.col(name).desc_nulls_first())
    elif order == "count_desc":
        out = out.orderBy(F.col("count").desc())
    return out


def value_domain(df: DataFrame, c: str) -> DataFrame:
    """Distinct raw values of ``c``, NULL included once."""
    return df.select(c).distinct()


def values_matching(df: DataFrame, c: str, predicate: Callable[[Column], Column]) -> DataFrame:
    """Distinct non-NULL raw values of ``c`` for which ``predicate`` holds."""
    return df.select(c).where(F.col(c).isNotNull()).distinct().where(predicate(F.col(c)))


def cardinality_change(df: DataFrame, c: str, normalizer: Callable[[Column], Column]) -> DataFrame:
    """``count, distinct_statuses``: distinct non-NULL values before and after normalizing."""
    d = df.select(c).where(F.col(c).isNotNull()).distinct()
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count_distinct(normalizer(F.col(c))).cast("bigint").alias("distinct_statuses"),
    )


def dependency_violations(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Functional-dependency breaks: ``rule, key_value, distinct_values``.

    For each ``(determinant, dependent)`` pair, the non-NULL determinant
    values whose rows hold two or more distinct non-NULL dependent values.
    Spark plans the distinct count as a grouped aggregate over
    (determinant, dependent) first, so a determinant on many rows is reduced
    to its few distinct dependents before it reaches one task.
    """
    parts = []
    for det, dep in rules:
        parts.append(
            df.where(F.col(det).isNotNull())
            .groupBy(F.col(det).cast("string").alias("key_value"))
            .agg(F.count_distinct(F.col(dep)).cast("bigint").alias("distinct_values"))
            .where(F.col("distinct_values") > 1)
            .select(F.lit(f"{det}->{dep}").alias("rule"), "key_value", "distinct_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spelling_counts(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``field, raw_value, rows, normalized`` for every non-NULL raw value of each source.

    ``sources`` holds ``(field label, table, column)``.
    """
    parts = []
    for label, df, c in sources:
        parts.append(
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("raw_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(label).alias("field"), "raw_value", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("normalized", fold_spelling(F.col("raw_value")))


def spelling_clusters(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Raw spellings whose folded form is shared by another raw spelling of the same field.

    Output: ``field, normalized, raw_value, count``.
    """
    sc = spelling_counts(sources)
    w = Window.partitionBy("field", "normalized")
    return (
        sc.withColumn("__variants", F.count(F.lit(1)).over(w))
        .where(F.col("__variants") > 1)
        .select("field", "normalized", "raw_value", F.col("rows").alias("count"))
    )


def standardize_spellings(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Map every raw spelling to the most used raw spelling of its folded form.

    Output: ``field, raw_value, normalized, canonical_value, rows``. Ties go
    to the smallest value in code-point order.
    """
    sc = spelling_counts(sources)
    canon = sc.groupBy("field", "normalized").agg(
        F.min_by(F.col("raw_value"), F.struct(-F.col("rows"), F.col("raw_value"))).alias(
            "canonical_value"
        )
    )
    return sc.join(canon, on=["field", "normalized"], how="inner").select(
        "field", "raw_value", "normalized", "canonical_value", "rows"
    )
