"""Column profiles and approximate statistics.

The exact profile runs two aggregates per table: one over the rows for
counts and text lengths, and one over (column, value) pairs for distinct
counts. The pairs are combined map-side, so each task ships at most one row
per distinct value of each column it saw.

The approximate operators bound their memory by construction: HyperLogLog++
sketches per hash bucket for distinct counts, Greenwald-Khanna summaries for quantiles and a
frequent-items summary (at most 1/support candidates) for heavy keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hash buckets of the distinct-count sketch, and the coarsest sketch a bucket
# may use (HyperLogLog++ is least reliable at large relative errors).
SKETCH_BUCKETS = 64
MAX_BUCKET_RSD = 0.05


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: ``table_name, column_name, rows, nulls, distinct_values,
    min_length, max_length, empty_strings``; the length fields are NULL for
    non-text columns."""
    fields = df.schema.fields
    text = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"{f.name}__nn"))
        if f.name in text:
            aggs += [
                F.min(F.length(c)).alias(f"{f.name}__minlen"),
                F.max(F.length(c)).alias(f"{f.name}__maxlen"),
                F.count_if(c == "").alias(f"{f.name}__empty"),
            ]
    stats = df.agg(*aggs)
    null_long = "CAST(NULL AS BIGINT)"
    parts = []
    for f in fields:
        n = f.name
        if n in text:
            parts.append(f"'{n}', `{n}__nn`, CAST(`{n}__minlen` AS BIGINT), CAST(`{n}__maxlen` AS BIGINT), CAST(`{n}__empty` AS BIGINT)")
        else:
            parts.append(f"'{n}', `{n}__nn`, {null_long}, {null_long}, {null_long}")
    long = stats.select(
        F.col("__rows"),
        F.expr(f"stack({len(fields)}, {', '.join(parts)}) AS (column_name, __nn, min_length, max_length, empty_strings)"),
    )

    values = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast("string").alias("v")) for f in fields])
        ).alias("__p")
    ).select(F.col("__p.c").alias("column_name"), F.col("__p.v").alias("v"))
    distinct = (
        values.where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = long.join(distinct, on="column_name", how="left")
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__rows").cast("bigint").alias("rows"),
        (F.col("__rows") - F.col("__nn")).cast("bigint").alias("nulls"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_length",
        "max_length",
        "empty_strings",
    )


def approx_distinct(df: DataFrame, c: str, rsd: float, buckets: int = SKETCH_BUCKETS) -> DataFrame:
    """``rows``, ``keyed_rows`` (exact) and ``estimate`` of distinct non-NULL values of ``c``.

    The values are split into ``buckets`` disjoint sets by a hash of the
    value, each set gets its own HyperLogLog++ sketch, and the estimates are
    summed. Errors of the per-bucket sketches are independent, so a
    per-bucket relative error of ``rsd * sqrt(buckets)`` gives the sum the
    requested ``rsd``, with sketches about ``buckets`` times smaller than
    one sketch of that accuracy. Small sketches keep each task's partial
    aggregate cheap to update and ship, and the final merge is spread over
    one group per bucket instead of landing on a single task.
    """
    per_bucket = min(rsd * math.sqrt(buckets), MAX_BUCKET_RSD)
    v = F.col(c)
    bucket = F.when(v.isNotNull(), F.pmod(F.xxhash64(v), F.lit(buckets)))
    parts = df.groupBy(bucket.alias("__b")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(v).alias("__keyed"),
        F.approx_count_distinct(v, per_bucket).alias("__est"),
    )
    return parts.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__keyed"), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.coalesce(F.sum("__est"), F.lit(0)).cast("double").alias("estimate"),
    )


def approx_quantiles(df: DataFrame, c: str, probabilities: list[float], accuracy: int) -> DataFrame:
    """One row per probability: ``quantile, <c>``; rank error at most n / accuracy."""
    q = df.where(F.col(c).isNotNull()).agg(
        F.percentile_approx(F.col(c), probabilities, accuracy).alias("__q")
    )
    pairs = ", ".join(f"CAST({p!r} AS DOUBLE), __q[{i}]" for i, p in enumerate(probabilities))
    return q.select(F.expr(f"stack({len(probabilities)}, {pairs}) AS (quantile, {c})"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Non-NULL keys on at least ``share`` of the rows, with their row counts.

    A frequent-items pass (one bounded summary per partition) proposes at most
    about 1/support candidates; a second pass counts only those candidates,
    exactly, after a broadcast semi-join whose size that bound fixes. No
    per-key count of the whole table is ever shuffled.
    """
    support = share * 0.5
    cand = df.freqItems([key], support).select(F.explode(F.col(f"{key}_freqItems")).alias(key)).where(
        F.col(key).isNotNull()
    )
    n = df.select(F.count(F.lit(1))).scalar()
    counts = (
        df.join(F.broadcast(cand), on=key, how="left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("est_rows"))
    )
    return counts.where(F.col("est_rows") >= F.lit(share) * n)
