"""Format validity: pattern shares, character sets and timestamp shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import timestamps as ts
from plumbline.functions.numeric import percent_text
from plumbline.functions.text import NON_ASCII, NOT_ASCII_ALNUM_SPACE


def pattern_validity(df: DataFrame, c: str, pattern: str) -> DataFrame:
    """``total_row, valid_rows, validity_percentage`` over all rows; NULL is invalid."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_row"),
        F.count_if(F.coalesce(F.col(c).rlike(pattern), F.lit(False))).alias("valid_rows"),
    )
    return agg.select(
        F.col("total_row").cast("bigint"),
        F.col("valid_rows").cast("bigint"),
        percent_text(F.col("valid_rows"), F.col("total_row")).alias("validity_percentage"),
    )


def charset_check(df: DataFrame, c: str, label: str = "foreign_character_check") -> DataFrame:
    """Each distinct value labelled 'matching' when it holds only ASCII letters,
    digits and ASCII white space; NULL is 'not matching', '' is 'matching'."""
    v = F.col(c)
    return df.select(c).distinct().select(
        v,
        F.when(v.isNotNull() & ~v.rlike(NOT_ASCII_ALNUM_SPACE), F.lit("matching"))
        .otherwise(F.lit("not matching"))
        .alias(label),
    )


def non_ascii_values(df: DataFrame, c: str) -> DataFrame:
    """Distinct values with a character above U+007F, with their row counts."""
    return (
        df.groupBy(c)
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .where(F.col(c).rlike(NON_ASCII))
    )


def format_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``not_valid_rows_<c>, null_rows_<c>`` for each timestamp column.

    A value is malformed when its text is not 'YYYY-MM-DD HH:MM:SS' with a
    month 01-12; NULL is counted separately, never as malformed.
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(ts.is_malformed(F.col(c))).cast("bigint").alias(f"not_valid_rows_{c}"),
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_rows_{c}"),
        ]
    return df.agg(*aggs)


def calendar_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text timestamp column: ``column_name, null_rows, malformed_rows, impossible_rows``.

    Each row counts in the first class that applies: NULL, then not laid out
    as 'DDDD-DD-DD DD:DD:DD', then laid out but naming no real time.
    """
    aggs = []
    for c in cols:
        v = F.col(c)
        laid_out = ts.has_layout(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v.isNotNull() & ~laid_out).alias(f"{c}__bad"),
            F.count_if(v.isNotNull() & laid_out & ~ts.is_real_time(v)).alias(f"{c}__impossible"),
        ]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__null`, `{c}__bad`, `{c}__impossible`" for c in cols)
    out = one.select(
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, null_rows, malformed_rows, impossible_rows)")
    )
    return out.select(
        "column_name",
        *[F.col(n).cast("bigint").alias(n) for n in ("null_rows", "malformed_rows", "impossible_rows")],
    )
