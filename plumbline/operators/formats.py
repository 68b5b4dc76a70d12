"""Formats of text values, as the basis for validity rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_format(c: Column) -> Column:
    """The value with 'a' for each run of letters and '9' for each run of ASCII digits."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}+", "a"), "[0-9]+", "9")


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per column and format of each batch; columns come as pairs of value and format."""
    for batch in batches:
        for name in batch.schema.names[::2]:
            value = batch[name]
            cells = pa.table({"format": batch[f"{name} format"], "value": value, "length": pc.utf8_length(value).cast(pa.int64())})
            found = cells.filter(value.is_valid()).group_by("format").aggregate(
                [("length", "count"), ("length", "min"), ("length", "max"), ("value", "min")]
            )
            counted = [found[c] for c in ("format", "length_count", "length_min", "length_max", "value_min")]
            names = ["column_name", "format", "rows", "min_length", "max_length", "example"]
            yield from pa.table([pa.repeat(name, len(found)), *counted], names=names).to_batches()


def value_formats(df: DataFrame, table_name: str) -> DataFrame:
    """Each format of each text column, with how many values have it, their lengths and the smallest of them.

    NULLs have no format. All columns are counted in one scan. Each batch of
    rows is combined as it is read: Spark sorts the input of an aggregate that
    keeps a text, and would hold all values of a task for it.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = [c for n in names for c in (F.col(n), text_format(F.col(n)).alias(f"{n} format"))]
    combined = df.select(*pairs).mapInArrow(
        _combine, "column_name string, format string, rows long, min_length long, max_length long, example string"
    )
    return combined.groupBy(F.lit(table_name).alias("table_name"), "column_name", "format").agg(
        F.sum("rows").alias("rows"), F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"), F.min("example").alias("example")
    )
