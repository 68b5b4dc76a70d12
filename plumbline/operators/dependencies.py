"""Functional dependencies between columns, found from the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows read to tell frequent values and the order of the fields. Both decide where rows are counted, not what is counted.
LOOK_ROWS = 100_000
# A value on a larger share of these rows is frequent, or one that would fill a group alone; never one on so few rows.
FREQUENT_SHARE, FREQUENT_ROWS = 0.005, 10
# Rows with values of one field that are counted together in memory, about.
GROUP_ROWS = 100_000

# Between the values of a row that are sent as one text.
SEPARATOR, ESCAPE = "\x1f", "\x1e"

FOUND = "field int, other int, value string, top long, rows long, values long, largest long, spared long"


def _as_text(df: DataFrame, field: str) -> Column:
    """Different text for different values, short and without separators."""
    kind, c = df.schema[field].dataType, F.col(field).cast("string")
    if isinstance(kind, T.TimestampNTZType):
        # Seconds since 1970 are half as long as a date and time.
        seconds = (F.col(field) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")
        c = F.rtrim(seconds.cast("string"), F.lit("0"))
    if isinstance(kind, T.StringType):
        for old, new in ((ESCAPE, f"{ESCAPE}0"), (SEPARATOR, f"{ESCAPE}1")):
            c = F.replace(c, F.lit(old), F.lit(new))
    return c.alias(field)


def _frequent_values(texts: DataFrame, total: int) -> dict[str, tuple[int, list[str]]]:
    """Distinct values and frequent values of each field among up to about ``LOOK_ROWS`` rows."""
    some = texts.sample(min(1.0, LOOK_ROWS / total), seed=1) if total > LOOK_ROWS else texts
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in texts.columns])
    least = max(FREQUENT_ROWS, min(total, LOOK_ROWS) * min(FREQUENT_SHARE, GROUP_ROWS / max(total, 1)))
    counted = some.select(F.inline(cells)).where("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("field").agg(F.count(F.lit(1)), F.collect_list(F.when(F.col("n") > least, F.col("value"))))
    return {field: (distinct, frequent) for field, distinct, frequent in found.collect()}


def _count_group(i: int, rows: pa.Table, n_fields: int) -> pa.Table:
    """Counts over all rows of some values of field ``i``; ``FOUND`` has the columns.

    For each other field a row without a value sums up the values of field
    ``i``; a row with a value of the other field has the most rows that it
    shares with one value of field ``i``.
    """
    sums, shared = [], []
    value = pc.list_element(pc.split_pattern(rows["row"], SEPARATOR, max_splits=1), 0).combine_chunks().dictionary_encode().indices.to_numpy()
    known, repeated = rows["known"].to_numpy(), np.bincount(value)[value] > 1
    n_values = int(value.max()) + 1
    cells = pc.split_pattern(rows["row"].filter(pa.array(repeated)).combine_chunks(), SEPARATOR).flatten()
    for j in range(n_fields):
        both = known >> j & 1 == 1
        if j == i or not both.any():
            continue
        n, most = np.bincount(value[both]), np.ones(n_values, np.int64)
        if j > i and (met := both[repeated]).any():
            match = cells.take(pa.array(np.flatnonzero(met) * (n_fields - i) + j - i)).dictionary_encode()
            width = len(match.dictionary)
            pairs, times = np.unique(value[repeated][met].astype(np.int64) * width + match.indices.to_numpy(), return_counts=True)
            pairs, times = pairs[times > 1], times[times > 1]
            top = np.zeros(width, np.int64)
            np.maximum.at(most, pairs // width, times)
            np.maximum.at(top, pairs % width, times)
            if len(at := np.flatnonzero(top)):
                shared.append((j, i, match.dictionary.take(pa.array(at)), top[at]))
        sums.append((i, j, None, None, int(n.sum()), int((n > 0).sum()), int(n.max()), int((most - 1).sum())))
    names = [c.split()[0] for c in FOUND.split(", ")]
    types = [pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 5]
    schema = pa.schema(list(zip(names, types, strict=True)))
    tables = [pa.table([pa.array(c, t) for c, t in zip(zip(*sums, strict=True), types, strict=True)], schema=schema)] if sums else [schema.empty_table()]
    for j, i, value, top in shared:
        n = len(top)
        pair = [pa.array(np.full(n, k, np.int32)) for k in (j, i)]
        tables.append(pa.table([*pair, value, pa.array(top), *[pa.nulls(n, pa.int64())] * 4], schema=schema))
    return pa.concat_tables(tables)


def _count_frequent(cells: DataFrame, n_fields: int) -> DataFrame:
    """The same counts for frequent values, whose pairs are combined before each shuffle."""
    others = [
        F.when(
            (F.col("field") != j) & (F.col("known").bitwiseAND(1 << j) != 0),
            F.struct(F.lit(j).alias("other"), F.when(F.col("field") < j, F.get("row", F.lit(j) - F.col("field"))).alias("match")),
        )
        for j in range(n_fields)
    ]
    pairs = (
        cells.withColumn("row", F.split("row", SEPARATOR))
        .select("field", "value", F.inline(F.array_compact(F.array(*others))))
        .groupBy("field", "value", "other", "match")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each pair counts for its first value and, if it is repeated, for its second one.
    ways = F.array(
        F.struct("field", "other", "value", F.lit(True).alias("whole"), F.when(F.col("match").isNotNull(), F.col("n")).alias("top")),
        F.struct(F.col("other").alias("field"), F.col("field").alias("other"), F.col("match").alias("value"), F.lit(False).alias("whole"), F.col("n").alias("top")),
    )
    each = (
        pairs.select("n", F.inline(ways))
        .where("whole OR value IS NOT NULL AND n > 1")
        .groupBy("field", "other", "value", "whole")
        .agg(F.sum("n").alias("n"), F.max("top").alias("top"))
    )

    def whole(c: Column) -> Column:
        return F.when(F.col("whole"), c)

    return each.select(
        "field", "other", F.when(~F.col("whole"), F.col("value")).alias("value"), F.when(~F.col("whole"), F.col("top")).alias("top"),
        whole(F.col("n")).alias("rows"), whole(F.lit(1)).cast("long").alias("values"), whole(F.col("n")).alias("largest"),
        whole(F.coalesce("top", F.lit(1)) - 1).alias("spared"),
    )


def discover_dependencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """How nearly each field determines each other one, over rows where both are set.

    Output, one row per ordered pair of fields: ``determinant, dependent,
    rows, determinant_values, violations, baseline_violations``. Violations are
    the fewest rows to remove so that every determinant value has one dependent
    value; the baseline is the same for a determinant that never changes.

    A row goes once to each of its values, together with its values of the
    fields that have fewer distinct ones, and all pairs are counted there. So
    a row is sent once per field and not once per pair of fields. Values on
    many rows would fill single tasks; their pairs are few, and are combined
    before their shuffle. Up to 62 fields.
    """
    spark, n_fields = df.sparkSession, len(fields)
    texts = df.select(*[_as_text(df, f) for f in fields])
    total = df.count()
    seen = _frequent_values(texts, total)
    order = sorted(fields, key=lambda f: -seen.get(f, (0, []))[0])
    places = [F.col(f"f{i}") for i in range(n_fields)]
    known = sum((F.when(c.isNotNull(), F.lit(1 << i)).otherwise(0).cast("long") for i, c in enumerate(places)), F.lit(0).cast("long"))
    cells = F.array(*[
        F.struct(
            F.lit(i).alias("field"), places[i].alias("value"), places[i].isin(seen.get(f, (0, []))[1]).alias("frequent"),
            F.substring_index("row", SEPARATOR, i - n_fields).alias("row"),
        )
        for i, f in enumerate(order)
    ])
    row = F.concat_ws(SEPARATOR, *[F.coalesce(c, F.lit("")) for c in places])
    cells = texts.select(*order).toDF(*[f"f{i}" for i in range(n_fields)]).withColumns({"known": known, "row": row}).select("known", F.inline(cells)).where("value IS NOT NULL")
    # Each group has values of one field, so rows are sent without the field's number and without the value itself.
    part = F.pmod(F.xxhash64("value"), F.lit(1 + total // GROUP_ROWS))
    rare = (
        cells.where(~F.col("frequent"))
        .select("known", "row", (part * n_fields + F.col("field")).alias("group"))
        .groupBy("group")
        .applyInArrow(lambda key, rows: _count_group(key[0].as_py() % n_fields, rows, n_fields), FOUND)
    )
    found = (
        rare.unionByName(_count_frequent(cells.where("frequent"), n_fields))
        .groupBy("field", "other", "value")
        .agg(F.max("top").alias("top"), *[F.sum(c).alias(c) for c in ("rows", "values", "spared")], F.max("largest").alias("largest"))
    )
    zero = F.lit(0).cast("long")
    both_ways = F.array(
        F.struct(F.col("field").alias("i"), F.col("other").alias("j"), "rows", "values", F.coalesce("spared", F.col("top") - 1).alias("spared"), zero.alias("largest")),
        F.struct(F.col("other").alias("i"), F.col("field").alias("j"), zero.alias("rows"), zero.alias("values"), zero.alias("spared"), "largest"),
    )
    every = spark.range(n_fields).select(F.col("id").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.lit(n_fields - 1))).alias("j")).where("i <> j")
    counts = (
        found.select(F.inline(both_ways))
        .unionByName(every.select("i", "j", *[zero.alias(c) for c in ("rows", "values", "spared", "largest")]))
        .groupBy("i", "j")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "values", "spared")], F.max("largest").alias("largest"))
    )
    names = F.array(*[F.lit(f) for f in order])
    return counts.select(
        F.get(names, F.col("i")).alias("determinant"),
        F.get(names, F.col("j")).alias("dependent"),
        "rows",
        F.col("values").alias("determinant_values"),
        (F.col("rows") - F.col("values") - F.col("spared")).alias("violations"),
        (F.col("rows") - F.col("largest")).alias("baseline_violations"),
    )
