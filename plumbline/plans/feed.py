"""Jobs over the text order export: load, quarantine, merge and compare.

The loader keeps each (file, row) once, writes accepted rows to a typed table
and rejected rows to a quarantine table, both partitioned by the month the
export arrived. Rows are appended only when their (file, row) is not yet
stored, so a rerun after a stop, or a file delivered twice, never duplicates
a row; the membership check joins on the month too, so Spark reads only the
stored partitions of the months being loaded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline import session
from plumbline.operators import history, uniqueness, validity
from plumbline.sources import feed as feedparse
from plumbline.sources import buckets, store
from plumbline.sources.tables import ORDER_FIELD_NAMES, ORDER_FIELDS, ORDER_FEED, ORDER_TIMESTAMPS, order_feed, shop_orders

KEY = "order_id"
VERSION = "version"

ACCEPTED_SCHEMA = T.StructType(
    [ORDER_FEED["file_name"], ORDER_FEED["row_no"], ORDER_FEED["received_at"]]
    + [T.StructField(n, t, True) for n, t in ORDER_FIELDS]
)
QUARANTINE_SCHEMA = T.StructType(
    [ORDER_FEED["file_name"], ORDER_FEED["row_no"], ORDER_FEED["received_at"],
     T.StructField("bad_fields", T.ArrayType(T.StringType(), True), True)]
    + [T.StructField(n, T.StringType(), True) for n in ORDER_FIELD_NAMES]
)


# Partition column of the stored export tables: arrival month, 'yyyy-MM'.
MONTH = "received_month"


def _stored_order(schema: T.StructType) -> T.StructType:
    """Schema as read back from a table partitioned by arrival month (partition column last)."""
    return T.StructType(schema.fields + [T.StructField(MONTH, T.StringType(), True)])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col("received_at"), "yyyy-MM"))


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Distinct file rows of the export, parsed."""
    return feedparse.parse_feed(feedparse.distinct_file_rows(feed))


def ingest(spark: SparkSession, feed: DataFrame, typed_path: str, quarantine_path: str) -> int:
    """Append new accepted and rejected rows to their tables, each (file, row) once, and return how many were new.

    Rows that either table holds are left out before anything is parsed. The
    others are parsed once, into a staged table that both appends read. Stored
    rows are compared only in the months that the export's rows fall in.
    """
    key = [MONTH, *feedparse.FEED_KEY]
    tables = ((typed_path, ACCEPTED_SCHEMA), (quarantine_path, QUARANTINE_SCHEMA))
    new, months = _with_month(feed), None
    if any(store.exists(spark, path) for path, _ in tables):
        months = store.touched_partitions(_with_month(feed.select("received_at")), MONTH)
    for path, schema in tables:
        new = store.missing_rows(spark, new, path, key, _stored_order(schema), months)
    parsed = parsed_feed(new)
    staged_path = os.path.join(os.path.dirname(typed_path), "staged")
    store.overwrite(parsed, staged_path)
    staged = store.read(spark, staged_path, parsed.schema)
    count = staged.count()
    if count:
        for rows, path in ((feedparse.accepted(staged), typed_path), (feedparse.rejected(staged), quarantine_path)):
            _with_month(rows).write.mode("append").partitionBy(MONTH).parquet(path)
    return count


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in ACCEPTED_SCHEMA.fields]
    if not store.exists(spark, path):
        return spark.createDataFrame([], ACCEPTED_SCHEMA)
    return spark.read.schema(_stored_order(ACCEPTED_SCHEMA)).parquet(path).select(*cols)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in QUARANTINE_SCHEMA.fields]
    if not store.exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(_stored_order(QUARANTINE_SCHEMA)).parquet(path).select(*cols)


def _feed_paths(spark: SparkSession, root: str) -> tuple[str, str]:
    base = session.job_dir(spark, "order_feed_load", root)
    return f"{base}/typed", f"{base}/quarantine"


def load_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Parse the export into the typed table (and the quarantine); return the typed rows."""
    typed, quarantine = _feed_paths(spark, root)
    ingest(spark, order_feed(spark, root), typed, quarantine)
    return read_typed(spark, typed)


def order_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Export rows that fail to parse, with every failing field named."""
    typed, quarantine = _feed_paths(spark, root)
    ingest(spark, order_feed(spark, root), typed, quarantine)
    return read_quarantine(spark, quarantine).select("file_name", "row_no", "bad_fields")


def accepted_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted export rows, parsed on the fly (no table written)."""
    return feedparse.accepted(parsed_feed(order_feed(spark, root)))


def timestamp_calendar_validity(spark: SparkSession, root: str) -> DataFrame:
    """Missing, malformed and impossible text timestamps of the export, per column."""
    return validity.calendar_profile(order_feed(spark, root), ORDER_TIMESTAMPS)


# ---------------------------------------------------------------- versions

def all_versions(table_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Order rows of both sources that have an order id, with ``version_at`` and what else ranks them.

    Table rows are versioned by ``loaded_at``; export rows by ``received_at``,
    then ``row_no``, then ``file_name``, and win a tie with a table row.
    """
    t = table_rows.select(
        *ORDER_FIELD_NAMES,
        F.col("loaded_at").alias("version_at"),
        F.lit(0).alias("__src"),
        F.lit(None).cast("int").alias("__row_no"),
        F.lit(None).cast("string").alias("__file"),
    )
    f = feed_rows.select(
        *ORDER_FIELD_NAMES,
        F.col("received_at").alias("version_at"),
        F.lit(1).alias("__src"),
        F.col("row_no").alias("__row_no"),
        F.col("file_name").alias("__file"),
    )
    return t.unionByName(f).where(F.col(KEY).isNotNull())


def newest_versions(table_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Newest version per order id over table rows and accepted export rows.

    One ``max_by`` aggregate picks the winner, reducing each id map-side. The
    column ``version`` holds what the versions are compared by.
    """
    u = all_versions(table_rows, feed_rows)
    order = F.struct("version_at", "__src", "__row_no", "__file")
    win = u.groupBy(F.col(KEY).alias("__k")).agg(
        F.max_by(F.struct(*ORDER_FIELD_NAMES, "version_at", order.alias(VERSION)), order).alias("__v")
    )
    return win.select(*[F.col("__v")[c].alias(c) for c in [*ORDER_FIELD_NAMES, "version_at", VERSION]])


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each order with the time in which it was valid; return the history.

    An order has one version per time. Of its rows at that time an export row
    counts first, and among table rows the one with the largest values. A version
    with the same values as the one before adds nothing.
    """
    session.checkpoint_root(spark)
    order = F.struct("__src", "__row_no", "__file", F.struct(*ORDER_FIELD_NAMES).alias("row"))
    at_once = (
        all_versions(shop_orders(spark, root), accepted_feed_rows(spark, root))
        .groupBy(KEY, "version_at")
        .agg(F.max(order).alias("last"))
        .select(KEY, "version_at", "last.row")
        .checkpoint()
    )
    periods = history.validity_periods(at_once, KEY, "version_at", "row")
    path = session.job_dir(spark, "order_history", root)
    store.overwrite(periods.select("row.*", "valid_from", "valid_to"), path)
    return store.read(spark, path)


def upsert_orders_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Merge accepted export rows into the order table, newest version per id.

    The merged table keeps what made each version the newest, so only orders
    with a newer version are written, and merging the same export again writes
    nothing.
    """
    target = session.job_dir(spark, "orders_merged", root)
    newest = newest_versions(shop_orders(spark, root), accepted_feed_rows(spark, root))
    buckets.merge_buckets(newest, target, KEY, VERSION)
    return buckets.read_buckets(spark, target, newest.schema).drop(VERSION)


def changed_orders(table_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Newest export row of each order that the table lacks or holds with other values.

    Adds ``change`` ('insert' or 'update') and ``changed_fields``, the fields
    whose new value none of the order's newest table rows has. Export rows older
    than the order's newest table row change nothing.
    """
    columns = ["file_name", "row_no", "received_at", *ORDER_FIELD_NAMES]
    new = (
        feed_rows.where(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("__k"))
        .agg(F.max_by(F.struct(*columns), F.struct("received_at", "row_no", "file_name")).alias("new"))
    )
    fields = sorted(f for f in ORDER_FIELD_NAMES if f != KEY)
    # The largest pair of loading time and match tells whether any of the newest rows matches.
    matches = [F.max(F.struct("loaded_at", F.col(f"new.{f}").eqNullSafe(F.col(f)).alias("same"))).alias(f) for f in fields]
    met = new.join(table_rows, new["__k"] == table_rows[KEY], "left").groupBy("__k").agg(
        F.first("new").alias("new"), F.max("loaded_at").alias("current"), *matches
    )
    known = F.col("current").isNotNull()
    changed = F.array_compact(F.array(*[F.when(known & ~F.col(f"{f}.same"), F.lit(f)) for f in fields]))
    return (
        met.where(~known | (F.col("new.received_at") >= F.col("current")))
        .select("new.*", F.when(known, "update").otherwise("insert").alias("change"), changed.alias("changed_fields"))
        .where((F.col("change") == "insert") | (F.size("changed_fields") > 0))
    )


def order_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the export into the order table by its changes alone, and report them.

    The merged table is the order table plus a table of changed orders, which
    :func:`merged_orders` reads as one. A merge appends the changes not yet
    there, so unchanged orders are never written again and a repeated merge
    writes nothing.
    """
    session.checkpoint_root(spark)
    changes = changed_orders(shop_orders(spark, root), accepted_feed_rows(spark, root)).checkpoint()
    path = session.job_dir(spark, "order_changes", root)
    new = changes
    if store.is_table(spark, path):
        new = changes.join(store.read(spark, path, changes.schema), [*feedparse.FEED_KEY, KEY], "left_anti")
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return changes.select(KEY, "change", "changed_fields", F.col("received_at").alias("version_at"))


def merged_orders(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every order, after the merges of :func:`order_feed_changes`."""
    path = session.job_dir(spark, "order_changes", root)
    changes = store.read(spark, path) if store.is_table(spark, path) else spark.createDataFrame([], ACCEPTED_SCHEMA)
    return newest_versions(shop_orders(spark, root), changes).drop(VERSION)


def dedupe_orders_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id, the most recently loaded, with its number of copies."""
    o = shop_orders(spark, root)
    out = uniqueness.latest_per_key(o, KEY, F.col("loaded_at"), count_alias="copies")
    path = session.job_dir(spark, "orders_deduplicated", root)
    store.overwrite(out, path)
    return spark.read.parquet(path)


def feed_vs_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per business field: export/table pairs for the same order and how often they differ."""
    f = accepted_feed_rows(spark, root).where(F.col(KEY).isNotNull())
    t = uniqueness.latest_per_key(shop_orders(spark, root), KEY, F.col("loaded_at"))
    fields = [n for n in ORDER_FIELD_NAMES if n != KEY]
    pairs = f.select(KEY, *[F.col(n).alias(f"f_{n}") for n in fields]).join(
        t.select(KEY, *[F.col(n).alias(f"t_{n}") for n in fields]), on=KEY, how="inner"
    )
    agg = pairs.agg(
        F.count(F.lit(1)).alias("__pairs"),
        *[F.count_if(~F.col(f"f_{n}").eqNullSafe(F.col(f"t_{n}"))).alias(f"__d_{n}") for n in fields],
    )
    stacked = ", ".join(f"'{n}', `__d_{n}`" for n in fields)
    return agg.select(
        F.expr(f"stack({len(fields)}, {stacked}) AS (field, differing)"), F.col("__pairs")
    ).select("field", F.col("__pairs").cast("bigint").alias("pairs"), F.col("differing").cast("bigint"))

