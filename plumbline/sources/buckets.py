"""Tables that a merge changes in place, without rewriting what stayed the same.

Rows are spread over buckets by a hash of their key. Each merge writes new files
for the buckets that it changes, in a folder of its own, and then a new list of
the folders that make up the table. Readers follow the newest finished list, so a
merge that stops half-way changes nothing, and a repeated one writes nothing.
Folders that the newest lists no longer name are reported by
:func:`expired_folders`, for the storage's own clean-up rule.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline import session
from plumbline.sources import store

# Buckets of a new table; a table keeps the number that it was made with.
BUCKETS = 64
BUCKET = "__bucket"
LISTS = "lists"
LIST_SCHEMA = "bucket int, buckets int, folder string"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket that a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def current_folders(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The table's number of buckets, and the folder of each bucket that has rows."""
    newest = store.latest_snapshot(spark, os.path.join(path, LISTS))
    rows = store.read(spark, newest, LIST_SCHEMA).collect() if newest else []
    return (rows[0]["buckets"] if rows else 0), {r["bucket"]: r["folder"] for r in rows}


def _read(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(os.path.join(path, folder) for folder in folders))


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's current rows; empty before the first merge."""
    return _read(spark, path, sorted(current_folders(spark, path)[1].values()), schema)


def merge_buckets(rows: DataFrame, path: str, key: str, version: str, buckets: int = BUCKETS) -> int:
    """Merges ``rows`` into the table at ``path`` and returns how many buckets it wrote.

    ``rows`` has one row per key. A row takes the place of the stored one if its
    ``version`` is greater; any other row changes nothing. Merges into one table
    must follow each other.
    """
    spark, schema = rows.sparkSession, T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    session.checkpoint_root(spark)
    stored_buckets, folders = current_folders(spark, path)
    buckets = stored_buckets or buckets
    stored = _read(spark, path, sorted(folders.values()), schema).select(F.col(key), F.col(version).alias("__stored"))
    newer = F.col("__stored").isNull() | (F.col(version) > F.col("__stored"))
    changed = rows.join(stored, key, "left").where(newer).drop("__stored").withColumn(BUCKET, bucket_of(key, buckets)).checkpoint()
    # At most as many rows as there are buckets.
    touched = sorted(r[BUCKET] for r in changed.select(BUCKET).distinct().collect())
    if not touched:
        return 0
    old = _read(spark, path, [folders[b] for b in touched if b in folders], schema)
    kept = old.join(changed.select(key), key, "left_anti").withColumn(BUCKET, bucket_of(key, buckets))
    merge = f"merge-{uuid.uuid4().hex}"
    merged = kept.unionByName(changed).repartition(len(touched), BUCKET)
    merged.write.partitionBy(BUCKET).parquet(os.path.join(path, merge))
    folders |= {b: f"{merge}/{BUCKET}={b}" for b in touched}
    listed = spark.createDataFrame([(b, buckets, folder) for b, folder in sorted(folders.items())], LIST_SCHEMA)
    store.write_snapshot(spark, listed.coalesce(1), os.path.join(path, LISTS))
    return len(touched)


def expired_folders(spark: SparkSession, path: str, keep_lists: int = 2) -> list[str]:
    """Folders of the table that its ``keep_lists`` newest lists don't name, with full paths.

    They hold replaced rows, or what a stopped merge left, and may be deleted
    once no reader uses an older list and no merge is running.
    """
    lists = os.path.join(path, LISTS)
    named: set[str] = set()
    for number in store.snapshot_numbers(spark, lists)[-keep_lists:]:
        found = store.read(spark, os.path.join(lists, f"{store.SNAPSHOT_PREFIX}{number:06d}"), LIST_SCHEMA)
        named |= {r["folder"] for r in found.collect()}
    there = [f"{merge}/{part}" for merge in store.folders(spark, path, "merge-") for part in store.folders(spark, os.path.join(path, merge), BUCKET)]
    return sorted(os.path.join(path, folder) for folder in there if folder not in named)
