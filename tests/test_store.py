"""Append-only writes: each key is stored once, across months and NULL partitions."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import types as T

from plumbline.sources import buckets, store

SCHEMA = T.StructType(
    [T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType()), T.StructField("month", T.StringType())]
)


def test_append_new_keeps_each_key_once(spark, scratch):
    path = os.path.join(scratch, "t")

    def append(rows):
        store.append_new(spark, spark.createDataFrame(rows, SCHEMA), path, ["month", "k"], ["month"], SCHEMA)

    append([(1, "a", "2022-01"), (2, "b", "2022-01"), (3, "c", None)])
    # Replays of 2 and 3, a new key in a new month, and key 1 again in another month.
    append([(2, "b2", "2022-01"), (3, "c2", None), (4, "d", "2022-02"), (1, "e", "2022-02")])
    append([(4, "d2", "2022-02")])  # a batch touching one month only
    got = Counter((r["month"], r["k"], r["v"]) for r in store.read(spark, path, SCHEMA).collect())
    assert got == Counter(
        [("2022-01", 1, "a"), ("2022-01", 2, "b"), (None, 3, "c"), ("2022-02", 4, "d"), ("2022-02", 1, "e")]
    )


def test_merges_write_changed_buckets_alone(spark, scratch):
    path, schema = os.path.join(scratch, "merged"), "k string, v string, version struct<at: int, row: int>"

    def merge(rows):
        return buckets.merge_buckets(spark.createDataFrame(rows, schema), path, "k", "version", 16)

    def stored():
        return {r["k"]: r["v"] for r in buckets.read_buckets(spark, path, T.StructType.fromDDL(schema)).collect()}

    first = [(f"k{i}", "old", (1, None)) for i in range(200)]
    assert merge([]) == 0 and stored() == {}
    assert merge(first) == 16
    assert merge(first) == 0 and not buckets.expired_folders(spark, path)
    # A newer version, an older one, an equal one and a new key.
    assert merge([("k1", "new", (1, 0)), ("k2", "older", (0, 9)), ("k3", "same", (1, None)), ("new", "x", (0, None))]) in (1, 2)
    want = {k: v for k, v, _ in first} | {"k1": "new", "new": "x"}
    assert stored() == want
    # What a stopped merge leaves isn't read, and is listed for deletion.
    spark.createDataFrame(first, schema).write.parquet(os.path.join(path, f"merge-stopped/{buckets.BUCKET}=3"))
    assert stored() == want
    assert buckets.expired_folders(spark, path) == [os.path.join(path, f"merge-stopped/{buckets.BUCKET}=3")]
    assert len(buckets.expired_folders(spark, path, keep_lists=1)) in (2, 3)
