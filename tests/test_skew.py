"""Lookups on tables where one key, or none, holds most rows."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from plumbline.operators import integrity, outliers


def skewed(spark, rows: int = 40_000):
    """Seven rows in ten share a key or have none; half of the other keys have a lookup row."""
    share = F.when(F.col("id") % 10 < 4, "common").when(F.col("id") % 10 < 7, F.lit(None)).otherwise(F.concat(F.lit("k"), F.col("id") % 3000))
    return spark.range(rows).select(share.alias("key"), "id"), spark.range(1500).select(F.concat(F.lit("k"), F.col("id") * 2).alias("key"), "id")


def test_common_and_missing_keys_are_not_shuffled(spark):
    rows, lookup = skewed(spark)
    folder = tempfile.mkdtemp(prefix="plumbline-test-")
    rows.write.parquet(os.path.join(folder, "rows"))
    lookup.write.parquet(os.path.join(folder, "lookup"))
    rows, lookup = (spark.read.parquet(os.path.join(folder, name)) for name in ("rows", "lookup"))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = integrity.flag_unmatched(rows, lookup, "key", "orphan")
        found.foreach(lambda row: None)
        # Tasks get the rows of a file, or at most all 12,000 rows with an uncommon key; the common key alone has 16,000.
        parts = found.withColumn("part", F.spark_partition_id()).groupBy("part").count().collect()
        assert max(r["count"] for r in parts) < 13_000
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"Union", plan) and "CartesianProduct" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_medians_of_large_groups_are_exact(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") < 45_000, 1).otherwise(F.col("id") % 40).alias("g"), (F.hash("id") % 20_000).cast("double").alias("v")
    )
    rows = rows.union(spark.createDataFrame([(100, 1.0), (101, 2.0), (101, 1.0), (102, 5.0), (102, 5.0), (102, 6.0), (102, 7.0)], "g int, v double"))
    want = outliers.lower_medians(rows, "g", "v").collect()
    assert sorted(outliers.large_group_medians(rows, "g", "v").collect()) == sorted(want) and len(want) == 43
