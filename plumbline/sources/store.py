"""Writing and reading the tables that jobs produce.

Tables are Parquet folders on the shared file system. Writes that must be
repeatable use one of three patterns:

* ``overwrite``: the table is a pure function of its inputs; a rerun
  replaces it.
* ``append_new``: rows are appended only when their key is not yet in the
  table, so a rerun or a replayed batch adds nothing twice. The table is
  partitioned by a coarse key (such as the arrival month) that is part of the
  membership key; the check is an anti-join against the key columns of only
  the stored partitions that the new rows fall in.
* ``snapshots``: each write makes a complete new numbered snapshot next to
  the previous ones; readers take the newest finished snapshot, so a stop
  mid-write never exposes a half-written table. Merged tables (``buckets``) keep
  their lists of current files this way.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_table(spark: SparkSession, path: str) -> bool:
    """A finished Parquet table: the folder holds Spark's success marker."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def missing_rows(
    spark: SparkSession, df: DataFrame, path: str, key: Sequence[str], schema: T.StructType, stored_filter: Column | None = None
) -> DataFrame:
    """The rows of ``df`` whose ``key`` the table at ``path`` lacks.

    ``schema`` is the stored schema (partition columns included), so the
    existing table is read without inference. ``stored_filter`` limits the
    stored rows compared.
    """
    if not exists(spark, path):
        return df
    have = spark.read.schema(schema).parquet(path)
    if stored_filter is not None:
        have = have.where(stored_filter)
    # Null-safe equality: a key part that is NULL (such as a row without an
    # arrival time) still matches its stored copy.
    stored = have.select(*[F.col(k).alias(f"__have_{k}") for k in key])
    cond = [df[k].eqNullSafe(stored[f"__have_{k}"]) for k in key]
    return df.join(stored, on=cond, how="left_anti")


def append_new(
    spark: SparkSession, df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str], schema: T.StructType
) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` lacks, compared with the partitions ``df`` falls in."""
    touched = touched_partitions(df, partition_by[0]) if len(partition_by) == 1 and exists(spark, path) else None
    missing_rows(spark, df, path, key, schema, touched).write.mode("append").partitionBy(*partition_by).parquet(path)


def touched_partitions(df: DataFrame, column: str) -> Column:
    """Filter on ``column`` that keeps only the partitions ``df``'s rows fall in.

    The partition values of a batch are few (such as the months it spans), so
    they are gathered in one small aggregate; as a literal filter on the
    partition column, they let Spark skip every other stored partition.
    """
    values, has_null = df.agg(
        F.collect_set(F.col(column)), F.max(F.col(column).isNull())
    ).first()
    keep = F.col(column).isin(sorted(values or []))
    return keep | F.col(column).isNull() if has_null else keep


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders under ``path`` that begin with ``prefix``."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    names = [found.getPath().getName() for found in fs.listStatus(p) if found.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def snapshot_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished snapshots under ``path``, ascending."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    nums = snapshot_numbers(spark, path)
    return os.path.join(path, f"{SNAPSHOT_PREFIX}{nums[-1]:06d}") if nums else None


def write_snapshot(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the next snapshot under ``path`` and return its folder."""
    nums = snapshot_numbers(spark, path)
    target = os.path.join(path, f"{SNAPSHOT_PREFIX}{(nums[-1] + 1 if nums else 0):06d}")
    df.write.mode("overwrite").parquet(target)
    return target
