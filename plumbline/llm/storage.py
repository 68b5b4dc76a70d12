"""Intermediate tables in the cluster's shared folder.

Steps that are read more than once are written as Parquet under the session's
``spark.checkpoint.dir``. That cuts the plan, so a lost executor costs only
the tasks it was running, and it lets every executor read the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.session import checkpoint_root

# Tables of at most this many rows may be broadcast.
BROADCAST_ROWS = 100_000


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job; no two runs share it."""
    return f"{checkpoint_root(spark).rstrip('/')}/plumbline-llm/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores at its end while ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back; an empty table keeps its schema."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table, marked for broadcast if its counted rows are few."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
