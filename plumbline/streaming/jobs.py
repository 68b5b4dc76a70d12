"""Streaming audits: keep results current as order, line and export rows land.

Every job reads its table folder as a file stream, keeps its progress and
aggregation state in a checkpoint under ``spark.checkpoint.dir``, and writes
through an idempotent ``foreachBatch`` sink, so a stop at any point followed
by a restart neither loses nor double counts a row. ``run`` drains what is
available (``availableNow``) and stops; on a live feed the same queries run
with a processing-time trigger instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumbline import session
from plumbline.operators import rules
from plumbline.operators.skew import look_up
from plumbline.plans import feed as feedjobs
from plumbline.plans import order_rules
from plumbline.sources import store
from plumbline.sources.tables import ORDER_FEED, ORDER_LINES, SHOP_ORDERS, table_path
from plumbline.streaming.sinks import CompactedLog, TwoCopies, changelog_writer, latest_rows, read_changelog

KEY = "order_id"

# How far event time may trail before a window closes in the late-drop report.
LATE_WATERMARK = "1 day"
WINDOW = "1 hour"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a landing folder of files, or one file.

    A micro-batch takes all files that have landed, or at most ``max_files``.

    A single file is watched through its folder with a name filter, since a
    file stream always lists a folder.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if store.is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Drain the available input through ``sink``."""
    q = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk instead of in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def _dirs(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    return session.job_dir(spark, job, root), session.state_dir(spark, job, root)


# ---------------------------------------------------------------- duplicates

def duplicate_ids_stream(orders: DataFrame) -> DataFrame:
    """Running count and first/last landing time per order id."""
    return (
        orders.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def stream_duplicate_order_ids(
    spark: SparkSession, root: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Order ids seen on two or more rows, maintained as order rows land.

    The counts of all ids are kept on the executors' disks and in the
    checkpoint, and the result in storage that grows with the ids alone.
    """
    out, ckpt = _dirs(spark, "stream_duplicate_order_ids", root)
    src = read_stream(spark, source or table_path(root, "shop_orders"), SHOP_ORDERS, max_files)
    fields = "order_id string, rows bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
    log = CompactedLog(spark, out, T.StructType.fromDDL(fields), [KEY])
    with disk_state(spark):
        run(duplicate_ids_stream(src), log.write, ckpt)
    return log.read().where(F.col("rows") >= 2)


# ---------------------------------------------------------------- status counts

def stream_status_counts_by_hour(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Line status counts per tumbling hour of loading, updated per batch.

    No watermark: every row counts, however late it lands.
    """
    out, ckpt = _dirs(spark, "stream_status_counts_by_hour", root)
    src = read_stream(spark, source or table_path(root, "order_lines"), ORDER_LINES)
    counts = src.groupBy(F.window("loaded_at", WINDOW).alias("w"), "item_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    ).select(F.col("w.start").alias("window_start"), "item_status", "count")
    run(counts, changelog_writer(out), ckpt)
    log = read_changelog(spark, out, "window_start timestamp_ntz, item_status string, count bigint")
    return latest_rows(log, ["window_start", "item_status"], ["window_start", "item_status", "count"])


def _hourly_line_counts(lines: DataFrame, watermark: str | None) -> DataFrame:
    """Line rows per tumbling window of loading time, optionally behind a watermark."""
    # Watermarks need a zoned timestamp; the session zone is UTC, so the
    # cast keeps wall-clock values and the bounds are cast back unchanged.
    ev = lines.withColumn("__event", F.col("loaded_at").cast("timestamp"))
    if watermark is not None:
        ev = ev.withWatermark("__event", watermark)
    return ev.groupBy(F.window("__event", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("loaded_at").alias("last_loaded_at")
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "rows",
        "last_loaded_at",
    )


WINDOW_COUNTS = "window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, last_loaded_at timestamp_ntz"


def stream_late_line_drops(
    spark: SparkSession, root: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Hourly line counts closed at a watermark, with the rows dropped as too late.

    Two streaming aggregations read the same landing folder. The first keeps
    hourly windows behind a watermark (latest landing time seen minus one
    day) and emits each window once the watermark passes its end; Spark
    drops rows that arrive for a window it has already closed. The second
    counts every row per window with no watermark. For each closed window,
    the difference of the two is exactly the number of its rows dropped as
    late (the drop counter of Spark's progress reports counts pre-aggregated
    rows, not input rows, so it cannot give this number).

    The watermark follows from the latest landing time that the second one has
    stored, so a stop between the two loses nothing: a rerun finishes both.

    Output: one row per closed window (end at or before the watermark):
    ``window_start, window_end, rows`` counted in the window when it closed,
    ``late_rows`` of the window that arrived after it closed and were dropped.
    """
    out, ckpt = _dirs(spark, "stream_late_line_drops", root)
    path = source or table_path(root, "order_lines")
    logs = {}
    for name, watermark, mode in (("closed", LATE_WATERMARK, "append"), ("all", None, "update")):
        counts = _hourly_line_counts(read_stream(spark, path, ORDER_LINES, max_files), watermark)
        run(counts, changelog_writer(os.path.join(out, name)), os.path.join(ckpt, name), mode=mode)
        logs[name] = read_changelog(spark, os.path.join(out, name), WINDOW_COUNTS)
    counted = latest_rows(logs["all"], ["window_start"], ["window_start", "window_end", "rows"])
    mark = logs["all"].agg(F.expr(f"max(last_loaded_at) - INTERVAL {LATE_WATERMARK}")).first()[0]
    closed = logs["closed"].select("window_start", F.col("rows").alias("__kept"))
    kept = F.coalesce(F.col("__kept"), F.lit(0)).cast("bigint")
    return (
        counted.where(F.col("window_end") <= F.lit(mark).cast("timestamp_ntz"))
        .join(closed, on="window_start", how="left")
        .select("window_start", "window_end", kept.alias("rows"), (F.col("rows") - kept).alias("late_rows"))
    )


# ---------------------------------------------------------------- audit

def _rule_totals(df: DataFrame, rule_list: list[rules.Rule]) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(r.hit()).alias(f"__r{i}") for i, r in enumerate(rule_list)],
    )


def incremental_order_audit(spark: SparkSession, root: str, orders_source: str | None = None, lines_source: str | None = None) -> DataFrame:
    """The row-rule audit, kept current by streaming aggregates of every rule count.

    Each table's stream holds one aggregate row of state (the running
    counts); its change log holds one row per batch, and the newest row is
    the current audit.
    """
    parts = []
    for table, schema, src_path, rule_list in (
        ("shop_orders", SHOP_ORDERS, orders_source or table_path(root, "shop_orders"), order_rules.order_row_rules()),
        ("order_lines", ORDER_LINES, lines_source or table_path(root, "order_lines"), order_rules.line_row_rules()),
    ):
        out, ckpt = _dirs(spark, f"incremental_order_audit/{table}", root)
        stream = _rule_totals(read_stream(spark, src_path, schema), rule_list)
        run(stream, changelog_writer(out), ckpt, mode="update")
        names = [r.name for r in rule_list]
        counts = ["__total", *(f"__r{i}" for i in range(len(names)))]
        log = read_changelog(spark, out, ", ".join(f"{c} bigint" for c in counts))
        # The newest row; 0 everywhere before the first batch.
        current = log.agg(*(F.coalesce(F.max_by(c, "batch_id"), F.lit(0)).cast("bigint").alias(c) for c in counts))
        parts.append(rules.unstack_counts(current, table, names))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- integrity

def stream_orphan_lines(
    spark: SparkSession,
    root: str,
    orders_source: str | None = None,
    lines_source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Lines whose order id no order row carries, from two landing streams.

    The order stream keeps the set of order ids seen so far. The line stream
    keeps only lines that still wait for their order: each of its batches adds
    its unmatched lines and drops those whose order has landed since. The report
    leaves out lines matched after the last batch.
    """
    out, ckpt = _dirs(spark, "stream_orphan_lines", root)
    ids_path = os.path.join(out, "order_ids")
    o = read_stream(spark, orders_source or table_path(root, "shop_orders"), SHOP_ORDERS)
    li = read_stream(spark, lines_source or table_path(root, "order_lines"), ORDER_LINES, max_files)
    waiting = waiting_lines(spark, root)

    def unmatched(lines: DataFrame) -> DataFrame:
        ids = read_changelog(spark, ids_path, f"{KEY} string").select(KEY).distinct()
        found = look_up(lines, ids.withColumn("__landed", F.lit(True)), KEY)
        return found.where(F.col("__landed").isNull()).select(*ORDER_LINES.names)

    def keep_ids(df: DataFrame, batch_id: int) -> None:
        changelog_writer(ids_path)(df.select(KEY).where(F.col(KEY).isNotNull()).distinct(), batch_id)

    def keep_waiting(df: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from the version before it, as its first attempt did.
        before = waiting.read(batch_id)[1]
        waiting.write(unmatched(before.unionByName(df.select(*ORDER_LINES.names))), batch_id)

    run(o, keep_ids, os.path.join(ckpt, "orders"), mode="append")
    run(li, keep_waiting, os.path.join(ckpt, "lines"), mode="append")
    return unmatched(waiting.read()[1])


def waiting_lines(spark: SparkSession, root: str) -> TwoCopies:
    """The lines that :func:`stream_orphan_lines` keeps until their order lands."""
    return TwoCopies(spark, os.path.join(_dirs(spark, "stream_orphan_lines", root)[0], "waiting"), ORDER_LINES)


# ---------------------------------------------------------------- export

def stream_feed_ingest(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Ingest export rows as they arrive into the typed and quarantine tables.

    Each batch is parsed and appended only for (file, row) pairs not yet
    stored, so a file delivered again in a later batch, or a replayed batch,
    adds nothing.
    """
    out, ckpt = _dirs(spark, "stream_feed_ingest", root)
    typed, quarantine = os.path.join(out, "typed"), os.path.join(out, "quarantine")
    src = read_stream(spark, source or table_path(root, "order_feed"), ORDER_FEED)

    def ingest(df: DataFrame, batch_id: int) -> None:
        feedjobs.ingest(spark, df, typed, quarantine)

    run(src, ingest, ckpt, mode="append")
    return feedjobs.read_typed(spark, typed)
