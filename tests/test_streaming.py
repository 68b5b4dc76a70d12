"""Streaming audits over landing folders of several files, with restarts.

Each test lands table files one at a time (one micro-batch per file), runs
the job, lands more files and runs it again from its checkpoint. The final
result must equal the batch query, or a brute-force count, over all files.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from plumbline.plans import feed, orders
from plumbline.sources.tables import ORDER_FEED, ORDER_LINES, SHOP_ORDERS
from plumbline.streaming import jobs

from builders import T0, feed_row, line, order
from helpers import assert_same_bag

H = dt.timedelta(hours=1)
SCHEMAS = {"shop_orders": SHOP_ORDERS, "order_lines": ORDER_LINES, "order_feed": ORDER_FEED}


class Landing:
    """Appends one Parquet file per call to ``<root>/<table>.parquet/``.

    Files get strictly increasing modification times, so a file stream
    reads them in landing order.
    """

    def __init__(self, spark, root: str):
        self.spark, self.root, self.clock = spark, root, 1_600_000_000

    def land(self, table: str, rows) -> None:
        folder = os.path.join(self.root, f"{table}.parquet")
        before = set(glob.glob(os.path.join(folder, "*.parquet")))
        self.spark.createDataFrame(list(rows), SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
        for f in sorted(set(glob.glob(os.path.join(folder, "*.parquet"))) - before):
            self.clock += 10
            os.utime(f, (self.clock, self.clock))


def test_duplicate_ids_stream_survives_restart(spark, scratch):
    w = Landing(spark, scratch)
    w.land("shop_orders", [order(order_id="1", loaded_at=T0), order(order_id="1", loaded_at=T0 + H), order(order_id="2", loaded_at=T0)])
    w.land("shop_orders", [order(order_id="2", loaded_at=T0 + 2 * H), order(order_id=None), order(order_id=None), order(order_id="3")])
    first = {r["order_id"]: (r["rows"], r["first_loaded_at"], r["last_loaded_at"]) for r in jobs.stream_duplicate_order_ids(spark, scratch).collect()}
    assert first == {"1": (2, T0, T0 + H), "2": (2, T0, T0 + 2 * H)}

    w.land("shop_orders", [order(order_id="3", loaded_at=T0 + 5 * H), order(order_id="1", loaded_at=T0 + 3 * H), order(order_id="3 ")])
    again = {r["order_id"]: (r["rows"], r["first_loaded_at"], r["last_loaded_at"]) for r in jobs.stream_duplicate_order_ids(spark, scratch, max_files=1).collect()}
    assert again == {"1": (3, T0, T0 + 3 * H), "2": (2, T0, T0 + 2 * H), "3": (2, T0, T0 + 5 * H)}
    # A rerun with nothing new changes nothing.
    assert {r["order_id"]: r["rows"] for r in jobs.stream_duplicate_order_ids(spark, scratch).collect()} == {"1": 3, "2": 2, "3": 2}
    assert orders.duplicate_order_ids(spark, scratch).first()[0] == len(again)


def test_status_counts_by_hour_count_every_row(spark, scratch):
    w = Landing(spark, scratch)
    batches = [
        [line(item_status="shipped", loaded_at=T0), line(item_status=None, loaded_at=T0 + dt.timedelta(minutes=59)), line(item_status="shipped", loaded_at=T0 + H)],
        [line(item_status="Shipped", loaded_at=T0 + 3 * H), line(item_status="shipped", loaded_at=T0 + dt.timedelta(minutes=30))],
    ]
    w.land("order_lines", batches[0])
    jobs.stream_status_counts_by_hour(spark, scratch)
    w.land("order_lines", batches[1])
    # A row for an early hour that lands after later hours still counts.
    w.land("order_lines", [line(item_status="shipped", loaded_at=T0 - 5 * H)])
    got = {(r["window_start"], r["item_status"]): r["count"] for r in jobs.stream_status_counts_by_hour(spark, scratch).collect()}
    rows = batches[0] + batches[1] + [line(item_status="shipped", loaded_at=T0 - 5 * H)]
    status_at, loaded_at = [f.name for f in ORDER_LINES.fields].index("item_status"), len(ORDER_LINES.fields) - 1
    want = Counter((r[loaded_at].replace(minute=0, second=0, microsecond=0), r[status_at]) for r in rows)
    assert got == dict(want)


def test_late_line_drops_count_exactly_the_dropped_rows(spark, scratch):
    w = Landing(spark, scratch)
    w.land("order_lines", [line(order_id="a", loaded_at=T0), line(order_id="b", loaded_at=T0 + dt.timedelta(minutes=5))])
    w.land("order_lines", [line(order_id="c", loaded_at=T0 + dt.timedelta(days=3))])
    # The watermark has not reached this batch yet, so its early rows still count.
    w.land("order_lines", [line(order_id=str(i), loaded_at=T0 + dt.timedelta(minutes=i)) for i in range(7)])
    # By now the first hours are closed: these two rows arrive too late.
    w.land("order_lines", [line(order_id="x", loaded_at=T0), line(order_id="y", loaded_at=T0 + 2 * H)])
    got = {r["window_start"]: (r["window_end"], r["rows"], r["late_rows"]) for r in jobs.stream_late_line_drops(spark, scratch, max_files=1).collect()}
    assert got == {T0: (T0 + H, 9, 1), T0 + 2 * H: (T0 + 3 * H, 0, 1)}

    w.land("order_lines", [line(order_id="z", loaded_at=T0 + dt.timedelta(days=5))])
    got = {r["window_start"]: (r["rows"], r["late_rows"]) for r in jobs.stream_late_line_drops(spark, scratch, max_files=1).collect()}
    assert got == {T0: (9, 1), T0 + 2 * H: (0, 1), T0 + dt.timedelta(days=3): (1, 0)}
    # Every landed row is either counted, dropped or in a window still open.
    assert sum(a + b for a, b in got.values()) + 1 == 13


def test_orphan_lines_stream_matches_late_orders(spark, scratch):
    w = Landing(spark, scratch)
    w.land("order_lines", [line(order_id="a", quantity=1), line(order_id="b", quantity=2), line(order_id="b", quantity=3), line(order_id="c"), line(order_id=None)])
    w.land("shop_orders", [order(order_id="a")])
    first = sorted((r["order_id"] or "", r["quantity"] or 0) for r in jobs.stream_orphan_lines(spark, scratch).collect())
    assert first == [("", 0), ("b", 2), ("b", 3), ("c", 0)]
    # The order of b lands after its lines and still matches them.
    w.land("shop_orders", [order(order_id="b"), order(order_id="b")])
    w.land("order_lines", [line(order_id="d"), line(order_id="a")])
    got = jobs.stream_orphan_lines(spark, scratch).collect()
    batch = orders.orphan_line_items(spark, scratch).select(*[f.name for f in ORDER_LINES.fields]).collect()
    assert_same_bag(got, batch, "stream_orphan_lines")
    assert sorted(r["order_id"] or "" for r in got) == ["", "c", "d"]


def test_only_waiting_lines_are_kept(spark, scratch):
    w = Landing(spark, scratch)
    w.land("shop_orders", [order(order_id="a")])
    w.land("order_lines", [line(order_id="a")] * 5 + [line(order_id="b", quantity=1), line(order_id=None)])
    jobs.stream_orphan_lines(spark, scratch)
    assert jobs.waiting_lines(spark, scratch).read()[1].count() == 2
    w.land("shop_orders", [order(order_id="b")])
    w.land("order_lines", [line(order_id="c")])
    w.land("order_lines", [line(order_id="b")])
    got = jobs.stream_orphan_lines(spark, scratch, max_files=1).collect()
    assert sorted(r["order_id"] or "" for r in got) == ["", "c"]
    assert sorted(r["order_id"] or "" for r in jobs.waiting_lines(spark, scratch).read()[1].collect()) == ["", "c"]


def test_incremental_audit_equals_batch_audit_after_restarts(spark, scratch):
    w = Landing(spark, scratch)
    w.land("shop_orders", [order(order_id="1000001.1", shop_id=5, total_cost=0), order(order_id="bad id", total_shipping=-1)])
    w.land("order_lines", [line(order_id="1000001.1", quantity=0, item_status="shipped")])
    jobs.incremental_order_audit(spark, scratch)
    w.land("shop_orders", [order(order_id="1000002.1", shop_id=123456, total_cost=10, sub_plan="pro", sub_is_active_flag=False)])
    w.land("order_lines", [line(order_id="x", quantity=2, item_status=None), line(order_id="y", quantity=-1)])
    jobs.incremental_order_audit(spark, scratch)
    w.land("shop_orders", [order(order_id=None, merchant_id=123456789)])
    got = jobs.incremental_order_audit(spark, scratch).collect()
    assert_same_bag(got, orders.audit_report(spark, scratch).collect(), "incremental_order_audit")


def test_feed_ingest_stream_equals_batch_load(spark, scratch):
    w = Landing(spark, scratch)
    w.land("order_feed", [feed_row(file_name="f1", row_no=1, order_id="1", total_cost="100"), feed_row(file_name="f1", row_no=2, order_id="2", total_cost="x")])
    w.land("order_feed", [feed_row(file_name="f2", row_no=1, order_id="3", received_at=T0 + H)])
    jobs.stream_feed_ingest(spark, scratch)
    # File f1 is delivered again in a later batch; its rows are kept once.
    w.land("order_feed", [feed_row(file_name="f1", row_no=1, order_id="1", total_cost="100"), feed_row(file_name="f1", row_no=2, order_id="2", total_cost="x")])
    w.land("order_feed", [feed_row(file_name="f3", row_no=7, order_id="4", order_dt="2021-02-30 00:00:00")])
    got = jobs.stream_feed_ingest(spark, scratch)
    batch = feed.load_order_feed(spark, scratch)
    assert got.columns == batch.columns
    assert_same_bag(got.collect(), batch.collect(), "stream_feed_ingest")
    assert sorted((r["file_name"], r["row_no"]) for r in got.collect()) == [("f1", 1), ("f2", 1)]


def test_streams_over_empty_tables_and_null_ids(spark, scratch):
    w = Landing(spark, scratch)
    for table in SCHEMAS:
        w.land(table, [])
    for job in (jobs.stream_duplicate_order_ids, jobs.stream_orphan_lines, jobs.stream_status_counts_by_hour, jobs.stream_late_line_drops):
        assert job(spark, scratch).collect() == []
    w.land("shop_orders", [order(order_id=None), order(order_id=None)])
    w.land("order_lines", [line(order_id=None, loaded_at=T0)])
    assert jobs.stream_duplicate_order_ids(spark, scratch).collect() == []
    assert len(jobs.stream_orphan_lines(spark, scratch).collect()) == 1
    # The only window is still open.
    assert jobs.stream_late_line_drops(spark, scratch).collect() == []


def test_late_drops_after_a_stop_between_the_streams(spark, scratch, monkeypatch):
    w = Landing(spark, scratch)
    w.land("order_lines", [line(order_id="a", loaded_at=T0)])
    w.land("order_lines", [line(order_id="b", loaded_at=T0 + dt.timedelta(days=3))])
    drain, runs = jobs.run, []

    def stopped(*args, **kw):
        runs.append(1)
        if len(runs) == 2:
            raise InterruptedError
        drain(*args, **kw)

    with monkeypatch.context() as m:
        m.setattr(jobs, "run", stopped)
        with pytest.raises(InterruptedError):
            jobs.stream_late_line_drops(spark, scratch)
    got = [(r["window_start"], r["rows"], r["late_rows"]) for r in jobs.stream_late_line_drops(spark, scratch).collect()]
    assert got == [(T0, 1, 0)]
