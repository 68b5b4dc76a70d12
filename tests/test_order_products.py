"""Hotspots, dependencies, line numbers, merged changes and trusted orders against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from plumbline import session
from plumbline.operators import numbering
from plumbline.operators.dependencies import discover_dependencies
from plumbline.operators.formats import value_formats
from plumbline.plans import feed, jobs, orders, trust
from plumbline.sources.tables import ORDER_FIELD_NAMES, ORDER_LINES, SHOP_ORDERS, order_lines, shop_orders

from builders import T0, feed_row, line, order, write_tables
from helpers import plan_metrics

H = dt.timedelta(hours=1)


def text(v):
    return None if v is None else str(v)


def test_hotspots(spark, odd):
    rows = shop_orders(spark, odd).collect()
    broken = Counter((r["order_id"], r["loaded_at"], d) for r in jobs.order_defect_flags(spark, odd).collect() for d in r["defects"])
    copies = Counter((r["order_id"], r["loaded_at"]) for r in rows)
    totals = Counter()
    for (*_, rule), n in broken.items():
        totals[rule] += n
    got = orders.defect_hotspots(spark, odd).collect()
    assert got and len({(r["rule"], r["dimension"], r["value"]) for r in got}) == len(got)
    for r in got:
        with_value = [x for x in rows if text(x[r["dimension"]]) == r["value"]]
        assert r["rows"] == len(with_value)
        assert r["expected"] == pytest.approx(len(with_value) * totals[r["rule"]] / len(rows))
        assert r["violations"] > r["expected"]
        keys = {(x["order_id"], x["loaded_at"]) for x in with_value}
        if all(copies[k] == 1 for k in keys):
            assert r["violations"] == sum(broken[(*k, r["rule"])] for k in keys)


def test_hotspots_leave_out_even_shares(spark, scratch):
    rows = [order(order_id="1", merchant_id=m, shop_id=12345, total_cost=c, total_shipping=0) for m, c in ((1, 0), (1, 5), (2, 0), (2, 5), (3, 0))]
    got = orders.defect_hotspots(spark, write_tables(spark, scratch, orders=rows)).collect()
    assert [tuple(r) for r in got] == [("zero_or_null_cost", "merchant_id", "3", 1, 1, 0.6)]


def dependency_counts(rows, fields):
    want = set()
    for a, b in permutations(fields, 2):
        groups, alone = defaultdict(Counter), Counter()
        for r in rows:
            if r[a] is not None and r[b] is not None:
                groups[r[a]][r[b]] += 1
                alone[r[b]] += 1
        n = alone.total()
        want.add((a, b, n, len(groups), n - sum(max(g.values()) for g in groups.values()), n - max(alone.values(), default=0)))
    return want


def test_dependencies_with_gaps_and_rare_values(spark):
    draw = random.Random(5)
    fields = ["a", "b", "c"]
    for values in ("xy", "uvwxyz"):
        rows = [{f: draw.choice([None, None, *values]) for f in fields} for _ in range(12)]
        df = spark.createDataFrame([tuple(r.values()) for r in rows], "a string, b string, c string")
        assert {tuple(r) for r in discover_dependencies(df, fields).collect()} == dependency_counts(rows, fields)


def test_dependencies(spark, odd, scratch):
    want = dependency_counts(shop_orders(spark, odd).collect(), ORDER_FIELD_NAMES)
    got = [tuple(r) for r in orders.dependency_discovery(spark, odd).collect()]
    assert len(got) == 240 and set(got) == want
    empty = orders.dependency_discovery(spark, write_tables(spark, scratch)).collect()
    assert len(empty) == 240 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in empty)


def test_dependencies_with_frequent_values_and_separators(spark):
    draw = random.Random(7)
    # Made-up texts with the characters that part values inside the operator.
    odd_texts = ["\x1f", "\x1e", "\x1e0", "\x1e1", "\x1f\x1f", "", " ", None]
    rows = [{"a": draw.choice(odd_texts), "b": draw.choice("xxxxxxy"), "c": str(draw.randrange(60)), "d": draw.choice([*odd_texts, *"0123456789" * 3])} for _ in range(400)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "a string, b string, c string, d string")
    assert {tuple(r) for r in discover_dependencies(df, list("abcd")).collect()} == dependency_counts(rows, "abcd")


def test_dependencies_send_rows_once_per_field(spark):
    fields, n = [f"f{i}" for i in range(16)], 5000
    df = spark.range(n).select(*[(F.xxhash64("id", F.lit(f)) % 500).alias(f) for f in fields])
    assert sum(plan_metrics(discover_dependencies(df, fields), "shuffleBytesWritten")) < 1500 * n


def test_dependencies_send_times_in_short(spark):
    fields, n = [f"f{i}" for i in range(4)], 5000
    since = [F.make_dt_interval(secs=F.pmod(F.xxhash64(F.lit(f), "id"), F.lit(10**8))) for f in fields]
    df = spark.range(n).select(*[(F.lit("2022-01-01").cast("timestamp_ntz") + s).alias(f) for f, s in zip(fields, since, strict=True)])
    assert sum(plan_metrics(discover_dependencies(df, fields), "shuffleBytesWritten")) < 90 * n


def test_dependencies_keep_close_times_apart(spark):
    draw = random.Random(9)
    # The hour that clocks skip in New York, times before 1970, and parts of a second.
    starts = [dt.datetime(2022, 3, 13, 2, 30), dt.datetime(2022, 3, 13, 3, 30), dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31)]
    times = [None] + [t + dt.timedelta(microseconds=m) for t in starts for m in (0, 1, 10, 100_000)]
    rows = [{"a": draw.choice(times), "b": draw.choice(times), "c": draw.choice("xyz")} for _ in range(300)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "a timestamp_ntz, b timestamp_ntz, c string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {tuple(r) for r in discover_dependencies(df, list("abc")).collect()} == dependency_counts(rows, "abc")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_line_numbers(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(numbering, "CHUNK_ROWS", 3)
    made = [line(order_id=None, quantity=i % 50) for i in range(500)] + [line(order_id="a", quantity=q) for q in (2, None, 1)]
    for root in (odd, write_tables(spark, scratch, lines=made), write_tables(spark, f"{scratch}/empty")):
        names = ["order_id", "loaded_at", *ORDER_LINES.fieldNames()[1:-1]]
        rows = [tuple(r[n] for n in names) for r in order_lines(spark, root).collect()]
        rows.sort(key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r])
        seen, want = Counter(), []
        for r in rows:
            seen[r[0]] += 1
            want.append((*r, seen[r[0]]))
        got = [tuple(r[n] for n in [*names, "line_no"]) for r in orders.line_item_ids(spark, root).collect()]
        assert Counter(got) == Counter(want)


def test_merge_writes_changes_once(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[
            order(order_id="same", total_cost=1), order(order_id="newer", total_cost=1, loaded_at=T0 + H),
            order(order_id="tied", total_cost=1), order(order_id="tied", total_cost=2),
            order(order_id="old", total_cost=7, loaded_at=T0 - H), order(order_id="old", total_cost=1),
        ],
        feed=[
            feed_row(row_no=i, order_id=k, total_cost=c, sub_plan=p)
            for i, (k, c, p) in enumerate(
                [("same", "1", None), ("newer", "2", None), ("tied", "2", "x"), ("old", "6", None), ("old", "7", "x"), ("add", "3", None), (None, "3", None)]
            )
        ] * 2,
    )
    want = {("tied", "update", ("sub_plan",), T0), ("old", "update", ("sub_plan", "total_cost"), T0), ("add", "insert", (), T0)}
    path = session.job_dir(spark, "order_changes", root)
    files = []
    for _ in range(2):
        got = feed.order_feed_changes(spark, root).collect()
        assert len(got) == 3 and {(r[0], r[1], tuple(r[2]), r[3]) for r in got} == want
        files.append(sorted(spark.read.parquet(path).inputFiles()))
    assert files[0] == files[1] and spark.read.parquet(path).count() == 3
    merged = {r["order_id"]: r["total_cost"] for r in feed.merged_orders(spark, root).collect()}
    assert merged == {"same": 1, "newer": 1, "tied": 2, "old": 7, "add": 3}
    assert feed.order_feed_changes(spark, write_tables(spark, f"{scratch}/empty")).count() == 0


def test_trusted_orders(spark, scratch):
    fine = dict(merchant_id=1234567, shop_id=123456, total_cost=5, total_shipping=0, sub_is_active_flag=False, shipment_carrier="UPS")
    rows = [
        order(order_id="1", **fine), order(order_id="1", **fine), order(order_id="1", loaded_at=T0 - H),
        order(order_id="2", **fine), order(order_id="2", **fine | {"address_to_region": "x"}),
        order(order_id="3", **fine | {"total_cost": 0}), order(order_id="3", **fine, loaded_at=T0 - H),
        order(order_id="4", **fine | {"shipment_carrier": None}), order(order_id="5", **fine | {"shipment_carrier": None}),
        order(order_id="6", **fine | {"shipment_carrier": "ups"}), order(order_id=None, **fine),
    ]
    lines = [line(order_id=k, item_status="delivered") for k in ("1", "4", None)] + [line(order_id="5", item_status="sent")]
    root = write_tables(spark, scratch, orders=rows, lines=lines)
    got = trust.trusted_orders(spark, root)
    assert got.columns == SHOP_ORDERS.fieldNames()
    assert sorted((r["order_id"], r["shipment_carrier"]) for r in got.collect()) == [("1", "UPS"), ("5", None), ("6", "UPS")]
    review = spark.read.parquet(session.job_dir(spark, "orders_under_review", root)).collect()
    assert {r["order_id"]: r["reasons"] for r in review} == {
        "2": ["conflicting_versions"], "3": ["zero_or_null_cost"], "4": ["delivered_without_carrier"]
    }
    assert trust.trusted_orders(spark, write_tables(spark, f"{scratch}/empty")).count() == 0


def test_orders_are_trusted_or_under_review(spark, odd):
    trusted = [r["order_id"] for r in trust.trusted_orders(spark, odd).collect()]
    review = [r["order_id"] for r in spark.read.parquet(session.job_dir(spark, "orders_under_review", odd)).collect()]
    keys = {r["order_id"] for r in shop_orders(spark, odd).collect()} - {None}
    assert sorted(trusted + review) == sorted(keys)


def test_formats_need_no_more_memory_for_more_rows(spark):
    def most(n):
        long_texts = spark.range(0, n, 1, 1).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 400)).alias("c"))
        return max(plan_metrics(value_formats(long_texts, "t"), "peakMemory"))

    assert most(400_000) <= most(50_000)
