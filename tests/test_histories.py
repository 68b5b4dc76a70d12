"""Order history, trusted lines and daily alerts against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from plumbline import session
from plumbline.plans import feed, orders, trust
from plumbline.sources.tables import ORDER_FIELD_NAMES, ORDER_LINES, order_lines, shop_orders

from builders import T0, feed_row, line, order, write_tables

DAY = dt.timedelta(days=1)


def sortable(values):
    """Values as Spark sorts them: NULL first."""
    return [(v is not None, v) if v is not None else (False,) for v in values]


def history(table_rows, feed_rows):
    """Periods of each order by walking through its versions."""
    versions = defaultdict(dict)
    for source, time, rows in ((0, "loaded_at", table_rows), (1, "received_at", feed_rows)):
        for r in rows:
            values = tuple(r[f] for f in ORDER_FIELD_NAMES)
            rank = (source, *((r["row_no"], r["file_name"]) if source else ()), sortable(values))
            if r["order_id"] is not None:
                known = versions[r["order_id"]].get(r[time])
                versions[r["order_id"]][r[time]] = max(known or (rank, values), (rank, values))
    periods = Counter()
    for found in versions.values():
        kept = []
        for time, (_, values) in sorted(found.items(), key=lambda v: v[0]):
            if not kept or kept[-1][0] != values:
                kept.append((values, time))
        for (values, start), end in zip(kept, [*(time for _, time in kept[1:]), None]):
            periods[(*values, start, end)] += 1
    return periods


def test_order_history(spark, odd, scratch):
    months = [order(order_id="1", total_cost=c, loaded_at=T0 + i * 9 * DAY) for i, c in enumerate([1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 1, 1, None])]
    made = write_tables(
        spark, scratch,
        orders=months * 2 + [order(order_id="2", total_cost=1), order(order_id="2", total_cost=2), order(order_id=None), order(order_id="2", sub_plan="x")],
        feed=[feed_row(row_no=i, order_id=k, total_cost=c, received_at=t) for i, (k, c, t) in enumerate([("2", "7", T0), ("2", "8", T0), ("2", "8", T0 + DAY), ("3", "x", T0)])] * 2,
    )
    for root in (made, odd, write_tables(spark, f"{scratch}/empty")):
        want = history(shop_orders(spark, root).collect(), feed.accepted_feed_rows(spark, root).collect())
        got = feed.order_history(spark, root)
        assert got.columns == [*ORDER_FIELD_NAMES, "valid_from", "valid_to"]
        assert Counter(tuple(r) for r in got.collect()) == want
    made_periods = [(r["order_id"], r["total_cost"]) for r in feed.order_history(spark, made).orderBy("order_id", "valid_from").collect()]
    assert made_periods == [("1", 1), ("1", 2), ("1", 3), ("1", 1), ("1", None), ("2", 8)]


def test_trusted_lines(spark, scratch):
    ids = ["7", "7", "08", "9", "09", None]
    fine = dict(item_status="sent", quantity=1)
    rows = [
        line(order_id="7", **fine), line(order_id="7", **fine), line(order_id=" 007\n", **fine), line(order_id="8", **fine | {"item_status": "Sent"}),
        line(order_id="009", **fine), line(order_id="09", **fine), line(order_id=None, **fine), line(order_id="6", item_status="sent"),
        line(order_id="7", quantity=0), line(order_id="9", quantity=-1, item_status="sent"),
    ]
    root = write_tables(spark, scratch, orders=[order(order_id=i) for i in ids], lines=rows)
    got = trust.trusted_order_lines(spark, root)
    assert got.columns == ORDER_LINES.fieldNames()
    assert sorted((r["order_id"], r["item_status"]) for r in got.collect()) == [("08", "sent"), ("09", "sent"), *[("7", "sent")] * 3]
    review = spark.read.parquet(session.job_dir(spark, "lines_under_review", root)).collect()
    assert Counter((r["order_id"], tuple(r["reasons"])) for r in review) == Counter(
        [("009", ("no_order",)), (None, ("no_order",)), ("6", ("no_order", "no_quantity")), ("7", ("no_quantity", "no_status")), ("9", ("no_quantity",))]
    )
    assert trust.trusted_order_lines(spark, write_tables(spark, f"{scratch}/empty")).count() == 0


def test_lines_are_trusted_or_under_review(spark, odd):
    ids = {r["order_id"] for r in shop_orders(spark, odd).collect()} - {None}
    forms = defaultdict(set)
    for i in ids:
        forms[i.strip(" \t\n\r\f\x0b").lstrip("0")].add(i)
    usual = {r["raw_value"]: r["canonical_value"] for r in orders.standardize_spellings(spark, odd).collect() if r["field"] == "item_status"}
    trusted, review = Counter(), Counter()
    for r in order_lines(spark, odd).collect():
        k = r["order_id"]
        near = forms.get(k.strip(" \t\n\r\f\x0b").lstrip("0"), ()) if k is not None else ()
        owner = k if k in ids else min(near) if len(near) == 1 else None
        if owner is not None and r["item_status"] is not None and (r["quantity"] or 0) > 0:
            fixed = r.asDict() | {"order_id": owner, "item_status": usual[r["item_status"]]}
            trusted[tuple(fixed.values())] += 1
        else:
            review[tuple(r)] += 1
    assert Counter(tuple(r) for r in trust.trusted_order_lines(spark, odd).collect()) == trusted
    stored = spark.read.parquet(session.job_dir(spark, "lines_under_review", odd)).drop("reasons").collect()
    assert Counter(tuple(r) for r in stored) == review


def test_alerts_compare_with_the_four_weeks_before(spark, scratch):
    def load(day, bad, rows=100):
        return [line(order_id="1", quantity=0 if i < bad else 1, loaded_at=T0 + day * DAY) for i in range(rows)]

    rows = load(0, 50) + load(28, 50) + load(29, 60) + load(57, 99) + load(100, 100)
    got = orders.quality_alerts(spark, write_tables(spark, scratch, lines=rows)).collect()
    # Day 28 still knows day 0; day 57 knows day 29; day 100 knows no day.
    assert [(r["day"], r["measure"], r["rows"], r["violations"]) for r in got] == [((T0 + 57 * DAY).date(), "zero_quantity", 100, 99)]
    share = 61 / 102
    assert got[0]["expected"] == pytest.approx(100 * share)
    assert got[0]["score"] == pytest.approx((99 - 100 * share) / (100 * share * (1 - share)) ** 0.5)
    assert orders.quality_alerts(spark, write_tables(spark, f"{scratch}/empty")).count() == 0
