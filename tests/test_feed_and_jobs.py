"""Export parsing, idempotent loading, merging and persisted jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from plumbline.plans import feed, jobs, orders
from plumbline.sources import feed as feedparse
from plumbline.sources.tables import ORDER_FEED, ORDER_FIELD_NAMES

from builders import T0, feed_row, line, order, write_tables


def test_parse_rules(spark):
    # Made-up export rows, one rule per row.
    rows = [
        feed_row(row_no=1, order_id=" 1000001.5 ", merchant_id=" 1234567 ", reprint_flag="YES", order_dt="2021-01-02 03:04:05.25"),
        feed_row(row_no=2, merchant_id="1,234", total_cost="12.50"),
        feed_row(row_no=3, order_dt="2021-02-30 00:00:00", sales_channel_type_id="web"),
        feed_row(row_no=4, shop_id="NULL", fulfilled_dt="", sub_is_active_flag="null", total_shipping="-12"),
        feed_row(row_no=5, order_dt="2021-01-01T00:00:00Z", reprint_flag="maybe", merchant_id="99999999999999999999"),
        feed_row(row_no=6, order_dt="2021-01-01 24:00:00", sales_channel_type_id="\t3\n"),
    ]
    from plumbline.sources.tables import ORDER_FEED

    parsed = feedparse.parse_feed(spark.createDataFrame(rows, ORDER_FEED))
    got = {r["row_no"]: r for r in parsed.collect()}
    assert list(got[1]["bad_fields"]) == []
    assert got[1]["order_id"] == "1000001.5" and got[1]["merchant_id"] == 1234567 and got[1]["reprint_flag"] is True
    assert got[1]["order_dt"] == dt.datetime(2021, 1, 2, 3, 4, 5, 250000)
    assert list(got[2]["bad_fields"]) == ["merchant_id", "total_cost"]
    assert list(got[3]["bad_fields"]) == ["order_dt", "sales_channel_type_id"]
    assert list(got[4]["bad_fields"]) == [] and got[4]["shop_id"] is None and got[4]["total_shipping"] == -12
    assert list(got[5]["bad_fields"]) == ["merchant_id", "order_dt", "reprint_flag"]
    assert list(got[6]["bad_fields"]) == ["order_dt"] and got[6]["sales_channel_type_id"] == 3


def test_loader_keeps_each_file_row_once_and_reruns_cleanly(spark, scratch):
    rows = [
        feed_row(file_name="f1", row_no=1, order_id="1"),
        feed_row(file_name="f1", row_no=1, order_id="1"),
        feed_row(file_name="f1", row_no=2, order_id="2", total_cost="x"),
        feed_row(file_name="f2", row_no=1, order_id="3", received_at=T0 + dt.timedelta(days=40)),
    ]
    root = write_tables(spark, scratch, feed=rows)
    first = sorted((r["file_name"], r["row_no"]) for r in feed.load_order_feed(spark, root).collect())
    again = sorted((r["file_name"], r["row_no"]) for r in feed.load_order_feed(spark, root).collect())
    assert first == again == [("f1", 1), ("f2", 1)]
    quarantine = feed.order_feed_quarantine(spark, root).collect()
    assert [(r["file_name"], r["row_no"], list(r["bad_fields"])) for r in quarantine] == [("f1", 2, ["total_cost"])]


def test_feed_laws_on_sample(spark, sf001):
    accepted = feed.load_order_feed(spark, sf001).select("file_name", "row_no")
    rejected = feed.order_feed_quarantine(spark, sf001).select("file_name", "row_no")
    from plumbline.sources.tables import order_feed

    keys = order_feed(spark, sf001).select("file_name", "row_no").distinct()
    assert accepted.unionByName(rejected).exceptAll(keys).count() == 0
    assert keys.exceptAll(accepted.unionByName(rejected)).count() == 0
    assert accepted.join(rejected, ["file_name", "row_no"]).count() == 0


def test_dedupe_latest_law(spark, sf001):
    out = feed.dedupe_orders_latest(spark, sf001)
    total = out.agg(F.sum("copies")).collect()[0][0]
    keyed = orders.shop_orders(spark, sf001).where(F.col("order_id").isNotNull()).count()
    assert total == keyed
    assert out.count() == out.select("order_id").distinct().count()


def test_upsert_prefers_newer_and_feed_on_tie(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[order(order_id="1", total_cost=1, loaded_at=T0), order(order_id="2", total_cost=2, loaded_at=T0)],
        feed=[
            feed_row(file_name="f", row_no=1, order_id="1", total_cost="10", received_at=T0),
            feed_row(file_name="f", row_no=2, order_id="2", total_cost="20", received_at=T0 - dt.timedelta(days=1)),
            feed_row(file_name="f", row_no=3, order_id="3", total_cost="30", received_at=T0),
            feed_row(file_name="g", row_no=1, order_id="3", total_cost="31", received_at=T0),
        ],
    )
    first = {r["order_id"]: r["total_cost"] for r in feed.upsert_orders_from_feed(spark, root).collect()}
    # Same arrival time: the larger row number wins before the file name is compared.
    assert first == {"1": 10, "2": 2, "3": 30}
    second = {r["order_id"]: r["total_cost"] for r in feed.upsert_orders_from_feed(spark, root).collect()}
    assert second == first


def test_scorecard_rerun_replaces_its_date(spark, sf001):
    day = dt.date(2024, 5, 1)
    a = jobs.dq_scorecard(spark, sf001, run_date=day).collect()
    b = jobs.dq_scorecard(spark, sf001, run_date=day).collect()
    assert len(a) == len(b) == 17
    valid = orders.order_id_validity(spark, sf001).collect()[0]
    row = [r for r in b if r["metric"] == "validity"][0]
    assert f"{row['value']:.2f}%" == valid["validity_percentage"]


def test_audit_run_counts_match_checks(spark, sf001):
    summary = {r["check_name"]: r["output_rows"] for r in jobs.order_audit_run(spark, sf001).collect()}
    assert len(summary) == 26
    assert summary["orphan_line_items"] == orders.orphan_line_items(spark, sf001).count()
    assert summary["completeness_ranking"] == 14
    again = {r["check_name"]: r["output_rows"] for r in jobs.order_audit_run(spark, sf001).collect()}
    assert again == summary


def test_audit_run_shares_its_counts(spark, sf001):
    counts = jobs.order_counts(spark, sf001)
    counts.collect()
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # Every subquery shows the one merged aggregate over the orders.
    assert len(set(re.findall(r"Relation \[.*", plan))) == 1
    jobs.order_audit_run(spark, sf001)
    written = f"{jobs.session.job_dir(spark, 'order_audit_run', sf001)}/run=latest/checks"
    for name in (*jobs.ORDER_COUNT_CHECKS, "completeness_ranking", "completeness_wide"):
        want = jobs.AUDIT_RUN_CHECKS[name](spark, sf001)
        got = spark.read.parquet(f"{written}/{name}")
        assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())


def test_audit_run_counts_ids_lines_and_carriers_once(spark, scratch):
    statuses = ["a_b_c", "a_b c", "a b_c", "a_b_c", "", None, None]
    made = [order(order_id=k, shipment_carrier=c) for k, c in (("1", "UPS"), ("1", "u.p.s"), ("2", "UPS"), (None, None), (None, "x"))]
    full = write_tables(spark, scratch, orders=made, lines=[line(order_id="1", item_status=s, quantity=q) for s in statuses for q in (0, 0, 3, None)])
    for root in (full, write_tables(spark, f"{scratch}/empty")):
        counts = jobs.order_counts(spark, root, jobs.ORDER_ID_CHECKS)
        assert len(set(re.findall(r"Relation \[.*", counts._jdf.queryExecution().optimizedPlan().toString()))) == 1
        jobs.order_audit_run(spark, root)
        written = f"{jobs.session.job_dir(spark, 'order_audit_run', root)}/run=latest"
        assert spark.read.parquet(f"{written}/counts/lines").count() == 3 * len(set(statuses)) * (root == full)
        for name in (*jobs.ORDER_ID_CHECKS, *jobs.LINE_COUNT_CHECKS, "carrier_frequencies", "carrier_spellings"):
            want, got = jobs.AUDIT_RUN_CHECKS[name](spark, root), spark.read.parquet(f"{written}/checks/{name}")
            assert got.dtypes == want.dtypes and Counter(got.collect()) == Counter(want.collect())


def test_defect_flags_agree_with_rule_counts(spark, sf001):
    flags = jobs.order_defect_flags(spark, sf001)
    exploded = flags.select(F.explode("defects").alias("rule")).groupBy("rule").count()
    per_rule = {r["rule"]: r["count"] for r in exploded.collect()}
    report = {r["rule"]: r["violations"] for r in orders.audit_report(spark, sf001).collect()}
    for rule in ("missing_shop_ids", "subscription_mismatch", "delivered_before_fulfilled", "zero_or_null_cost", "negative_shipping", "overlong_merchant_ids"):
        assert per_rule.get(rule, 0) == report[rule]
    lines = jobs.line_defect_flags(spark, sf001)
    orphans = lines.where(F.array_contains("defects", "orphan")).count()
    summary = orders.referential_integrity_summary(spark, sf001).collect()[0]
    assert orphans == summary["orphan_lines"]


def test_feed_diff_has_fifteen_fields(spark, sf001):
    got = feed.feed_vs_table_diff(spark, sf001).collect()
    assert sorted(r["field"] for r in got) == sorted(f for f in ORDER_FIELD_NAMES if f != "order_id")
    assert len({r["pairs"] for r in got}) == 1


def test_a_repeated_load_parses_and_writes_nothing(spark, scratch):
    rows = [feed_row(row_no=1, order_id="1"), feed_row(row_no=2, total_cost="x"), feed_row(row_no=2, total_cost="x"), feed_row(row_no=3, received_at=None)]
    frame = lambda some: spark.createDataFrame(some, ORDER_FEED)
    typed, quarantine = f"{scratch}/load/typed", f"{scratch}/load/quarantine"
    assert feed.ingest(spark, frame(rows), typed, quarantine) == 3
    assert feed.ingest(spark, frame(rows), typed, quarantine) == 0
    assert feed.ingest(spark, frame([*rows, feed_row(row_no=4)]), typed, quarantine) == 1
    assert feed.read_typed(spark, typed).count() == 3 and feed.read_quarantine(spark, quarantine).count() == 1
