"""Results worked out by hand or by pandas for checks without reference SQL."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumbline.functions.numeric import percent_text
from plumbline.plans import feed, jobs, models, orders, profiling

from builders import T0, feed_row, line, order, write_tables
from helpers import plan_metrics

H = dt.timedelta(hours=1)


def test_percentages_are_exact_at_any_size(spark):
    row = spark.range(1).select(
        percent_text(F.lit(1_831_995_546_061), F.lit(1_939_215_613_406)).alias("large"), percent_text(F.lit(1), F.lit(3)).alias("small")
    )
    assert tuple(row.first()) == ("94.47%", "33.33%")


def test_drilldown_of_null_has_no_lines(spark, scratch):
    root = write_tables(spark, scratch, lines=[line(order_id=None), line(order_id="a"), line(order_id="a"), line(order_id="b")])
    assert orders.order_drilldown(spark, root, None).count() == 0
    assert orders.order_drilldown(spark, root, "b").count() == 1
    assert orders.order_drilldown(spark, root).count() == 2


def test_sorted_checks_keep_their_order_and_spread_ties(spark, scratch):
    many = 4000
    root = write_tables(
        spark, scratch,
        orders=[order(order_id=f"o{i}", total_cost=None if i % 3 else i) for i in range(many)],
        lines=[line(order_id=f"x{i}", item_status=s, quantity=i) for i in range(many) for s in ("a", "b")]
        + [line(order_id="y", item_status=s) for s in "abc"] + [line(order_id=None, quantity=i) for i in range(many)],
    )
    for df, column, null_first in (
        (orders.multi_status_orders(spark, root), "distinct_values", False),
        (orders.orders_by_cost(spark, root), "cost_in_cents", True),
        (orders.orphan_line_items(spark, root), "order_id", True),
    ):
        values = [r[column] for r in df.collect()]
        rest = [v for v in values if v is not None]
        assert rest == sorted(rest, reverse=True)
        assert not null_first or values[: len(values) - len(rest)] == [None] * (len(values) - len(rest))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = orders.multi_status_orders(spark, root).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in parts) < many / 2


def test_cost_scores_match_pandas(spark, sf001):
    o = pq.read_table(os.path.join(sf001, "shop_orders.parquet"), columns=["order_id", "merchant_id", "total_cost"]).to_pandas()
    o = o[(o["total_cost"] > 0) & o["merchant_id"].notna()].assign(v=lambda x: np.log(x["total_cost"].astype(float)))
    median = lambda s: s.quantile(0.5, interpolation="lower")
    o = o[o.groupby("merchant_id")["v"].transform("size") >= orders.COST_MODEL_MIN_ROWS]
    o["dev"] = o["v"] - o.groupby("merchant_id")["v"].transform(median)
    o["mad"] = o["dev"].abs().groupby(o["merchant_id"]).transform(median)
    want = (o["dev"] / (1.4826 * o["mad"])).where(o["mad"] > 0)
    got = orders.cost_anomaly_scores(spark, sf001).toPandas()
    assert len(got) == len(o) > 0
    assert np.allclose(np.sort(got["score"].dropna()), np.sort(want.dropna()))


def test_carrier_imputation(spark, scratch):
    rows = [order(order_id=str(i), merchant_id=1, shipment_carrier=c) for i, c in enumerate(["UPS", "ups", "ups", "DHL", "DHL"])]
    rows += [order(order_id="todo", merchant_id=1, shipment_deliverd_dt=T0), order(order_id="new", merchant_id=2, shipment_deliverd_dt=T0)]
    got = {r["order_id"]: r["imputed_carrier"] for r in orders.carrier_imputation(spark, write_tables(spark, scratch, orders=rows)).collect()}
    assert got == {"todo": "ups", "new": None}


def test_delivery_model_uses_merchants_without_carriers(spark, scratch):
    rows = [
        order(order_id=f"{m}-{i}", merchant_id=m, fulfilled_dt=T0, loaded_at=T0 + i * H, shipment_deliverd_dt=T0 + m * 10 * H)
        for m in (1, 5) for i in range(120)
    ]
    rows += [order(order_id=f"todo-{m}", merchant_id=m, fulfilled_dt=T0) for m in (1, 5)]
    got = {r["order_id"]: r["predicted_hours"] for r in models.delivery_date_model(spark, write_tables(spark, scratch, orders=rows)).collect()}
    assert got == {"todo-1": 10.0, "todo-5": 50.0}


def test_clean_and_flagged_orders_are_separate_tables(spark, scratch):
    good = order(order_id="1000001.1", merchant_id=1234567, shop_id=123456, total_cost=5, total_shipping=0, sub_is_active_flag=False)
    root = write_tables(spark, scratch, orders=[good, order(order_id="bad", total_cost=0)])
    assert [r["order_id"] for r in jobs.order_defect_flags(spark, root).collect()] == ["bad"]
    clean = spark.read.parquet(jobs.session.job_dir(spark, "clean_orders", root))
    assert [r["order_id"] for r in clean.collect()] == ["1000001.1"] and "defects" not in clean.columns
    empty = write_tables(spark, f"{scratch}/empty")
    assert jobs.order_defect_flags(spark, empty).count() == 0


def test_dedupe_keeps_the_newest_row(spark, scratch):
    rows = [order(order_id="a", total_cost=c, loaded_at=T0 + c * H) for c in (2, 3, 1)]
    got = feed.dedupe_orders_latest(spark, write_tables(spark, scratch, orders=rows)).collect()
    assert [(r["total_cost"], r["copies"]) for r in got] == [(3, 3)]


def test_feed_diff_counts_differing_fields(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[order(order_id="a", total_cost=5, shop_id=1), order(order_id="b", total_cost=6, shop_id=1)],
        feed=[feed_row(row_no=1, order_id="a", total_cost="5", shop_id="2"), feed_row(row_no=2, order_id="b", total_cost="7", shop_id="3")],
    )
    got = {r["field"]: (r["pairs"], r["differing"]) for r in feed.feed_vs_table_diff(spark, root).collect()}
    assert got["total_cost"] == (2, 1) and got["shop_id"] == (2, 2) and got["merchant_id"] == (2, 0)


def test_sketches_are_close_to_exact(spark, sf001):
    o = pq.read_table(os.path.join(sf001, "shop_orders.parquet"), columns=["order_id", "total_cost"]).to_pandas()
    li = pq.read_table(os.path.join(sf001, "order_lines.parquet"), columns=["order_id"]).to_pandas()
    found = {r["table_name"]: (r["rows"], r["estimate"]) for r in profiling.approx_distinct_order_ids(spark, sf001).collect()}
    for name, table in (("shop_orders", o), ("order_lines", li)):
        assert found[name][0] == len(table)
        assert found[name][1] == pytest.approx(table["order_id"].nunique(), rel=0.05)

    (rate,) = profiling.approx_duplicate_rate(spark, sf001).collect()
    assert rate["all_orders"] == o["order_id"].count()
    assert rate["est_distinct_orders"] == pytest.approx(o["order_id"].nunique(), rel=0.02)
    assert rate["est_duplicate_pct"] == pytest.approx(100 * (1 - rate["est_distinct_orders"] / rate["all_orders"]))

    counts = li["order_id"].value_counts()
    heavy = {r["order_id"]: r["est_rows"] for r in profiling.approx_heavy_order_ids(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * len(li)].index) <= set(heavy) <= set(counts[counts >= 0.009 * len(li)].index)
    assert heavy and all(abs(n - counts[i]) <= 0.001 * len(li) for i, n in heavy.items())

    costs, quantiles = o["total_cost"].dropna(), profiling.approx_cost_quantiles(spark, sf001)
    for q, value in (map(float, r[:2]) for r in quantiles.collect()):
        assert costs.quantile(max(0, q - 0.01), "lower") <= value <= costs.quantile(min(1, q + 0.01), "higher")


def test_column_profile_counts(spark, scratch):
    rows = [order(order_id="bé", total_cost=5), order(order_id="", total_cost=5), order(order_id="", total_cost=None)]
    found = profiling.column_profile(spark, write_tables(spark, scratch, orders=rows)).where("table_name = 'shop_orders'")
    by_name = {r["column_name"]: tuple(r)[2:] for r in found.collect()}
    assert len(by_name) == 17
    # Rows, nulls, distinct values, shortest and longest text, empty texts.
    assert by_name["order_id"] == (3, 0, 2, 0, 2, 2)
    assert by_name["total_cost"] == (3, 1, 1, None, None, None)
    assert by_name["sub_plan"] == (3, 3, 0, None, None, 0)


@pytest.mark.parametrize("change", [lambda t: t.drop(["total_cost"]), lambda t: t.set_column(t.column_names.index("total_cost"), "total_cost", pa.array(["x"]))])
def test_audit_run_refuses_changed_tables(spark, scratch, change):
    root = write_tables(spark, scratch, orders=[order(order_id="a")], lines=[line(order_id="a")])
    # Without the metadata in which Spark would find the old schema.
    changed = change(pq.read_table(f"{root}/shop_orders.parquet")).replace_schema_metadata(None)
    other = f"{scratch}/changed"
    os.makedirs(f"{other}/shop_orders.parquet")
    pq.write_table(changed, f"{other}/shop_orders.parquet/part-0.parquet")
    with pytest.raises(Exception, match="total_cost"):
        jobs.order_audit_run(spark, other)


def test_completeness_moves_no_values(spark, scratch):
    # Made-up texts that can't be compressed, on every other order.
    texts = [hashlib.sha512(str(i).encode()).hexdigest() * (i % 2) or None for i in range(2000)]
    made = [order(order_id=str(i), address_to_region=t) for i, t in enumerate(texts)]
    root = write_tables(spark, scratch, orders=made, lines=[line(order_id=str(i), item_status="shipment_delivered") for i in range(2000)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = orders.delivered_counts(spark, root)
        assert sum(plan_metrics(counts, "shuffleBytesWritten")) < 64 * 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    row = counts.first()
    assert (row["__n"], row["__nn_order_id"], row["__nn_address_to_region"], row["__nn_sub_plan"]) == (2000, 2000, 1000, 0)
