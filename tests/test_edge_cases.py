"""Hand-worked edge cases: NULL policies, exact percentages, ordering and multiplicity."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from plumbline.functions.numeric import percent_text
from plumbline.plans import orders

from builders import line, order, write_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_duplicate_ids_and_rate(spark, scratch):
    root = write_tables(spark, scratch, orders=[order(order_id=k) for k in ["a", "a", "a", "b", None, None]])
    assert rows(orders.duplicate_order_ids(spark, root)) == [(1,)]
    assert rows(orders.duplicate_order_rate(spark, root)) == [(4, 2, "50.00%")]


def test_rate_of_empty_table_is_null(spark, scratch):
    root = write_tables(spark, scratch, orders=[order(order_id=None)])
    assert rows(orders.duplicate_order_rate(spark, root)) == [(0, 0, None)]
    assert rows(orders.duplicate_order_ids(spark, root)) == [(0,)]


def test_percent_text_is_exact_and_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(percent_text(F.col("n"), F.col("d"))).collect()]
    assert got == ["1.01%", "33.33%", "66.67%", "12.50%", "0.00%", None]


def test_missing_shop_ids_counts_minus_sign(spark, scratch):
    root = write_tables(spark, scratch, orders=[order(shop_id=v) for v in [None, 9999, 10000, -1234, -123]])
    assert rows(orders.missing_shop_ids(spark, root)) == [(3,)]


def test_subscription_mismatch_null_flag_never_reported(spark, scratch):
    data = [(True, None), (False, "x"), (None, None), (True, ""), (False, None)]
    root = write_tables(spark, scratch, orders=[order(order_id=str(i), sub_is_active_flag=f, sub_plan=p) for i, (f, p) in enumerate(data)])
    assert sorted(rows(orders.subscription_mismatch(spark, root))) == [("0", True, None), ("1", False, "x")]


def test_carrier_spellings_substring(spark, scratch):
    vals = ["UPS", "ups_", "USPS", "QuickPickups", "u-p-s", "UPS-Ground", None, "DHL"]
    root = write_tables(spark, scratch, orders=[order(shipment_carrier=v) for v in vals])
    got = {r[0] for r in orders.carrier_spellings(spark, root).collect()}
    # 'usps' holds no 'ups' substring, so USPS is not a spelling of the token.
    assert got == {"UPS", "ups_", "QuickPickups", "UPS-Ground"}


def test_zero_cost_and_zero_quantity_null_policies(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[order(total_cost=v, total_shipping=s) for v, s in [(0, 0), (None, None), (-1, -5)]],
        lines=[line(quantity=q) for q in [0, None, -1]],
    )
    assert rows(orders.zero_or_null_cost(spark, root)) == [(2,)]
    assert rows(orders.negative_shipping(spark, root)) == [(1,)]
    assert rows(orders.zero_quantity(spark, root)) == [(1,)]


def test_region_charset(spark, scratch):
    vals = ["New York", "", "Québec", "A-B", None, "tab\there", "N/A", "a b"]
    root = write_tables(spark, scratch, orders=[order(address_to_region=v) for v in vals])
    got = dict(rows(orders.region_charset(spark, root)))
    assert got == {
        "New York": "matching", "": "matching", "Québec": "not matching", "A-B": "not matching",
        None: "not matching", "tab\there": "matching", "N/A": "not matching", "a b": "not matching",
    }
    non_ascii = dict(rows(orders.region_non_ascii(spark, root)))
    assert non_ascii == {"Québec": 1, "a b": 1}


def test_orders_by_cost_order_and_overflow(spark, scratch):
    root = write_tables(spark, scratch, orders=[order(order_id=str(c), total_cost=c) for c in [1, None, 10_000_000_000, 9_999_999_999]])
    got = rows(orders.orders_by_cost(spark, root))
    assert got == [
        ("None", None, None),
        ("10000000000", 10_000_000_000, None),
        ("9999999999", 9_999_999_999, decimal.Decimal("99999999.99")),
        ("1", 1, decimal.Decimal("0.01")),
    ]
    out = rows(orders.cost_outliers(spark, root))
    assert [r[1] for r in out] == [10_000_000_000, 9_999_999_999]


def test_orphans_keep_null_and_repeats_null_first(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[order(order_id="a"), order(order_id=None)],
        lines=[line(order_id=k) for k in ["a", "b", "b", None]],
    )
    got = orders.orphan_line_items(spark, root).collect()
    assert [r["order_id"] for r in got] == [None, "b", "b"]
    assert all(r["o_order_id"] is None and r["o_loaded_at"] is None for r in got)
    summary = rows(orders.referential_integrity_summary(spark, root))
    assert summary == [(4, 1, 1, 2, 2, 0)]


def test_first_underscore_only(spark, scratch):
    root = write_tables(spark, scratch, lines=[line(item_status=s) for s in ["a_b_c", "a_b_c", "x_y"]])
    assert rows(orders.normalized_status_frequencies(spark, root)) == [("a b_c", 2)]


def test_multi_status_ignores_null_status(spark, scratch):
    root = write_tables(spark, scratch, lines=[line(order_id="o", item_status="a"), line(order_id="o", item_status=None)])
    assert rows(orders.multi_status_orders(spark, root)) == []


def test_status_cardinality(spark, scratch):
    root = write_tables(spark, scratch, lines=[line(item_status=s) for s in ["on hold", "on_hold", "on-hold", None]])
    assert rows(orders.status_cardinality(spark, root)) == [(3, 2)]


def test_order_id_validity(spark, scratch):
    ids = ["1", "1234567.12345", "01", "12345678", "1.123456", None, "12\n", " 12"]
    root = write_tables(spark, scratch, orders=[order(order_id=i) for i in ids])
    assert rows(orders.order_id_validity(spark, root)) == [(8, 2, "25.00%")]


def test_timestamp_validity_fraction_is_malformed(spark, scratch):
    import datetime as dt

    ts = [dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1, 0, 0, 0, 500000), None]
    root = write_tables(spark, scratch, orders=[order(order_dt=t) for t in ts])
    got = orders.timestamp_validity(spark, root).collect()[0]
    assert (got["not_valid_rows_order_dt"], got["null_rows_order_dt"]) == (1, 1)


def test_completeness_pair_and_order_grain(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[order(order_id="A", shop_id=12345), order(order_id="B", shop_id=None)],
        lines=[
            line(order_id="A", item_status="shipment_delivered"),
            line(order_id="A", item_status="Shipment_Delivered"),
            line(order_id="B", item_status="shipment_delivery_failure"),
            line(order_id="B", item_status="shipment%failure"),
        ],
    )
    wide = orders.completeness_wide(spark, root).collect()[0]
    assert wide["shop_id_complete_pct"] == 66
    assert orders.completeness_per_order(spark, root).collect()[0]["shop_id_complete_pct"] == 50
    assert orders.completeness_successful(spark, root).collect()[0]["shop_id_complete_pct"] == 100
    assert orders.delivered_cohort(spark, root).count() == 3


def test_ranking_of_empty_cohort(spark, scratch):
    root = write_tables(spark, scratch, orders=[order(order_id="A")], lines=[line(order_id="A", item_status="on hold")])
    got = rows(orders.completeness_ranking(spark, root))
    assert len(got) == 14
    assert all(p is None for _, p, _ in got)
    assert [f for f, _, _ in got] == sorted(f for f, _, _ in got)
    assert [r for _, _, r in got] == list(range(1, 15))


def test_spelling_clusters_and_standard_forms(spark, scratch):
    statuses = ["on hold"] * 3 + ["on-hold"] * 2 + ["On Hold", "on_hold", "shipped"]
    root = write_tables(spark, scratch, lines=[line(item_status=s) for s in statuses], orders=[order(shipment_carrier="UPS")])
    clusters = {(r["raw_value"], r["count"]) for r in orders.spelling_clusters(spark, root).collect()}
    assert clusters == {("on hold", 3), ("on-hold", 2), ("On Hold", 1), ("on_hold", 1)}
    std = {r["raw_value"]: r["canonical_value"] for r in orders.standardize_spellings(spark, root).collect()}
    assert std["On Hold"] == "on hold" and std["shipped"] == "shipped" and std["UPS"] == "UPS"


def test_largest_orders_ties_by_id(spark, scratch):
    lines = [line(order_id=k) for k in ["b", "b", "a", "a", "c", None, None, None]]
    root = write_tables(spark, scratch, lines=lines)
    assert rows(orders.largest_orders(spark, root, k=2)) == [("a", 2), ("b", 2)]
    assert [r["order_id"] for r in orders.order_drilldown(spark, root).collect()] == ["a", "a"]


def test_duplicate_order_conflicts_names_fields(spark, scratch):
    root = write_tables(
        spark, scratch,
        orders=[
            order(order_id="x", total_cost=1, sub_plan=None),
            order(order_id="x", total_cost=1, sub_plan="p"),
            order(order_id="x", total_cost=2, sub_plan="p"),
            order(order_id="y", total_cost=5),
            order(order_id="y", total_cost=5),
            order(order_id="z"),
        ],
    )
    got = {r["order_id"]: (r["rows"], r["versions"], list(r["differing_fields"])) for r in orders.duplicate_order_conflicts(spark, root).collect()}
    assert got == {"x": (3, 3, ["sub_plan", "total_cost"]), "y": (2, 1, [])}
