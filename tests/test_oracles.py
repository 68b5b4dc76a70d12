"""Every check with reference SQL matches DuckDB on the sample and odd tables."""

from __future__ import annotations

import pytest

from plumbline.plans import feed, orders, profiling
from plumbline.plans import orders_sql as S

from helpers import assert_same_bag, duck

CASES = [
    (orders.duplicate_order_ids, S.DUPLICATE_ORDER_IDS_SQL),
    (orders.duplicate_order_rate, S.DUPLICATE_ORDER_RATE_SQL),
    (orders.missing_shop_ids, S.MISSING_SHOP_IDS_SQL),
    (orders.subscription_mismatch, S.SUBSCRIPTION_MISMATCH_SQL),
    (orders.delivered_without_carrier, S.DELIVERED_WITHOUT_CARRIER_SQL),
    (orders.carrier_frequencies, S.CARRIER_FREQUENCIES_SQL),
    (orders.carrier_spellings, S.CARRIER_SPELLINGS_SQL),
    (orders.delivered_before_fulfilled, S.DELIVERED_BEFORE_FULFILLED_SQL),
    (orders.zero_or_null_cost, S.ZERO_OR_NULL_COST_SQL),
    (orders.negative_shipping, S.NEGATIVE_SHIPPING_SQL),
    (orders.region_charset, S.REGION_CHARSET_SQL),
    (orders.orders_by_cost, S.ORDERS_BY_COST_SQL),
    (orders.orphan_line_items, S.ORPHAN_LINE_ITEMS_SQL),
    (orders.duplicate_line_items, S.DUPLICATE_LINE_ITEMS_SQL),
    (orders.order_drilldown, S.ORDER_DRILLDOWN_SQL),
    (orders.zero_quantity, S.ZERO_QUANTITY_SQL),
    (orders.status_domain, S.STATUS_DOMAIN_SQL),
    (orders.status_frequencies, S.STATUS_FREQUENCIES_SQL),
    (orders.normalized_status_frequencies, S.NORMALIZED_STATUS_FREQUENCIES_SQL),
    (orders.multi_status_orders, S.MULTI_STATUS_ORDERS_SQL),
    (orders.status_cardinality, S.STATUS_CARDINALITY_SQL),
    (orders.order_id_validity, S.ORDER_ID_VALIDITY_SQL),
    (orders.overlong_merchant_ids, S.OVERLONG_MERCHANT_IDS_SQL),
    (orders.timestamp_validity, S.TIMESTAMP_VALIDITY_SQL),
    (orders.delivered_cohort, S.DELIVERED_COHORT_SQL),
    (orders.completeness_wide, S.COMPLETENESS_WIDE_SQL),
    (orders.completeness_ranking, S.COMPLETENESS_RANKING_SQL),
    (orders.completeness_successful, S.COMPLETENESS_SUCCESSFUL_SQL),
    (orders.completeness_per_order, S.COMPLETENESS_PER_ORDER_SQL),
    (orders.delivery_sequence, S.DELIVERY_SEQUENCE_SQL),
    (orders.cost_outliers, S.COST_OUTLIERS_SQL),
    (orders.largest_orders, S.LARGEST_ORDERS_SQL),
    (orders.region_non_ascii, S.REGION_NON_ASCII_SQL),
    (orders.audit_report, S.AUDIT_REPORT_SQL),
    (orders.audit_trend_by_load_day, S.AUDIT_TREND_BY_LOAD_DAY_SQL),
    (orders.fulfilled_before_ordered, S.FULFILLED_BEFORE_ORDERED_SQL),
    (orders.registered_after_order, S.REGISTERED_AFTER_ORDER_SQL),
    (orders.orders_without_lines, S.ORDERS_WITHOUT_LINES_SQL),
    (orders.referential_integrity_summary, S.REFERENTIAL_INTEGRITY_SUMMARY_SQL),
    (orders.order_line_rollup, S.ORDER_LINE_ROLLUP_SQL),
    (orders.dependency_violations, S.DEPENDENCY_VIOLATIONS_SQL),
    (orders.late_arrivals, S.LATE_ARRIVALS_SQL),
    (orders.carrier_delivery_times, S.CARRIER_DELIVERY_TIMES_SQL),
    (orders.hot_key_profile, S.HOT_KEY_PROFILE_SQL),
    (orders.completeness_by_month, S.COMPLETENESS_BY_MONTH_SQL),
    (feed.timestamp_calendar_validity, S.FEED_TIMESTAMP_CALENDAR_SQL),
    (orders.quality_alerts, S.QUALITY_ALERTS_SQL),
    (profiling.value_formats, S.VALUE_FORMATS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, which, query, sql):
    from conftest import data_dir

    root = data_dir(which)
    assert_same_bag(query(spark, root).collect(), duck(root, sql), query.__name__)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_version_conflicts_counts(spark, which):
    from conftest import data_dir

    root = data_dir(which)
    got = orders.duplicate_order_conflicts(spark, root).select("order_id", "rows", "versions").collect()
    assert_same_bag(got, duck(root, S.DUPLICATE_ORDER_CONFLICTS_SQL), "duplicate_order_conflicts")
