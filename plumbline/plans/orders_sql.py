"""Reference SQL for the order audit, for DuckDB over the raw tables.

Each constant states what one check returns, written independently of the
DataFrame code in ``orders.py`` so that tests can compare the two. Tables are
visible as views named ``shop_orders``, ``order_lines`` and ``order_feed``.
Exact percentages use integer arithmetic: ``(20000 * n + d) // (2 * d)``
hundredths, rounded half up.
"""

from plumbline.sources.tables import ORDER_FEED, ORDER_FIELD_NAMES, ORDER_LINES, SHOP_ORDERS

# Percent text of n / d, exactly, two places, half up; NULL when d is 0.
_PCT = (
    "CASE WHEN {d} > 0 THEN "
    "CAST(((20000 * ({n}) + ({d})) // (2 * ({d}))) // 100 AS VARCHAR) || '.' || "
    "lpad(CAST(((20000 * ({n}) + ({d})) // (2 * ({d}))) % 100 AS VARCHAR), 2, '0') || '%' END"
)

DUPLICATE_ORDER_IDS_SQL = """
SELECT count(*) AS duplicates FROM (
  SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
) t
"""

DUPLICATE_ORDER_RATE_SQL = f"""
SELECT count(order_id) AS all_orders, count(DISTINCT order_id) AS distinct_orders,
       {_PCT.format(n="count(order_id) - count(DISTINCT order_id)", d="count(order_id)")} AS duplicate_order_percentage
FROM shop_orders
"""

MISSING_SHOP_IDS_SQL = """
SELECT count(*) FILTER (WHERE shop_id IS NULL OR length(CAST(shop_id AS VARCHAR)) < 5) AS missing_shop_velues
FROM shop_orders
"""

SUBSCRIPTION_MISMATCH_SQL = """
SELECT order_id, sub_is_active_flag AS sub_is_active, sub_plan FROM shop_orders
WHERE (sub_is_active_flag = TRUE AND sub_plan IS NULL) OR (sub_is_active_flag = FALSE AND sub_plan IS NOT NULL)
"""

DELIVERED_WITHOUT_CARRIER_SQL = """
SELECT o.*, l.order_id AS li_order_id, l.print_provider_id AS li_print_provider_id,
       l.product_brand AS li_product_brand, l.product_type AS li_product_type,
       l.item_status AS li_item_status, l.quantity AS li_quantity, l.loaded_at AS li_loaded_at
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
WHERE o.shipment_carrier IS NULL AND contains(lower(l.item_status), 'delivered')
"""

CARRIER_FREQUENCIES_SQL = """
SELECT shipment_carrier, count(*) AS count FROM shop_orders GROUP BY shipment_carrier
"""

CARRIER_SPELLINGS_SQL = """
SELECT DISTINCT shipment_carrier FROM shop_orders
WHERE shipment_carrier IS NOT NULL
  AND contains(replace(replace(lower(shipment_carrier), '_', ' '), '-', ' '), 'ups')
"""

DELIVERED_BEFORE_FULFILLED_SQL = """
SELECT count(*) FILTER (WHERE fulfilled_dt > shipment_deliverd_dt) AS wrong_delivered_dt FROM shop_orders
"""

ZERO_OR_NULL_COST_SQL = """
SELECT count(*) FILTER (WHERE total_cost = 0 OR total_cost IS NULL) AS order_costs_0 FROM shop_orders
"""

NEGATIVE_SHIPPING_SQL = """
SELECT count(*) FILTER (WHERE total_shipping < 0) AS negative_shipping_costs FROM shop_orders
"""

REGION_CHARSET_SQL = """
SELECT DISTINCT address_to_region,
  CASE WHEN address_to_region IS NOT NULL
        AND NOT regexp_matches(address_to_region, '[^A-Za-z0-9 \\t\\n\\r\\f\\x0B]')
       THEN 'matching' ELSE 'not matching' END AS foreign_character_check
FROM shop_orders
"""

ORDERS_BY_COST_SQL = """
SELECT order_id, total_cost AS cost_in_cents,
  CASE WHEN abs(total_cost) < 10000000000 THEN CAST(CAST(total_cost AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END AS dollar_cost
FROM shop_orders
"""

ORPHAN_LINE_ITEMS_SQL = """
SELECT l.*, NULL::VARCHAR AS o_order_id, NULL::BIGINT AS o_merchant_id, NULL::BIGINT AS o_shop_id,
  NULL::VARCHAR AS o_address_to_country, NULL::VARCHAR AS o_address_to_region, NULL::TIMESTAMP AS o_order_dt,
  NULL::TIMESTAMP AS o_fulfilled_dt, NULL::BOOLEAN AS o_reprint_flag, NULL::INTEGER AS o_sales_channel_type_id,
  NULL::BIGINT AS o_total_cost, NULL::BIGINT AS o_total_shipping, NULL::TIMESTAMP AS o_merchant_registered_dt,
  NULL::BOOLEAN AS o_sub_is_active_flag, NULL::VARCHAR AS o_sub_plan, NULL::VARCHAR AS o_shipment_carrier,
  NULL::TIMESTAMP AS o_shipment_deliverd_dt, NULL::TIMESTAMP AS o_loaded_at
FROM order_lines l
WHERE l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
"""

DUPLICATE_LINE_ITEMS_SQL = """
SELECT order_id, print_provider_id, product_brand, product_type, item_status, quantity, count(*) AS count
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""

ORDER_DRILLDOWN_SQL = """
SELECT * FROM order_lines WHERE order_id = (
  SELECT order_id FROM order_lines WHERE order_id IS NOT NULL
  GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1)
"""

ZERO_QUANTITY_SQL = """
SELECT count(*) FILTER (WHERE quantity = 0) AS zero_quantity FROM order_lines
"""

STATUS_DOMAIN_SQL = """
SELECT DISTINCT item_status FROM order_lines
"""

STATUS_FREQUENCIES_SQL = """
SELECT item_status, count(*) AS count FROM order_lines GROUP BY item_status
"""

NORMALIZED_STATUS_FREQUENCIES_SQL = """
SELECT regexp_replace(item_status, '_', ' ') AS modified_status, count(*) AS count
FROM order_lines GROUP BY 1 HAVING count(*) > 1
"""

MULTI_STATUS_ORDERS_SQL = """
SELECT order_id, count(DISTINCT item_status) AS distinct_values
FROM order_lines GROUP BY order_id HAVING count(DISTINCT item_status) > 1
"""

STATUS_CARDINALITY_SQL = """
SELECT count(DISTINCT item_status) AS count,
       count(DISTINCT replace(item_status, '_', ' ')) AS distinct_statuses
FROM order_lines
"""

ORDER_ID_VALIDITY_SQL = f"""
WITH v AS (
  SELECT count(*) AS t,
         count(*) FILTER (WHERE regexp_full_match(order_id, '[1-9][0-9]{{0,6}}(\\.[0-9]{{1,5}})?')) AS v
  FROM shop_orders)
SELECT t AS total_row, v AS valid_rows, {_PCT.format(n="v", d="t")} AS validity_percentage FROM v
"""

OVERLONG_MERCHANT_IDS_SQL = """
SELECT merchant_id, CAST(length(CAST(merchant_id AS VARCHAR)) AS BIGINT) AS length
FROM shop_orders WHERE length(CAST(merchant_id AS VARCHAR)) > 7
"""

_TS_SHAPE = "'[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _ts_pair(c: str) -> str:
    return (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match(strftime({c}, '%Y-%m-%d %H:%M:%S') "
        f"|| CASE WHEN microsecond({c}) % 1000000 <> 0 THEN '.x' ELSE '' END, {_TS_SHAPE})) AS not_valid_rows_{c}, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows_{c}"
    )


TIMESTAMP_VALIDITY_SQL = (
    "SELECT "
    + ", ".join(_ts_pair(c) for c in ("order_dt", "fulfilled_dt", "merchant_registered_dt", "shipment_deliverd_dt"))
    + " FROM shop_orders"
)

_DELIVERED = (
    "contains(lower(l.item_status), 'deliver') AND contains(lower(l.item_status), 'shipment') "
    "AND lower(l.item_status) NOT IN ('shipment%failure', 'shipment%cancelled')"
)

DELIVERED_COHORT_SQL = f"""
SELECT o.*, l.item_status FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id WHERE {_DELIVERED}
"""

_FIELDS = [
    "merchant_id", "order_id", "shop_id", "address_to_country", "address_to_region", "order_dt",
    "fulfilled_dt", "reprint_flag", "sales_channel_type_id", "total_cost", "total_shipping",
    "merchant_registered_dt", "sub_is_active_flag", "sub_plan", "shipment_carrier", "shipment_deliverd_dt",
]
_WIDE = {"total_cost": "total_costs_complete_pct", "shipment_deliverd_dt": "shipment_delivered_dt_complete_pct"}


def _wide(population: str) -> str:
    cols = ", ".join(
        f"CASE WHEN count(*) > 0 THEN (100 * count({f})) // count(*) END AS {_WIDE.get(f, f + '_complete_pct')}"
        for f in _FIELDS
    )
    return f"SELECT {cols} FROM ({population}) p"


COMPLETENESS_WIDE_SQL = _wide(DELIVERED_COHORT_SQL)

COMPLETENESS_SUCCESSFUL_SQL = _wide(
    DELIVERED_COHORT_SQL
    + " AND NOT (lower(l.item_status) LIKE 'shipment%failure' OR lower(l.item_status) LIKE 'shipment%cancelled')"
)

COMPLETENESS_PER_ORDER_SQL = _wide(
    f"SELECT o.* FROM shop_orders o WHERE o.order_id IN (SELECT l.order_id FROM order_lines l WHERE {_DELIVERED})"
)

COMPLETENESS_RANKING_SQL = (
    "WITH c AS ("
    + DELIVERED_COHORT_SQL
    + "), f AS ("
    + " UNION ALL ".join(
        f"SELECT '{f.upper()}' AS field, CASE WHEN count(*) > 0 THEN (100 * count({f})) // count(*) END AS completeness_pct FROM c"
        for f in _FIELDS
        if f not in ("reprint_flag", "sub_plan")
    )
    + ") SELECT field, completeness_pct, row_number() OVER (ORDER BY completeness_pct ASC NULLS FIRST, field) AS completeness_rank FROM f"
)

DELIVERY_SEQUENCE_SQL = """
SELECT count(*) FILTER (WHERE shipment_deliverd_dt IS NOT NULL
  AND (coalesce(shipment_deliverd_dt < order_dt, false) OR coalesce(shipment_deliverd_dt < fulfilled_dt, false)))
  AS wrong_delivered_dt FROM shop_orders
"""

COST_OUTLIERS_SQL = ORDERS_BY_COST_SQL + " WHERE total_cost > 50000000"

LARGEST_ORDERS_SQL = """
SELECT order_id, count(*) AS count FROM order_lines WHERE order_id IS NOT NULL
GROUP BY order_id ORDER BY count DESC, order_id LIMIT 10
"""

REGION_NON_ASCII_SQL = """
SELECT address_to_region, count(*) AS count FROM shop_orders
WHERE regexp_matches(address_to_region, '[^\\x00-\\x7F]') GROUP BY address_to_region
"""

_ORDER_RULES = {
    "missing_shop_ids": "shop_id IS NULL OR length(CAST(shop_id AS VARCHAR)) < 5",
    "subscription_mismatch": "(sub_is_active_flag = TRUE AND sub_plan IS NULL) OR (sub_is_active_flag = FALSE AND sub_plan IS NOT NULL)",
    "delivered_before_fulfilled": "fulfilled_dt > shipment_deliverd_dt",
    "zero_or_null_cost": "total_cost = 0 OR total_cost IS NULL",
    "negative_shipping": "total_shipping < 0",
    "overlong_merchant_ids": "length(CAST(merchant_id AS VARCHAR)) > 7",
}

AUDIT_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT 'shop_orders' AS table_name, '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS violations, count(*) AS total_rows FROM shop_orders"
        for name, cond in _ORDER_RULES.items()
    ]
    + [
        "SELECT 'order_lines', 'zero_quantity', count(*) FILTER (WHERE quantity = 0), count(*) FROM order_lines"
    ]
)

AUDIT_TREND_BY_LOAD_DAY_SQL = " UNION ALL ".join(
    [
        f"SELECT CAST(loaded_at AS DATE) AS day, 'shop_orders' AS table_name, '{name}' AS rule, "
        f"count(*) FILTER (WHERE {cond}) AS violations, count(*) AS total_rows FROM shop_orders GROUP BY 1"
        for name, cond in _ORDER_RULES.items()
    ]
    + [
        "SELECT CAST(loaded_at AS DATE), 'order_lines', 'zero_quantity', count(*) FILTER (WHERE quantity = 0), "
        "count(*) FROM order_lines GROUP BY 1"
    ]
)

_MISSING_BY_LOAD_DAY = " UNION ALL ".join(
    f"SELECT CAST(loaded_at AS DATE), 'shop_orders', 'missing_{f}', count(*) - count({f}), count(*) FROM shop_orders GROUP BY 1"
    for f in ORDER_FIELD_NAMES
)

QUALITY_ALERTS_SQL = f"""
WITH counts AS ({AUDIT_TREND_BY_LOAD_DAY_SQL} UNION ALL {_MISSING_BY_LOAD_DAY}),
shares AS (
  SELECT c.day, c.table_name, c.rule, c.total_rows, c.violations, (sum(e.violations) + 1) / (sum(e.total_rows) + 2) AS p
  FROM counts c JOIN counts e ON e.table_name = c.table_name AND e.rule = c.rule AND e.day BETWEEN c.day - 28 AND c.day - 1
  GROUP BY ALL
)
SELECT day, table_name, rule AS measure, total_rows AS rows, violations, total_rows * p AS expected,
       (violations - total_rows * p) / sqrt(total_rows * p * (1 - p)) AS score
FROM shares WHERE score > 5
"""

VALUE_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
    f"regexp_replace(regexp_replace({c}, '\\p{{L}}+', 'a', 'g'), '[0-9]+', '9', 'g') AS format, count(*) AS rows, "
    f"min(length({c})) AS min_length, max(length({c})) AS max_length, min({c}) AS example "
    f"FROM {table} WHERE {c} IS NOT NULL GROUP BY 3"
    for table, schema in (("shop_orders", SHOP_ORDERS), ("order_lines", ORDER_LINES), ("order_feed", ORDER_FEED))
    for c in (f.name for f in schema.fields if f.dataType.typeName() == "string")
)

FULFILLED_BEFORE_ORDERED_SQL = """
SELECT count(*) FILTER (WHERE order_dt > fulfilled_dt) AS wrong_fulfilled_dt FROM shop_orders
"""

REGISTERED_AFTER_ORDER_SQL = """
SELECT count(*) FILTER (WHERE merchant_registered_dt > order_dt) AS wrong_registered_dt FROM shop_orders
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, merchant_id, order_dt, loaded_at FROM shop_orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""

REFERENTIAL_INTEGRITY_SUMMARY_SQL = """
SELECT
  (SELECT count(*) FROM order_lines) AS line_rows,
  (SELECT count(*) FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM shop_orders)) AS matched_lines,
  (SELECT count(*) FROM order_lines WHERE order_id IS NULL) AS null_key_lines,
  (SELECT count(*) FROM order_lines l WHERE l.order_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)) AS orphan_lines,
  (SELECT count(*) FROM shop_orders) AS order_rows,
  (SELECT count(*) FROM shop_orders o WHERE o.order_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)) AS orders_without_lines
"""

ORDER_LINE_ROLLUP_SQL = """
SELECT l.order_id, count(*) AS line_rows, sum(quantity) AS units,
       count(DISTINCT item_status) AS distinct_statuses,
       coalesce(any_value(o.n), 0) AS order_rows
FROM order_lines l LEFT JOIN (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id) o
  ON l.order_id = o.order_id
GROUP BY l.order_id
"""

DEPENDENCY_VIOLATIONS_SQL = """
SELECT 'merchant_id->merchant_registered_dt' AS rule, CAST(merchant_id AS VARCHAR) AS key_value,
       count(DISTINCT merchant_registered_dt) AS distinct_values
FROM shop_orders WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(DISTINCT merchant_registered_dt) > 1
UNION ALL
SELECT 'shop_id->merchant_id', CAST(shop_id AS VARCHAR), count(DISTINCT merchant_id)
FROM shop_orders WHERE shop_id IS NOT NULL GROUP BY shop_id HAVING count(DISTINCT merchant_id) > 1
UNION ALL
SELECT 'order_id->merchant_id', order_id, count(DISTINCT merchant_id)
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT merchant_id) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_trunc('month', order_dt) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > order_dt + INTERVAL 7 DAY) AS late_rows,
       max(CAST(floor(date_diff('microsecond', order_dt, loaded_at) / 3600000000.0) AS BIGINT)) AS max_lag_hours
FROM shop_orders GROUP BY 1
"""

CARRIER_DELIVERY_TIMES_SQL = """
SELECT shipment_carrier, count(*) AS rows,
       count(*) FILTER (WHERE shipment_deliverd_dt < fulfilled_dt) AS negative_rows,
       avg(date_diff('microsecond', fulfilled_dt, shipment_deliverd_dt)) / 3600000000.0 AS avg_hours
FROM shop_orders WHERE fulfilled_dt IS NOT NULL AND shipment_deliverd_dt IS NOT NULL
GROUP BY shipment_carrier
"""

HOT_KEY_PROFILE_SQL = """
WITH k AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id),
     top AS (SELECT order_id, n FROM k WHERE order_id IS NOT NULL ORDER BY n DESC, order_id LIMIT 1)
SELECT (SELECT count(*) FROM k WHERE order_id IS NOT NULL) AS distinct_ids,
       (SELECT count(*) FROM order_lines WHERE order_id IS NULL) AS null_rows,
       (SELECT order_id FROM top) AS top_id,
       (SELECT n FROM top) AS top_rows,
       (SELECT n FROM top) / (SELECT count(*) FROM order_lines) AS top_share,
       (SELECT count(*) FROM k WHERE order_id IS NOT NULL AND n > 1000) AS ids_over_1000
"""

COMPLETENESS_BY_MONTH_SQL = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month, '{f}' AS field, count(*) AS rows, "
    f"(100 * count({f})) // count(*) AS completeness_pct FROM shop_orders GROUP BY 1"
    for f in _FIELDS
)

FEED_TIMESTAMP_CALENDAR_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')) AS malformed_rows, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL) AS impossible_rows FROM order_feed"
    for c in ("order_dt", "fulfilled_dt", "merchant_registered_dt", "shipment_deliverd_dt")
)

DUPLICATE_ORDER_CONFLICTS_SQL = """
WITH r AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
g AS (SELECT order_id, count(*) AS rows FROM r GROUP BY order_id HAVING count(*) > 1),
v AS (SELECT order_id, count(*) AS versions FROM (
        SELECT DISTINCT order_id, merchant_id, shop_id, address_to_country, address_to_region, order_dt,
          fulfilled_dt, reprint_flag, sales_channel_type_id, total_cost, total_shipping, merchant_registered_dt,
          sub_is_active_flag, sub_plan, shipment_carrier, shipment_deliverd_dt FROM r) d GROUP BY order_id)
SELECT g.order_id, g.rows, v.versions FROM g JOIN v USING (order_id)
"""
