"""The order audit: every check over ``shop_orders`` and ``order_lines``.

Each function takes a SparkSession and the folder that holds the tables and
returns a lazy DataFrame; nothing is collected. The functions only bind the
generic operators to the two schemas and to the constants of the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import session
from plumbline.functions.numeric import floor_div
from plumbline.functions.text import ORDER_ID_PATTERN, light_normalize, replace_all, replace_first, text_length
from plumbline.functions import timestamps as ts
from plumbline.operators import alerts, categorical, completeness, dependencies, integrity, numbering, outliers, rules, uniqueness, validity
from plumbline.plans import order_rules
from plumbline.sources.tables import (
    LINE_FIELD_NAMES,
    ORDER_FIELD_NAMES,
    ORDER_LINES,
    ORDER_TIMESTAMPS,
    SHOP_ORDERS,
    order_lines,
    shop_orders,
)

KEY = "order_id"

# Substring searched in normalized carrier spellings.
CARRIER_TOKEN = "ups"
# Cost above which an order is an outlier: 500,000 dollars in cents.
COST_OUTLIER_CENTS = 50_000_000
# Number of order ids in the largest-orders report.
LARGEST_ORDERS_K = 10
# Fields left out of the completeness ranking: NULL by design for most rows.
RANKING_EXCLUDED = ("reprint_flag", "sub_plan")

# Output names of the wide completeness row, in output order (merchant id
# first); two keep their historic spelling.
WIDE_NAMES = {
    f: {
        "total_cost": "total_costs_complete_pct",
        "shipment_deliverd_dt": "shipment_delivered_dt_complete_pct",
    }.get(f, f"{f}_complete_pct")
    for f in ["merchant_id"] + [f for f in ORDER_FIELD_NAMES if f != "merchant_id"]
}


# ---------------------------------------------------------------- population

def delivered_line(status_col: str = "item_status"):
    """Line status of a delivered shipment: contains 'deliver' and 'shipment'.

    The literal list after NOT IN holds '%' as a plain character, so it only
    excludes those exact texts; 'shipment_delivery_failure' stays in.
    """
    s = F.lower(F.col(status_col))
    return (
        s.contains("deliver")
        & s.contains("shipment")
        & ~s.isin("shipment%failure", "shipment%cancelled")
    )


def successful_delivered_line(status_col: str = "item_status"):
    """Delivered line that is not a failed or cancelled shipment."""
    s = F.lower(F.col(status_col))
    return delivered_line(status_col) & ~s.like("shipment%failure") & ~s.like("shipment%cancelled")


def claims_delivery(status_col: str = "item_status"):
    """Line status that mentions 'delivered' anywhere (so 'undelivered' too)."""
    return F.lower(F.col(status_col)).contains("delivered")


# ---------------------------------------------------------------- uniqueness

def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids that occur on more than one order row."""
    return uniqueness.duplicate_key_count(shop_orders(spark, root), KEY)


def duplicate_order_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of surplus order rows among rows with an id, as percent text."""
    return uniqueness.duplicate_rate(shop_orders(spark, root), KEY)


def duplicate_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Line value combinations on more than one row, most frequent first."""
    return uniqueness.duplicate_groups(order_lines(spark, root), LINE_FIELD_NAMES)


def largest_orders(spark: SparkSession, root: str, k: int = LARGEST_ORDERS_K) -> DataFrame:
    """The k order ids with the most line rows."""
    return uniqueness.heavy_keys(order_lines(spark, root), KEY, k)


def duplicate_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated order ids: exact replays against conflicting versions."""
    return uniqueness.version_conflicts(shop_orders(spark, root), KEY, ORDER_FIELD_NAMES)


# ---------------------------------------------------------------- row rules

def missing_shop_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose shop id is NULL or shorter than five characters."""
    return rules.count_violations(shop_orders(spark, root), order_rules.missing_shop_id(), "missing_shop_velues")


def subscription_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose subscription flag contradicts the presence of a plan."""
    return rules.violations(
        shop_orders(spark, root),
        order_rules.subscription_mismatch(),
        [F.col(KEY), F.col("sub_is_active_flag").alias("sub_is_active"), F.col("sub_plan")],
    )


def delivered_before_fulfilled(spark: SparkSession, root: str) -> DataFrame:
    """Order rows fulfilled strictly after their delivery."""
    return rules.count_violations(
        shop_orders(spark, root), order_rules.delivered_before_fulfilled(), "wrong_delivered_dt"
    )


def zero_or_null_cost(spark: SparkSession, root: str) -> DataFrame:
    return rules.count_violations(shop_orders(spark, root), order_rules.zero_or_null_cost(), "order_costs_0")


def negative_shipping(spark: SparkSession, root: str) -> DataFrame:
    return rules.count_violations(
        shop_orders(spark, root), order_rules.negative_shipping(), "negative_shipping_costs"
    )


def zero_quantity(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    """Line rows whose quantity is zero; ``counts`` takes stored :func:`line_counts`."""
    lines = counts or order_lines(spark, root)
    return rules.count_violations(lines, order_rules.zero_quantity(), "zero_quantity", rows="count" if counts else None)


def overlong_merchant_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose merchant id has more than seven characters."""
    df = shop_orders(spark, root)
    return rules.violations(
        df,
        order_rules.overlong_merchant_id(),
        [F.col("merchant_id"), text_length(F.col("merchant_id").cast("string")).alias("length")],
    )


def fulfilled_before_ordered(spark: SparkSession, root: str) -> DataFrame:
    r = rules.Rule("wrong_fulfilled_dt", F.col("order_dt") > F.col("fulfilled_dt"))
    return rules.count_violations(shop_orders(spark, root), r)


def registered_after_order(spark: SparkSession, root: str) -> DataFrame:
    r = rules.Rule("wrong_registered_dt", F.col("merchant_registered_dt") > F.col("order_dt"))
    return rules.count_violations(shop_orders(spark, root), r)


def delivery_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Order rows delivered before either their order time or fulfilment time."""
    d = F.col("shipment_deliverd_dt")
    early = F.coalesce(d < F.col("order_dt"), F.lit(False)) | F.coalesce(d < F.col("fulfilled_dt"), F.lit(False))
    return rules.count_violations(shop_orders(spark, root), rules.Rule("wrong_delivered_dt", d.isNotNull() & early))


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per row rule: violations against the table's row count.

    One aggregate per table evaluates every rule, so each table is scanned once.
    """
    o = rules.audit(shop_orders(spark, root), "shop_orders", order_rules.order_row_rules())
    li = rules.audit(order_lines(spark, root), "order_lines", order_rules.line_row_rules())
    return o.unionByName(li)


def audit_trend_by_load_day(spark: SparkSession, root: str) -> DataFrame:
    """The audit report per calendar day of loading."""
    day = {"day": F.to_date(F.col("loaded_at"))}
    o = rules.audit_by(shop_orders(spark, root), day, "shop_orders", order_rules.order_row_rules())
    li = rules.audit_by(order_lines(spark, root), day, "order_lines", order_rules.line_row_rules())
    return o.unionByName(li)


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days whose load breaks a row rule or lacks a field far more often than the four weeks before."""
    day = {"day": F.to_date(F.col("loaded_at"))}
    missing = [rules.Rule(f"missing_{f}", F.col(f).isNull()) for f in ORDER_FIELD_NAMES]
    o = rules.audit_by(shop_orders(spark, root), day, "shop_orders", order_rules.order_row_rules() + missing)
    li = rules.audit_by(order_lines(spark, root), day, "order_lines", order_rules.line_row_rules())
    counts = o.unionByName(li).withColumnsRenamed({"rule": "measure", "total_rows": "rows"})
    return alerts.rate_alerts(counts.where(F.col("day").isNotNull()), ["table_name", "measure"])


def line_defect_flags(spark: SparkSession, root: str) -> DataFrame:
    """Line rows that break at least one line rule, with every broken rule named."""
    flagged = integrity.flag_unmatched(order_lines(spark, root), shop_orders(spark, root), KEY, "__orphan")
    q = F.col("quantity")
    line_rules = [
        rules.Rule("null_order_id", F.col(KEY).isNull()),
        rules.Rule("orphan", F.col("__orphan")),
        rules.Rule("zero_quantity", q == 0),
        rules.Rule("bad_quantity", q.isNull() | (q < 0)),
        rules.Rule("null_status", F.col("item_status").isNull()),
    ]
    return rules.flag_rows(flagged, line_rules, [KEY, "loaded_at"]).where(F.size("defects") > 0)


# Order columns in which defects are looked for.
HOTSPOT_DIMENSIONS = ("merchant_id", "sales_channel_type_id", "address_to_country", "shipment_carrier")


def defect_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Merchants, channels, countries and carriers with more than their share of a defect."""
    return rules.hotspots(shop_orders(spark, root), order_rules.order_defect_rules(), HOTSPOT_DIMENSIONS)


# ---------------------------------------------------------------- integrity

def line_item_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every line with ``line_no``, which with the order id identifies it.

    Lines are numbered by landing time first, so later ones leave the numbers
    of earlier ones as they are.
    """
    order = ["loaded_at", "print_provider_id", "product_brand", "product_type", "item_status", "quantity"]
    work = session.job_dir(spark, "line_item_order", root)
    numbered = numbering.number_rows(order_lines(spark, root), KEY, order, "line_no", work)
    return numbered.select(KEY, "line_no", *ORDER_LINES.fieldNames()[1:])


def delivered_without_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Carrier-less order rows paired with each of their lines that claim delivery."""
    return integrity.related_pairs(
        shop_orders(spark, root),
        order_lines(spark, root),
        KEY,
        parent_filter=F.col("shipment_carrier").isNull(),
        child_filter=claims_delivery(),
        child_prefix="li_",
    )


def orphan_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order id matches no order row, largest id first, NULL ids first."""
    return integrity.orphans(
        order_lines(spark, root), shop_orders(spark, root), KEY, pad_parent=SHOP_ORDERS, pad_prefix="o_"
    )


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose id no line names."""
    return integrity.childless(
        shop_orders(spark, root), order_lines(spark, root), KEY, [KEY, "merchant_id", "order_dt", "loaded_at"]
    )


def referential_integrity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of how line items and orders match."""
    return integrity.key_match_summary(order_lines(spark, root), shop_orders(spark, root), KEY)


def order_line_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per order id of the line table: lines, units, statuses and order rows.

    Lines are reduced per id before the join, and the order side is counted
    per id, so the join sees one row per id on each side.
    """
    li = order_lines(spark, root).groupBy(KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_rows"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("item_status").cast("bigint").alias("distinct_statuses"),
    )
    oc = shop_orders(spark, root).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__orows")
    )
    return li.join(oc, on=KEY, how="left").select(
        KEY, "line_rows", "units", "distinct_statuses",
        F.coalesce(F.col("__orows"), F.lit(0)).cast("bigint").alias("order_rows"),
    )


def hot_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Key skew of the line table: distinct ids, the top id and its share."""
    kc = order_lines(spark, root).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    k, n = F.col(KEY), F.col("n")
    agg = kc.agg(
        F.count(k).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).cast("bigint").alias("null_rows"),
        F.min_by(F.when(k.isNotNull(), k), F.when(k.isNotNull(), F.struct(-n, k))).alias("top_id"),
        F.max(F.when(k.isNotNull(), n)).cast("bigint").alias("top_rows"),
        F.coalesce(F.sum(n), F.lit(0)).alias("__all"),
        F.count_if(k.isNotNull() & (n > 1000)).cast("bigint").alias("ids_over_1000"),
    )
    return agg.select(
        "distinct_ids", "null_rows", "top_id", "top_rows",
        F.when(F.col("__all") > 0, F.col("top_rows") / F.col("__all")).alias("top_share"),
        "ids_over_1000",
    )


# ---------------------------------------------------------------- categories

def carrier_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return categorical.value_counts(shop_orders(spark, root), "shipment_carrier")


def carrier_spellings(
    spark: SparkSession, root: str, token: str = CARRIER_TOKEN, counts: DataFrame | None = None
) -> DataFrame:
    """Raw carrier spellings containing ``token`` after light normalisation.

    ``counts`` takes stored :func:`carrier_frequencies`.
    """
    return categorical.values_matching(
        counts or shop_orders(spark, root), "shipment_carrier", lambda c: light_normalize(c).contains(token)
    )


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line rows per raw status and quantity, from which all checks of these can be answered."""
    return order_lines(spark, root).groupBy("item_status", "quantity").agg(F.count(F.lit(1)).alias("count"))


def status_domain(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    """Distinct raw statuses; ``counts`` takes stored :func:`line_counts`, here and below."""
    return categorical.value_domain(counts or order_lines(spark, root), "item_status")


def status_frequencies(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    return categorical.value_counts(
        counts or order_lines(spark, root), "item_status", order="value_desc", rows="count" if counts else None
    )


def normalized_status_frequencies(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    """Rows per status with its first '_' replaced by a space, groups above one."""
    return categorical.value_counts(
        counts or order_lines(spark, root),
        "item_status",
        normalizer=lambda c: replace_first(c, "_", " "),
        alias="modified_status",
        min_count=2,
        order="count_desc",
        rows="count" if counts else None,
    )


def multi_status_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order ids whose lines carry more than one distinct non-NULL status."""
    return (
        order_lines(spark, root)
        .groupBy(KEY)
        .agg(F.count_distinct("item_status").cast("bigint").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .orderBy(F.col("distinct_values").desc(), KEY)
    )


def status_cardinality(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    lines = counts or order_lines(spark, root)
    return categorical.cardinality_change(lines, "item_status", lambda c: replace_all(c, "_", " "))


def dependency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Determinants whose dependent field takes two or more values."""
    return categorical.dependency_violations(
        shop_orders(spark, root),
        [("merchant_id", "merchant_registered_dt"), ("shop_id", "merchant_id"), ("order_id", "merchant_id")],
    )


def dependency_discovery(spark: SparkSession, root: str) -> DataFrame:
    """How nearly each order field determines each other one."""
    return dependencies.discover_dependencies(shop_orders(spark, root), ORDER_FIELD_NAMES)


def _spelling_sources(spark: SparkSession, root: str):
    return [
        ("item_status", order_lines(spark, root), "item_status"),
        ("shipment_carrier", shop_orders(spark, root), "shipment_carrier"),
    ]


def spelling_clusters(spark: SparkSession, root: str) -> DataFrame:
    return categorical.spelling_clusters(_spelling_sources(spark, root))


def standardize_spellings(spark: SparkSession, root: str) -> DataFrame:
    return categorical.standardize_spellings(_spelling_sources(spark, root))


# ---------------------------------------------------------------- validity

def region_charset(spark: SparkSession, root: str) -> DataFrame:
    return validity.charset_check(shop_orders(spark, root), "address_to_region")


def region_non_ascii(spark: SparkSession, root: str) -> DataFrame:
    return validity.non_ascii_values(shop_orders(spark, root), "address_to_region")


def order_id_validity(spark: SparkSession, root: str) -> DataFrame:
    return validity.pattern_validity(shop_orders(spark, root), KEY, ORDER_ID_PATTERN)


def timestamp_validity(spark: SparkSession, root: str) -> DataFrame:
    return validity.format_profile(shop_orders(spark, root), ORDER_TIMESTAMPS)


# ---------------------------------------------------------------- outliers

def orders_by_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its cost in cents and dollars, most expensive first."""
    return outliers.rank_amounts(shop_orders(spark, root), KEY, "total_cost")


def cost_outliers(spark: SparkSession, root: str, above: int = COST_OUTLIER_CENTS) -> DataFrame:
    return outliers.rank_amounts(shop_orders(spark, root), KEY, "total_cost", above=above)


LARGEST_ORDER = object()


def order_drilldown(spark: SparkSession, root: str, order: str | None | object = LARGEST_ORDER) -> DataFrame:
    """All lines of one order id; by default the id with the most lines.

    As in SQL, a NULL id (``None``) equals nothing, so it has no lines.

    The default id comes from a distributed top-1 and meets the lines in a
    broadcast join of exactly one row, so no value passes through the driver.
    """
    li = order_lines(spark, root)
    if order is not LARGEST_ORDER:
        return li.where(F.col(KEY) == F.lit(order))
    top = uniqueness.heavy_keys(li, KEY, 1).select(KEY)
    return li.join(F.broadcast(top), on=KEY, how="left_semi")


# ---------------------------------------------------------------- completeness

def delivered_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Order rows paired with each of their delivered shipment lines."""
    o = shop_orders(spark, root)
    li = order_lines(spark, root).where(delivered_line() & F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("__lk"), "item_status"
    )
    return o.join(li, o[KEY] == li["__lk"], "inner").select(*o.columns, "item_status")


def _cohort_counts(spark: SparkSession, root: str, line_filter, grain: str = "pair") -> DataFrame:
    filled = completeness.filled_fields(shop_orders(spark, root), KEY, ORDER_FIELD_NAMES)
    weighted = completeness.cohort_weights(filled, order_lines(spark, root), KEY, line_filter, grain)
    return completeness.weighted_counts(weighted, ORDER_FIELD_NAMES)


def delivered_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: size of the delivered cohort and how often each order field is set in it."""
    return _cohort_counts(spark, root, delivered_line())


def completeness_wide(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    """Completeness of all 16 order fields over the delivered cohort, one row.

    ``counts`` takes stored :func:`delivered_counts`, here and below.
    """
    return completeness.completeness_row(counts or delivered_counts(spark, root), WIDE_NAMES)


def completeness_ranking(spark: SparkSession, root: str, counts: DataFrame | None = None) -> DataFrame:
    """Order fields ranked by completeness over the delivered cohort, least first."""
    fields = [f for f in ORDER_FIELD_NAMES if f not in RANKING_EXCLUDED]
    return completeness.completeness_ranking(counts or delivered_counts(spark, root), fields)


def completeness_successful(spark: SparkSession, root: str) -> DataFrame:
    """As the wide completeness, leaving out failed and cancelled shipments."""
    return completeness.completeness_row(_cohort_counts(spark, root, successful_delivered_line()), WIDE_NAMES)


def completeness_per_order(spark: SparkSession, root: str) -> DataFrame:
    """As the wide completeness, counting each delivered order row once."""
    return completeness.completeness_row(_cohort_counts(spark, root, delivered_line(), grain="parent"), WIDE_NAMES)


def completeness_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each order field per month of loading."""
    month = {"month": F.trunc(F.col("loaded_at"), "month")}
    return completeness.completeness_by(shop_orders(spark, root), month, ORDER_FIELD_NAMES)


# ---------------------------------------------------------------- timeliness

# Lag after which an order row counts as a late arrival.
LATE_LAG_DAYS = 7


def late_arrivals(spark: SparkSession, root: str, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """Order rows that landed more than ``lag_days`` after the order, per order month."""
    o = shop_orders(spark, root)
    lag = ts.micros_between(F.col("order_dt"), F.col("loaded_at"))
    return o.groupBy(F.trunc(F.col("order_dt"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(lag > F.lit(lag_days * ts.MICROS_PER_DAY)).cast("bigint").alias("late_rows"),
        floor_div(F.max(lag), ts.MICROS_PER_HOUR).cast("bigint").alias("max_lag_hours"),
    )


def carrier_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from fulfilment to delivery per raw carrier spelling."""
    o = shop_orders(spark, root).where(
        F.col("fulfilled_dt").isNotNull() & F.col("shipment_deliverd_dt").isNotNull()
    )
    micros = ts.micros_between(F.col("fulfilled_dt"), F.col("shipment_deliverd_dt"))
    return o.groupBy("shipment_carrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(micros < 0).cast("bigint").alias("negative_rows"),
        (F.avg(micros) / F.lit(float(ts.MICROS_PER_HOUR))).alias("avg_hours"),
    )


# ---------------------------------------------------------------- models

# A merchant needs this many positive costs before its costs are scored.
COST_MODEL_MIN_ROWS = 20
# Robust z-score beyond which a cost is flagged.
COST_ANOMALY_Z = 5.0


def cost_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Costs scored against the merchant's median and MAD of log cost."""
    o = shop_orders(spark, root).where(F.col("total_cost") > 0)
    return outliers.robust_scores(
        o,
        group="merchant_id",
        value=F.ln(F.col("total_cost")),
        min_rows=COST_MODEL_MIN_ROWS,
        threshold=COST_ANOMALY_Z,
        keep=[KEY, "merchant_id", "total_cost"],
    )


def carrier_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Fill a missing carrier on delivered orders with the merchant's usual carrier.

    Carriers are first mapped to their canonical spelling; the merchant's
    carrier is the canonical value on most of its rows, ties to the smallest.
    """
    o = shop_orders(spark, root)
    canon = categorical.standardize_spellings([("shipment_carrier", o, "shipment_carrier")]).select(
        F.col("raw_value").alias("shipment_carrier"), "canonical_value"
    )
    per = (
        o.where(F.col("merchant_id").isNotNull() & F.col("shipment_carrier").isNotNull())
        .groupBy("merchant_id", "shipment_carrier")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .join(canon, on="shipment_carrier", how="inner")
        .groupBy("merchant_id", "canonical_value")
        .agg(F.sum("__rows").alias("__n"))
    )
    model = per.groupBy("merchant_id").agg(
        F.min_by(F.col("canonical_value"), F.struct(-F.col("__n"), F.col("canonical_value"))).alias(
            "imputed_carrier"
        )
    )
    todo = o.where(F.col("shipment_carrier").isNull() & F.col("shipment_deliverd_dt").isNotNull())
    return todo.join(model, on="merchant_id", how="left").select(KEY, "merchant_id", "imputed_carrier")
