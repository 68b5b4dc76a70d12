"""The published orders and line items, checked; the rest goes under review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import session
from plumbline.operators import categorical
from plumbline.operators.integrity import distinct_keys
from plumbline.operators.skew import look_up
from plumbline.plans import order_rules
from plumbline.plans.entities import canonical_order_id
from plumbline.plans.orders import KEY, claims_delivery
from plumbline.sources import store
from plumbline.sources.tables import ORDER_LINES, SHOP_ORDERS, order_lines, shop_orders

CONFLICT = "conflicting_versions"
NO_CARRIER = "delivered_without_carrier"


def checked_orders(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of each order id with ``reasons``, all that speaks against it.

    Rows loaded at the same time are one version. A version whose rows differ
    is in conflict and has the defects of all its rows. The rows of a version
    are equal if the smallest of them equals the largest, so a version of any
    size is reduced before the shuffle.
    """
    rules = order_rules.order_defect_rules()
    row = F.struct(*[f for f in SHOP_ORDERS.fieldNames() if f not in (KEY, "loaded_at")])
    versions = (
        shop_orders(spark, root)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "loaded_at")
        .agg(
            F.min(row).alias("row"),
            F.max(row).alias("other"),
            F.max(F.col("shipment_carrier").isNull()).alias(NO_CARRIER),
            *[F.max(r.hit()).alias(r.name) for r in rules],
        )
    )
    reasons = {CONFLICT: F.col("row") != F.col("other")} | {r.name: F.col(r.name) for r in rules}
    broken = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in sorted(reasons.items())]))
    newest = (
        versions.select(KEY, "loaded_at", "row", NO_CARRIER, broken.alias("reasons"))
        .groupBy(KEY)
        .agg(F.max_by(F.struct("loaded_at", "row", NO_CARRIER, "reasons"), "loaded_at").alias("v"))
        .select(KEY, "v.*")
    )
    delivered = order_lines(spark, root).where(claims_delivery()).select(KEY).distinct().withColumn("delivered", F.lit(True))
    lost = F.col(NO_CARRIER) & F.col("delivered").isNotNull()
    reasons = F.when(lost, F.array_append("reasons", F.lit(NO_CARRIER))).otherwise(F.col("reasons"))
    return newest.join(delivered, KEY, "left").select(KEY, "row.*", "loaded_at", reasons.alias("reasons"))


def trusted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write trusted orders and orders under review to two tables; return the trusted ones.

    An order is trusted if nothing speaks against its newest row. Carriers get
    the usual spelling among all order rows. The table of orders under review
    gives every reason.
    """
    session.checkpoint_root(spark)
    checked = checked_orders(spark, root).checkpoint()
    carriers = categorical.standardize_spellings([("shipment_carrier", shop_orders(spark, root), "shipment_carrier")])
    carriers = carriers.select(F.col("raw_value").alias("shipment_carrier"), "canonical_value")
    trusted = (
        checked.where(F.size("reasons") == 0)
        .join(carriers, "shipment_carrier", "left")
        .withColumn("shipment_carrier", F.col("canonical_value"))
        .select(SHOP_ORDERS.fieldNames())
    )
    published, review = (session.job_dir(spark, name, root) for name in ("trusted_orders", "orders_under_review"))
    store.overwrite(trusted, published)
    store.overwrite(checked.where(F.size("reasons") > 0), review)
    return store.read(spark, published)


def order_links(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order id of ``lines`` with ``linked_id``, the id of the order it belongs to.

    That is the equal id, else the only order id that is the same but for white
    space around it and leading zeros. Ids that fit several orders or none are
    left out.
    """
    ids = distinct_keys(orders, KEY)
    form = canonical_order_id(F.col(KEY)).alias("form")
    by_form = ids.groupBy(form).agg(F.count(F.lit(1)).alias("ids"), F.min(KEY).alias("only_id")).where(F.col("ids") == 1)
    exact = ids.select(KEY, F.col(KEY).alias("equal_id"))
    linked = distinct_keys(lines, KEY).join(exact, KEY, "left").select(KEY, "equal_id", form).join(by_form, "form", "left")
    return linked.select(KEY, F.coalesce("equal_id", "only_id").alias("linked_id")).where(F.col("linked_id").isNotNull())


def trusted_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write trusted lines and lines under review to two tables; return the trusted ones.

    A trusted line belongs to an order, perhaps by a repaired id, and has a
    status and a positive quantity. Statuses get the usual spelling among all
    lines. Lines under review stay as they are, with every reason.
    """
    session.checkpoint_root(spark)
    lines = order_lines(spark, root)
    reasons = {
        "no_order": F.col("linked_id").isNull(),
        "no_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "no_status": F.col("item_status").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in reasons.items()]))
    checked = look_up(lines, order_links(lines, shop_orders(spark, root)), KEY).withColumn("reasons", broken).checkpoint()
    statuses = categorical.standardize_spellings([("item_status", lines, "item_status")])
    statuses = statuses.select(F.col("raw_value").alias("item_status"), "canonical_value")
    names = ORDER_LINES.fieldNames()
    trusted = look_up(checked.where(F.size("reasons") == 0), statuses, "item_status").withColumns(
        {KEY: F.col("linked_id"), "item_status": F.col("canonical_value")}
    )
    published, review = (session.job_dir(spark, name, root) for name in ("trusted_order_lines", "lines_under_review"))
    store.overwrite(trusted.select(names), published)
    store.overwrite(checked.where(F.size("reasons") > 0).select(*names, "reasons"), review)
    return store.read(spark, published)
