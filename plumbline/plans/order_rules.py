"""The row rules of the order audit, bound to the order and line schemas.

Each rule is a Column that is true when one row breaks it. The count checks,
the defect flags, the audit report, its daily trend and the streaming audit
all use these same definitions, so their numbers agree by construction.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from plumbline.functions import timestamps as ts
from plumbline.functions.text import ORDER_ID_PATTERN, plain_text, text_length
from plumbline.operators.rules import Rule
from plumbline.sources.tables import ORDER_TIMESTAMPS

# A shop id shorter than this many characters is a legacy placeholder.
MIN_SHOP_ID_CHARS = 5
# A merchant id longer than this many characters is malformed.
MAX_MERCHANT_ID_CHARS = 7


def missing_shop_id() -> Rule:
    """Shop id NULL, or its plain decimal text shorter than five characters."""
    c = F.col("shop_id")
    return Rule("missing_shop_ids", c.isNull() | (text_length(plain_text(c)) < MIN_SHOP_ID_CHARS))


def subscription_mismatch() -> Rule:
    """Active without a plan, or inactive with one; a NULL flag never breaks it."""
    flag, plan = F.col("sub_is_active_flag"), F.col("sub_plan")
    return Rule("subscription_mismatch", (flag & plan.isNull()) | (~flag & plan.isNotNull()))


def delivered_before_fulfilled() -> Rule:
    """Fulfilled strictly after delivery; NULL on either side passes."""
    return Rule("delivered_before_fulfilled", F.col("fulfilled_dt") > F.col("shipment_deliverd_dt"))


def zero_or_null_cost() -> Rule:
    c = F.col("total_cost")
    return Rule("zero_or_null_cost", (c == 0) | c.isNull())


def negative_shipping() -> Rule:
    return Rule("negative_shipping", F.col("total_shipping") < 0)


def overlong_merchant_id() -> Rule:
    """Merchant id longer than seven characters; NULL passes."""
    return Rule(
        "overlong_merchant_ids",
        text_length(plain_text(F.col("merchant_id"))) > MAX_MERCHANT_ID_CHARS,
    )


def invalid_order_id() -> Rule:
    """Order id not of the dotted-number shape; NULL is invalid."""
    c = F.col("order_id")
    return Rule("invalid_order_id", c.isNull() | ~c.rlike(ORDER_ID_PATTERN))


def malformed_timestamp() -> Rule:
    """Any of the four order timestamps malformed as text."""
    hit = F.lit(False)
    for c in ORDER_TIMESTAMPS:
        hit = hit | ts.is_malformed(F.col(c))
    return Rule("malformed_timestamp", hit)


def zero_quantity() -> Rule:
    return Rule("zero_quantity", F.col("quantity") == 0)


def order_row_rules() -> list[Rule]:
    """The six order rules of the audit report, in report order."""
    return [
        missing_shop_id(),
        subscription_mismatch(),
        delivered_before_fulfilled(),
        zero_or_null_cost(),
        negative_shipping(),
        overlong_merchant_id(),
    ]


def line_row_rules() -> list[Rule]:
    """The line rule of the audit report."""
    return [zero_quantity()]


def order_defect_rules() -> list[Rule]:
    """Every per-row order rule, for defect flags."""
    return order_row_rules() + [invalid_order_id(), malformed_timestamp()]
