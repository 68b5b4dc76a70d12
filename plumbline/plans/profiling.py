"""Profiles of the raw tables and approximate statistics for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import formats, profile
from plumbline.sources.tables import order_feed, order_lines, shop_orders

KEY = "order_id"

# Relative standard error of the distinct-id sketches (the estimate must stay
# within a few percent of the exact count).
DISTINCT_RSD = 0.01
DUPLICATE_RATE_RSD = 0.004
# Quantiles of order cost and the summary accuracy (rank error n / accuracy).
COST_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000
# Share of line rows that makes an order id heavy.
HEAVY_SHARE = 0.01


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, distinct values and text lengths of every column of the three tables."""
    parts = [
        profile.column_profile(shop_orders(spark, root), "shop_orders"),
        profile.column_profile(order_lines(spark, root), "order_lines"),
        profile.column_profile(order_feed(spark, root), "order_feed"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def value_formats(spark: SparkSession, root: str) -> DataFrame:
    """Formats that the values of each text column of the three tables have."""
    tables = {"shop_orders": shop_orders, "order_lines": order_lines, "order_feed": order_feed}
    parts = [formats.value_formats(read(spark, root), name) for name, read in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_distinct_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct order ids in the order and line tables."""
    o = profile.approx_distinct(shop_orders(spark, root), KEY, DISTINCT_RSD)
    li = profile.approx_distinct(order_lines(spark, root), KEY, DISTINCT_RSD)
    return o.select(F.lit("shop_orders").alias("table_name"), "rows", "estimate").unionByName(
        li.select(F.lit("order_lines").alias("table_name"), "rows", "estimate")
    )


def approx_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share of surplus order rows, from a distinct-count sketch."""
    a = profile.approx_distinct(shop_orders(spark, root), KEY, DUPLICATE_RATE_RSD)
    all_orders = F.col("keyed_rows")
    return a.select(
        all_orders.alias("all_orders"),
        F.col("estimate").alias("est_distinct_orders"),
        F.when(all_orders > 0, F.lit(100.0) * (F.lit(1.0) - F.col("estimate") / all_orders)).alias(
            "est_duplicate_pct"
        ),
    )


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of order cost in cents."""
    return profile.approx_quantiles(shop_orders(spark, root), "total_cost", COST_QUANTILES, QUANTILE_ACCURACY)


def approx_heavy_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids that carry at least 1% of the line rows."""
    return profile.heavy_hitters(order_lines(spark, root), KEY, HEAVY_SHARE)
