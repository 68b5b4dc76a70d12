"""Audit jobs that persist their results.

Each job writes its tables under ``session.job_dir`` and returns the written
result read back, so the returned DataFrame has a short lineage and reflects
exactly what was stored. Reruns over the same input replace their own
output; the scorecard history replaces only the snapshot of the run date.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import session
from plumbline.functions.numeric import percent_decimal
from plumbline.functions.text import ORDER_ID_PATTERN
from plumbline.operators import rules
from plumbline.plans import order_rules, orders
from plumbline.sources import store
from plumbline.sources.tables import ORDER_FIELD_NAMES, order_lines, shop_orders

KEY = "order_id"


def order_defect_flags(spark: SparkSession, root: str) -> DataFrame:
    """Split order rows into clean and flagged tables; return the flagged rows.

    Clean rows keep their columns; flagged ones also list their ``defects``.
    """
    checked = shop_orders(spark, root).withColumn("defects", rules.defect_list(order_rules.order_defect_rules()))
    clean, flagged = (session.job_dir(spark, name, root) for name in ("clean_orders", "flagged_orders"))
    store.overwrite(checked.where(F.size("defects") == 0).drop("defects"), clean)
    store.overwrite(checked.where(F.size("defects") > 0), flagged)
    return spark.read.parquet(flagged).select(KEY, "loaded_at", "defects")


def line_defect_flags(spark: SparkSession, root: str) -> DataFrame:
    """Write flagged line rows to the line quarantine table and return them."""
    flagged = orders.line_defect_flags(spark, root)
    path = session.job_dir(spark, "line_quarantine", root)
    store.overwrite(flagged, path)
    return spark.read.parquet(path)


def scorecard(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """Id validity and whole-table completeness per order field, as exact percentages."""
    o = shop_orders(spark, root)
    agg = o.agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.coalesce(F.col(KEY).rlike(ORDER_ID_PATTERN), F.lit(False))).alias("__valid"),
        *[F.count(F.col(f)).alias(f"__nn_{f}") for f in ORDER_FIELD_NAMES],
    )
    n = F.col("__n")
    pairs = ", ".join(
        ["'validity', 'order_id', __valid"] + [f"'completeness', '{f}', `__nn_{f}`" for f in ORDER_FIELD_NAMES]
    )
    long = agg.select(n, F.expr(f"stack({len(ORDER_FIELD_NAMES) + 1}, {pairs}) AS (metric, field, __k)"))
    return long.select(
        F.lit(run_date).cast("date").alias("run_date"),
        "metric",
        "field",
        percent_decimal(F.col("__k"), n).alias("value"),
    )


def dq_scorecard(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Append today's scorecard to the history; a rerun for the same date replaces it.

    The history is partitioned by ``run_date`` and written with dynamic
    partition overwrite, so only the run date's partition is replaced.
    """
    run_date = run_date or dt.date.today()
    path = session.job_dir(spark, "dq_scorecard_history", root)
    card = scorecard(spark, root, run_date)
    card.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    hist = spark.read.parquet(path)
    return hist.where(F.col("run_date") == F.lit(run_date)).select("run_date", "metric", "field", "value")


# The checks of a full audit run, in report order.
AUDIT_RUN_CHECKS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "duplicate_order_ids": orders.duplicate_order_ids,
    "duplicate_order_rate": orders.duplicate_order_rate,
    "missing_shop_ids": orders.missing_shop_ids,
    "subscription_mismatch": orders.subscription_mismatch,
    "delivered_without_carrier": orders.delivered_without_carrier,
    "carrier_frequencies": orders.carrier_frequencies,
    "carrier_spellings": orders.carrier_spellings,
    "delivered_before_fulfilled": orders.delivered_before_fulfilled,
    "zero_or_null_cost": orders.zero_or_null_cost,
    "negative_shipping": orders.negative_shipping,
    "region_charset": orders.region_charset,
    "orders_by_cost": orders.orders_by_cost,
    "orphan_line_items": orders.orphan_line_items,
    "duplicate_line_items": orders.duplicate_line_items,
    "order_drilldown": orders.order_drilldown,
    "zero_quantity": orders.zero_quantity,
    "status_domain": orders.status_domain,
    "status_frequencies": orders.status_frequencies,
    "normalized_status_frequencies": orders.normalized_status_frequencies,
    "multi_status_orders": orders.multi_status_orders,
    "status_cardinality": orders.status_cardinality,
    "order_id_validity": orders.order_id_validity,
    "overlong_merchant_ids": orders.overlong_merchant_ids,
    "timestamp_validity": orders.timestamp_validity,
    "completeness_ranking": orders.completeness_ranking,
    "completeness_wide": orders.completeness_wide,
}

# Those of them that give one row of counts over all orders.
ORDER_COUNT_CHECKS = (
    "missing_shop_ids",
    "delivered_before_fulfilled",
    "zero_or_null_cost",
    "negative_shipping",
    "order_id_validity",
    "timestamp_validity",
)
# Those that give one row from the number of orders per id.
ORDER_ID_CHECKS = ("duplicate_order_ids", "duplicate_order_rate")
# Those that need only the number of lines per status and quantity.
LINE_COUNT_CHECKS = {
    "zero_quantity": orders.zero_quantity,
    "status_domain": orders.status_domain,
    "status_frequencies": orders.status_frequencies,
    "normalized_status_frequencies": orders.normalized_status_frequencies,
    "status_cardinality": orders.status_cardinality,
}


def order_counts(spark: SparkSession, root: str, names: Sequence[str] = ORDER_COUNT_CHECKS) -> DataFrame:
    """The order count checks side by side in one row, columns named ``<check>__<column>``.

    Each value is a scalar subquery; Spark merges those over one table into a
    single aggregate, so the orders are scanned once.
    """
    checks = {name: AUDIT_RUN_CHECKS[name](spark, root) for name in names}
    cells = [df.select(c).scalar().alias(f"{name}__{c}") for name, df in checks.items() for c in df.columns]
    return spark.range(1).select(*cells)


def _shared_checks(spark: SparkSession, root: str, path: str, pool: ThreadPoolExecutor) -> dict[str, DataFrame]:
    """Checks that come from the same counts, which are stored under ``path`` first."""
    counts = {
        "orders": order_counts(spark, root),
        "order_ids": order_counts(spark, root, ORDER_ID_CHECKS),
        "delivered": orders.delivered_counts(spark, root),
        "carriers": orders.carrier_frequencies(spark, root),
        "lines": orders.line_counts(spark, root),
    }

    def stored_counts(name: str) -> DataFrame:
        store.overwrite(counts[name], os.path.join(path, name))
        return store.read(spark, os.path.join(path, name))

    stored = dict(zip(counts, pool.map(stored_counts, counts)))
    found = {
        check: row.select(*[F.col(c).alias(c.removeprefix(f"{check}__")) for c in row.columns if c.startswith(f"{check}__")])
        for row, checks in ((stored["orders"], ORDER_COUNT_CHECKS), (stored["order_ids"], ORDER_ID_CHECKS))
        for check in checks
    }
    return found | {name: check(spark, root, stored["lines"]) for name, check in LINE_COUNT_CHECKS.items()} | {
        "carrier_frequencies": stored["carriers"],
        "carrier_spellings": orders.carrier_spellings(spark, root, counts=stored["carriers"]),
        "completeness_ranking": orders.completeness_ranking(spark, root, stored["delivered"]),
        "completeness_wide": orders.completeness_wide(spark, root, stored["delivered"]),
    }


def order_audit_run(spark: SparkSession, root: str, run_id: str = "latest", concurrent_checks: int = 6) -> DataFrame:
    """Run every check, write each result to its own table and a run summary.

    Both tables are read with their declared schemas first, so a missing or
    mistyped column fails the run before any output is written. Outputs of
    the same ``run_id`` are overwritten, never appended to.

    Checks that need the same counts take them from one scan. The checks are
    otherwise independent, so up to ``concurrent_checks`` of their write
    jobs are submitted at once from driver threads; the scheduler interleaves
    their tasks, which keeps executors busy while a small check finishes. Any
    failed check fails the run before the summary is written.
    """
    shop_orders(spark, root)
    order_lines(spark, root)
    base = os.path.join(session.job_dir(spark, "order_audit_run", root), f"run={run_id}")

    def write_check(name: str) -> str:
        path = os.path.join(base, "checks", name)
        store.overwrite(shared[name] if name in shared else AUDIT_RUN_CHECKS[name](spark, root), path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, concurrent_checks)) as pool:
        shared = _shared_checks(spark, root, os.path.join(base, "counts"), pool)
        paths = dict(zip(AUDIT_RUN_CHECKS, pool.map(write_check, AUDIT_RUN_CHECKS)))
    counts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).cast("bigint").alias("output_rows"))
        .select(F.lit(name).alias("check_name"), "output_rows")
        for name, path in paths.items()
    ]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    summary_path = os.path.join(base, "summary")
    store.overwrite(summary.coalesce(1), summary_path)
    return spark.read.parquet(summary_path)
