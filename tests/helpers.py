"""Comparison helpers: DataFrame rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in ("shop_orders", "order_lines", "order_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def assert_same_bag(spark_rows, duck_rows, label: str = "") -> None:
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: spark-only {only_a} duck-only {only_b} (sizes {sum(a.values())} vs {sum(b.values())})")


def plan_metrics(df, name: str) -> list[int]:
    """The metric's value at each step of the plan that ran, after collecting the rows."""
    df.collect()
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        if node.metrics().contains(name):
            found.append(node.metrics().apply(name).value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found
