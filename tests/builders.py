"""Small hand-built tables for unit tests, written as Parquet into a scratch folder."""

from __future__ import annotations

import datetime as dt
import os

from plumbline.sources.tables import ORDER_FEED, ORDER_LINES, SHOP_ORDERS

T0 = dt.datetime(2022, 1, 1, 12, 0, 0)


def order(**kw):
    row = {f.name: None for f in SHOP_ORDERS.fields}
    row["loaded_at"] = T0
    row.update(kw)
    return tuple(row[f.name] for f in SHOP_ORDERS.fields)


def line(**kw):
    row = {f.name: None for f in ORDER_LINES.fields}
    row["loaded_at"] = T0
    row.update(kw)
    return tuple(row[f.name] for f in ORDER_LINES.fields)


def feed_row(**kw):
    row = {f.name: None for f in ORDER_FEED.fields}
    row.update({"file_name": "exports/a.csv", "row_no": 1, "received_at": T0})
    row.update(kw)
    return tuple(row[f.name] for f in ORDER_FEED.fields)


def write_tables(spark, folder: str, orders=(), lines=(), feed=()) -> str:
    for name, schema, rows in (
        ("shop_orders", SHOP_ORDERS, orders),
        ("order_lines", ORDER_LINES, lines),
        ("order_feed", ORDER_FEED, feed),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
