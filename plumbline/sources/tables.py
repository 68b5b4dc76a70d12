"""Schemas and readers for the three raw tables of the order platform.

Every reader checks the stored schema against the declared one before any
data is read, so a missing or mistyped column fails fast with a clear message
instead of surfacing as NULLs or a cast error deep inside an executor task.
The readers return lazy DataFrames restricted to the declared columns; Spark
prunes further to the columns a query actually touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The sixteen business fields of an order row, in their stored order.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", _S),
    ("merchant_id", _L),
    ("shop_id", _L),
    ("address_to_country", _S),
    ("address_to_region", _S),
    ("order_dt", _TS),
    ("fulfilled_dt", _TS),
    ("reprint_flag", _B),
    ("sales_channel_type_id", _I),
    ("total_cost", _L),
    ("total_shipping", _L),
    ("merchant_registered_dt", _TS),
    ("sub_is_active_flag", _B),
    ("sub_plan", _S),
    ("shipment_carrier", _S),
    ("shipment_deliverd_dt", _TS),
]
ORDER_FIELD_NAMES: list[str] = [n for n, _ in ORDER_FIELDS]

# Order timestamps, checked for shape and calendar validity.
ORDER_TIMESTAMPS: list[str] = [n for n, t in ORDER_FIELDS if t == _TS]

SHOP_ORDERS = _schema(*ORDER_FIELDS, ("loaded_at", _TS))

LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", _S),
    ("print_provider_id", _L),
    ("product_brand", _S),
    ("product_type", _S),
    ("item_status", _S),
    ("quantity", _I),
]
LINE_FIELD_NAMES: list[str] = [n for n, _ in LINE_FIELDS]

ORDER_LINES = _schema(*LINE_FIELDS, ("loaded_at", _TS))

# The export carries every business field as text.
ORDER_FEED = _schema(
    ("file_name", _S),
    ("row_no", _I),
    ("received_at", _TS),
    *[(n, _S) for n in ORDER_FIELD_NAMES],
)

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_feed": ORDER_FEED,
}


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or types it differently."""


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Fail unless every expected column exists with the expected type."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType:
            problems.append(
                f"column {f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the three raw tables with its declared schema checked."""
    expected = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df.schema, expected, name)
    return df.select(*[f.name for f in expected.fields])


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")
