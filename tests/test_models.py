"""Delivery-time model and anomaly scores.

The delivery model is checked on hand-worked backoff cases and by held-out
accuracy: fitted without one row in five, it must predict those rows no
worse than the plain median of the training rows. The anomaly scores are
checked against a pandas computation of the same robust z-scores.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from plumbline.functions import timestamps as ts
from plumbline.plans import models
from plumbline.sources.tables import shop_orders

from builders import T0, line, order, write_tables

H = dt.timedelta(hours=1)


def test_delivery_backoff_by_support(spark, scratch):
    rows = [
        # 25 deliveries by carrier A, each with its own merchant: only the
        # carrier level has enough support; 10 hours each.
        order(order_id=f"a{i}", merchant_id=i, shipment_carrier="A", fulfilled_dt=T0, shipment_deliverd_dt=T0 + 10 * H)
        for i in range(25)
    ] + [
        # 3 deliveries by carrier B: too few, so B backs off to all rows.
        order(order_id=f"b{i}", merchant_id=100, shipment_carrier="b ", fulfilled_dt=T0, shipment_deliverd_dt=T0 + 99 * H)
        for i in range(3)
    ] + [
        order(order_id="todo-a", merchant_id=7, shipment_carrier="a", fulfilled_dt=T0),
        order(order_id="todo-b", merchant_id=100, shipment_carrier="B", order_dt=T0 + H),
        order(order_id="todo-none", merchant_id=5, shipment_carrier=None),
    ]
    root = write_tables(spark, scratch, orders=rows)
    o = shop_orders(spark, root)
    model = models.fit_delivery_model(o)
    got = {
        r["order_id"]: (r["predicted_hours"], r["predicted_deliverd_dt"], r["basis"])
        for r in models.predict_delivery(model, o.where(F.col("shipment_deliverd_dt").isNull())).collect()
    }
    assert got["todo-a"] == (10.0, T0 + 10 * H, "carrier")
    assert got["todo-b"] == (10.0, T0 + 11 * H, "all")  # lower median of 25 x 10 h and 3 x 99 h
    assert got["todo-none"] == (10.0, None, "all")  # no base time, so no date
    # The query itself returns one row per undelivered order row.
    assert models.delivery_date_model(spark, root).count() == 3


def test_delivery_model_held_out_accuracy(spark, sf001):
    o = shop_orders(spark, sf001)
    # The test's own split, hashed differently from the model's validation fold.
    held_out = F.pmod(F.xxhash64(F.col("order_id"), F.col("loaded_at"), F.lit("test")), F.lit(5)) == 0
    train, test = o.where(~held_out), o.where(held_out & F.col("shipment_deliverd_dt").isNotNull())
    start = models.choose_start_level(train)
    model = models.fit_delivery_model(train, models.DELIVERY_LEVELS[start:])
    base = F.coalesce(F.col("fulfilled_dt"), F.col("order_dt"))
    actual = ts.hours_between(base, F.col("shipment_deliverd_dt"))
    pred = models.predict_delivery(model, test).where(base.isNotNull()).withColumn("__actual", actual)
    median = model["all"].first()[0]
    r = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted_hours").alias("predicted"),
        F.avg(F.abs(F.col("predicted_hours") - F.col("__actual"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("__actual"))).alias("median_mae"),
    ).first()
    assert r["n"] > 500 and r["predicted"] == r["n"]
    assert r["mae"] <= r["median_mae"] * 1.02


def lower_median(s: pd.Series) -> float:
    v = sorted(s.dropna())
    return v[math.ceil(len(v) / 2) - 1]


def test_anomaly_scores_match_pandas(spark, scratch):
    orders_, lines_ = [], []
    for i in range(60):
        cost = 1000 + 10 * (i % 7) if i != 13 else 900_000  # one order costs far more
        orders_.append(
            order(order_id=f"o{i}", total_cost=cost, total_shipping=300 + (i % 5), order_dt=T0,
                  fulfilled_dt=T0 + (20 + i % 9) * H, shipment_deliverd_dt=T0 + (80 + i % 11) * H if i % 4 else None)
        )
        for j in range(1 + i % 3):
            lines_.append(line(order_id=f"o{i}", quantity=1 + j))
    orders_.append(order(order_id="o-empty"))  # no cost, shipping, times or lines
    lines_.append(line(order_id="orphan", quantity=4))
    root = write_tables(spark, scratch, orders=orders_, lines=lines_)
    got = {r["order_id"]: (r["score"], r["top_feature"], r["is_anomaly"]) for r in models.order_anomaly_model(spark, root).collect()}

    feats = models.order_features(
        shop_orders(spark, root), spark.read.parquet(f"{root}/order_lines.parquet")
    ).toPandas()
    z = pd.DataFrame(index=feats.index)
    for f in models.FEATURES:
        m = lower_median(feats[f])
        d = lower_median((feats[f] - m).abs())
        z[f] = ((feats[f] - m).abs() / (1.4826 * d)).fillna(0.0) if d > 0 else 0.0
    for i, r in feats.iterrows():
        score = max(z.loc[i])
        top = next(f for f in models.FEATURES if z.loc[i, f] == score) if score > 0 else None
        s, t, flag = got[r["order_id"]]
        assert math.isclose(s, score, rel_tol=1e-9, abs_tol=1e-12) and t == top and flag == (score > models.ANOMALY_Z)
    assert got["o13"][1] == "log_cost" and got["o13"][2]
    # No lines is a count of zero, far below the usual one to three lines.
    assert got["o-empty"][1] == "log_lines" and got["o-empty"][2] is False
