"""Models over order rows: delivery-time prediction and multi-field anomalies.

Both are fitted with grouped aggregates (approximate medians with bounded
memory per group) and applied with joins, so fitting and scoring scale with
the data like any other aggregate; no row is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions import timestamps as ts
from plumbline.functions.text import fold_spelling
from plumbline.sources.tables import order_lines, shop_orders

KEY = "order_id"

# Backoff levels of the delivery model, most specific first: a level is used
# for a row when its group has at least MIN_SUPPORT training rows.
DELIVERY_LEVELS: list[tuple[str, list[str]]] = [
    ("merchant_carrier_region", ["merchant_id", "__carrier", "__region"]),
    ("merchant_carrier", ["merchant_id", "__carrier"]),
    ("carrier_region", ["__carrier", "__region"]),
    ("carrier", ["__carrier"]),
    ("merchant_region", ["merchant_id", "__region"]),
    ("merchant", ["merchant_id"]),
    ("region", ["__region"]),
    ("all", []),
]
MIN_SUPPORT = 20
MEDIAN_ACCURACY = 1000


def _attach(x: DataFrame, one_row: DataFrame) -> DataFrame:
    """``x`` with the columns of a one-row aggregate, by a broadcast equi-join on a constant."""
    return x.withColumn("__one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("__one", F.lit(1))), on="__one", how="inner"
    ).drop("__one")


def delivery_features(orders: DataFrame) -> DataFrame:
    """Rows with the model's features: base time, folded carrier and region."""
    return orders.select(
        "*",
        F.coalesce(F.col("fulfilled_dt"), F.col("order_dt")).alias("__base"),
        fold_spelling(F.col("shipment_carrier")).alias("__carrier"),
        fold_spelling(F.col("address_to_region")).alias("__region"),
    )


def _delivery_rows(train: DataFrame) -> DataFrame:
    """Training rows with a base time and a delivery time, with ``__hours`` between them."""
    return delivery_features(train).where(
        F.col("__base").isNotNull() & F.col("shipment_deliverd_dt").isNotNull()
    ).withColumn("__hours", ts.hours_between(F.col("__base"), F.col("shipment_deliverd_dt")))


def fit_delivery_model(
    train: DataFrame, levels: list[tuple[str, list[str]]] = DELIVERY_LEVELS
) -> dict[str, DataFrame]:
    """Median hours from base time to delivery per group of every backoff level."""
    rows = _delivery_rows(train)
    model = {}
    for name, cols in levels:
        g = rows.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("__support"),
            F.percentile_approx("__hours", 0.5, MEDIAN_ACCURACY).alias(f"__h_{name}"),
        )
        if cols:
            g = g.where(F.col("__support") >= MIN_SUPPORT)
        model[name] = g.drop("__support")
    return model


def predict_delivery(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_hours``, ``predicted_deliverd_dt`` and the ``basis`` level used.

    Levels are tried from the most specific one the model holds to ``all``.
    """
    levels = [(n, cols) for n, cols in DELIVERY_LEVELS if n in model]
    x = delivery_features(rows)
    for name, cols in levels:
        m = model[name]
        x = x.join(m, on=cols, how="left") if cols else _attach(x, m)
    hours = F.coalesce(*[F.col(f"__h_{n}") for n, _ in levels])
    basis = F.coalesce(*[F.when(F.col(f"__h_{n}").isNotNull(), F.lit(n)) for n, _ in levels])
    micros = (hours * F.lit(float(ts.MICROS_PER_HOUR))).cast("bigint")
    return x.select(
        *rows.columns,
        hours.alias("predicted_hours"),
        F.when(F.col("__base").isNotNull(), F.timestamp_add("MICROSECOND", micros, F.col("__base"))).alias(
            "predicted_deliverd_dt"
        ),
        basis.alias("basis"),
    )


# One training row in this many (by a hash of the row's key) validates the
# choice of the most specific backoff level.
VALIDATION_FOLDS = 5


def _validation_fold(df: DataFrame):
    return F.pmod(F.xxhash64(F.col(KEY), F.col("loaded_at")), F.lit(VALIDATION_FOLDS)) == 0


def choose_start_level(train: DataFrame) -> int:
    """Index of the backoff level to start from, chosen on held-out training rows.

    Group medians are fitted on four fifths of the training rows; for every
    starting level, the mean absolute error of its predictions on the other
    fifth is computed in one aggregate. The level with the smallest error
    wins, ties going to the broader level, so groups that only fit noise
    are not used. Only the handful of errors reaches the driver.
    """
    model = fit_delivery_model(train.where(~_validation_fold(train)))
    val = _delivery_rows(train.where(_validation_fold(train)))
    p = _per_level_predictions(model, val)
    errors = p.agg(
        *[
            F.avg(F.abs(F.coalesce(*[F.col(f"__h_{n}") for n, _ in DELIVERY_LEVELS[i:]]) - F.col("__hours"))).alias(
                f"__e{i}"
            )
            for i in range(len(DELIVERY_LEVELS))
        ]
    ).first()
    scored = [(e, -i) for i, e in enumerate(errors) if e is not None]
    return -min(scored)[1] if scored else len(DELIVERY_LEVELS) - 1


def _per_level_predictions(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """``rows`` (with features and ``__hours``) joined to every level's group medians."""
    x = rows
    for name, cols in DELIVERY_LEVELS:
        x = x.join(model[name], on=cols, how="left") if cols else _attach(x, model[name])
    return x


def delivery_date_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery time for every order row that has none yet.

    The backoff chain starts at the level chosen on held-out delivered rows
    and falls back to broader groups, down to the median over all rows.
    Output: ``order_id, merchant_id, shipment_carrier, base_dt,
    predicted_deliverd_dt, predicted_hours, basis``.
    """
    o = shop_orders(spark, root)
    start = choose_start_level(o)
    model = fit_delivery_model(o, DELIVERY_LEVELS[start:])
    todo = o.where(F.col("shipment_deliverd_dt").isNull())
    p = predict_delivery(model, todo)
    return p.select(
        KEY,
        "merchant_id",
        "shipment_carrier",
        F.coalesce(F.col("fulfilled_dt"), F.col("order_dt")).alias("base_dt"),
        "predicted_deliverd_dt",
        "predicted_hours",
        "basis",
    )


# ---------------------------------------------------------------- anomalies

# Robust z-score beyond which a row is anomalous.
ANOMALY_Z = 6.0


def order_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Numeric features per order row, lines reduced per id before the join."""
    per_id = lines.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("quantity").alias("__units")
    )
    x = orders.join(per_id, on=KEY, how="left")
    return x.select(
        KEY,
        "loaded_at",
        F.ln(F.col("total_cost") + F.lit(1)).alias("log_cost"),
        F.col("total_shipping").cast("double").alias("shipping"),
        F.ln(F.coalesce(F.col("__lines"), F.lit(0)) + F.lit(1)).alias("log_lines"),
        F.ln(F.greatest(F.coalesce(F.col("__units"), F.lit(0)), F.lit(0)) + F.lit(1)).alias("log_units"),
        ts.hours_between(F.col("order_dt"), F.col("fulfilled_dt")).alias("fulfil_hours"),
        ts.hours_between(F.col("fulfilled_dt"), F.col("shipment_deliverd_dt")).alias("delivery_hours"),
    )


FEATURES = ["log_cost", "shipping", "log_lines", "log_units", "fulfil_hours", "delivery_hours"]


def _robust_center(x: DataFrame, features: list[str]) -> DataFrame:
    """One row: approximate median ``__m_<f>`` and MAD ``__d_<f>`` of every feature."""
    med = x.agg(*[F.percentile_approx(f, 0.5, MEDIAN_ACCURACY).alias(f"__m_{f}") for f in features])
    mad = _attach(x, med).agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"__m_{f}")), 0.5, MEDIAN_ACCURACY).alias(f"__d_{f}") for f in features]
    )
    return _attach(med, mad)


def order_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose features sit far from the typical order on a robust scale.

    Each feature is scaled by its median and median absolute deviation; the
    row's score is the largest absolute scaled value, ``top_feature`` names
    it. Output: ``order_id, loaded_at, score, top_feature, is_anomaly`` for
    every order row.
    """
    x = order_features(shop_orders(spark, root), order_lines(spark, root))
    center = _robust_center(x, FEATURES)
    scored = _attach(x, center)
    z = {
        f: F.when(F.col(f"__d_{f}") > 0, F.abs(F.col(f) - F.col(f"__m_{f}")) / (F.lit(1.4826) * F.col(f"__d_{f}")))
        for f in FEATURES
    }
    score = F.greatest(*[F.coalesce(c, F.lit(0.0)) for c in z.values()])
    top = F.coalesce(*[F.when(F.coalesce(z[f], F.lit(0.0)) == score, F.lit(f)) for f in FEATURES])
    return scored.select(
        KEY,
        "loaded_at",
        score.alias("score"),
        F.when(score > 0, top).alias("top_feature"),
        (score > F.lit(ANOMALY_Z)).alias("is_anomaly"),
    )

