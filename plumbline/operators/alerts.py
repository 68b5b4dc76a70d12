"""Alerts on days whose share of violations stands out from the days before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_alerts(counts: DataFrame, series: Sequence[str], days: int = 28, least_score: float = 5.0) -> DataFrame:
    """Days with far more ``violations`` among their ``rows`` than the ``days`` calendar days before.

    ``counts`` has one row per ``series`` and ``day``. The earlier days give the
    usual share of violations, ``expected`` is what that share predicts, and
    ``score`` how many standard deviations the day lies above it. One violation
    and one sound row are added to the earlier days, so a measure that was never
    broken has a share too. Days without earlier rows give no alert.
    """
    earlier = Window.partitionBy(*series).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    share = (F.sum("violations").over(earlier) + 1) / (F.sum("rows").over(earlier) + 2)
    scored = (
        counts.withColumn("known", F.sum("rows").over(earlier))
        .withColumn("share", share)
        .where((F.col("rows") > 0) & (F.col("known") > 0))
        .withColumn("expected", F.col("rows") * F.col("share"))
        .withColumn("score", (F.col("violations") - F.col("expected")) / F.sqrt(F.col("expected") * (1 - F.col("share"))))
    )
    return scored.where(F.col("score") > least_score).select("day", *series, "rows", "violations", "expected", "score")
