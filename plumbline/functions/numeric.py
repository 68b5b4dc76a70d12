"""Exact integer arithmetic on Columns.

Percentages in audit output must not depend on floating-point rounding:
two of three is 66, never 66.67 truncated to 66.66, and 201 of 20000 is
1.01%, never 1.0%. All helpers here work on BIGINT Columns and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column | int) -> Column:
    """floor(a / b) for BIGINT ``a`` and positive ``b``, exactly.

    ``a - pmod(a, b)`` is a multiple of ``b``, so integer division is exact for
    negative ``a``, too.
    """
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", a - F.pmod(a, b), b)


def floor_percent(part: Column, whole: Column) -> Column:
    """floor(100 * part / whole) as BIGINT; NULL when ``whole`` is 0 or NULL."""
    return F.when(whole > 0, floor_div(part * 100, whole)).cast("bigint")


def hundredths_half_up(num: Column, den: Column) -> Column:
    """round(100 * num / den, 2) in hundredths, half up, for num >= 0 and den > 0.

    The value is floor((2 * 10000 * num + den) / (2 * den)).
    """
    return floor_div(num * 20000 + den, den * 2)


def percent_text(num: Column, den: Column) -> Column:
    """Text such as ``'2.49%'``: 100 * num / den rounded half up to two places.

    NULL when ``den`` is 0 or NULL.
    """
    h = hundredths_half_up(num, den)
    txt = F.concat(
        floor_div(h, 100).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(h, F.lit(100)).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(den > 0, txt)


def percent_decimal(num: Column, den: Column) -> Column:
    """100 * num / den rounded half up to two places as DECIMAL(5,2); NULL when den is 0."""
    h = hundredths_half_up(num, den)
    return F.when(den > 0, (h.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def cents_to_dollars(cents: Column) -> Column:
    """Cents as an exact DECIMAL(10,2) dollar amount; NULL when it does not fit."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(10,2)")
