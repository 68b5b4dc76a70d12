"""Row-level rules: a rule is a name and a Column that is true for a violation.

The same rule object drives every shape of output: a violation count, the
offending rows, a per-row defect list and a fused audit of many rules. Rule
Columns must evaluate to true, false or NULL; NULL never counts as a
violation, so each rule states its own NULL policy explicitly.

All counting goes through one aggregate per table, so any number of rules
costs one scan and one single-row exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    violation: Column

    def hit(self) -> Column:
        """The violation as a strict boolean (NULL treated as no violation)."""
        return F.coalesce(self.violation, F.lit(False))


def count_violations(
    df: DataFrame, rules: Sequence[Rule] | Rule, alias: str | None = None, rows: str | None = None
) -> DataFrame:
    """One row with one BIGINT count per rule, named after the rule (or ``alias``).

    ``rows`` names a column that says how many rows each row of ``df`` stands for.
    """
    if isinstance(rules, Rule):
        rules = [rules]

    def count(rule: Rule) -> Column:
        return F.coalesce(F.sum(F.when(rule.hit(), F.col(rows))), F.lit(0)) if rows else F.count_if(rule.hit())

    return df.agg(*[count(r).alias(alias if alias and len(rules) == 1 else r.name) for r in rules])


def violations(df: DataFrame, rule: Rule, keep: Sequence[Column | str]) -> DataFrame:
    """The rows that break ``rule``, projected to ``keep``."""
    return df.where(rule.hit()).select(*keep)


def defect_list(rules: Sequence[Rule]) -> Column:
    """Array of the names of the broken rules, in ascending name order."""
    ordered = sorted(rules, key=lambda r: r.name)
    return F.array_compact(F.array(*[F.when(r.hit(), F.lit(r.name)) for r in ordered]))


def flag_rows(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Every row with its defect list; callers split on ``size(defects) > 0``."""
    return df.select(*keep, defect_list(rules).alias("defects"))


def audit(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``table_name, rule, violations, total_rows``.

    One aggregate computes every count; ``stack`` turns the single row into
    one row per rule without another pass over the data.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(r.hit()).alias(f"__r{i}") for i, r in enumerate(rules)],
    )
    return unstack_counts(agg, table_name, [r.name for r in rules])


def audit_by(df: DataFrame, group: Mapping[str, Column], table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """As :func:`audit`, per group (e.g. per load day); group columns come first."""
    agg = df.groupBy(*[c.alias(n) for n, c in group.items()]).agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(r.hit()).alias(f"__r{i}") for i, r in enumerate(rules)],
    )
    return unstack_counts(agg, table_name, [r.name for r in rules], keep=list(group))


def unstack_counts(agg: DataFrame, table_name: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Turn ``__total, __r0.. __rN`` columns into one row per rule name."""
    pairs = ", ".join(f"'{n}', __r{i}" for i, n in enumerate(names))
    stacked = agg.select(
        *keep,
        F.col("__total"),
        F.expr(f"stack({len(names)}, {pairs}) AS (rule, violations)"),
    )
    return stacked.select(
        *keep,
        F.lit(table_name).alias("table_name"),
        F.col("rule"),
        F.col("violations").cast("bigint").alias("violations"),
        F.col("__total").cast("bigint").alias("total_rows"),
    )


def hotspots(df: DataFrame, rules: Sequence[Rule], dimensions: Sequence[str]) -> DataFrame:
    """Values of ``dimensions`` whose rows break a rule more often than all rows do.

    Output: ``rule, dimension, value, rows, violations, expected``, where
    ``expected`` is the value's share of all violations by its share of the
    rows. NULL is a value; values are given as text. One scan counts every
    dimension, combined per value before the shuffle; the totals it is
    compared with are one row per rule.
    """
    hits = [F.count_if(F.col(r.name)).alias(r.name) for r in rules]
    flagged = df.select(*dimensions, *[r.hit().alias(r.name) for r in rules])
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    by_value = (
        flagged.select(F.inline(cells), *[r.name for r in rules])
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("rows"), *hits)
    )
    names = [r.name for r in rules]
    total = flagged.agg(F.count(F.lit(1)).alias("all_rows"), *hits)
    total = total.unpivot("all_rows", names, "rule", "all_violations")
    counts = by_value.unpivot(["dimension", "value", "rows"], names, "rule", "violations").where(F.col("violations") > 0)
    # As decimals, since products of two row counts can pass 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("rows", "violations", "all_rows", "all_violations")}
    share = exact["rows"] * exact["all_violations"]
    return (
        counts.join(F.broadcast(total), "rule")
        .where(exact["violations"] * exact["all_rows"] > share)
        .select(
            "rule", "dimension", "value", "rows", "violations",
            (share.cast("double") / F.col("all_rows").cast("double")).alias("expected"),
        )
    )
