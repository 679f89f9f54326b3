"""Checks of values against inclusive valid ranges.

NULL and NaN pass, values on a bound pass, and a fractional value inside the
interval passes.  One aggregate evaluates every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import out_of_range


def violated_columns(df: DataFrame, ranges) -> list[str]:
    """Names of the columns with any value out of range, in rule order;
    absent columns are skipped.  Runs one aggregate and returns the names."""
    rules = [(c, lo, hi) for c, lo, hi in ranges if c in df.columns]
    if not rules:
        return []
    row = df.agg(*[F.max(out_of_range(c, lo, hi).cast("int")).alias(c) for c, lo, hi in rules]).first()
    return [c for c, _, _ in rules if row[c] == 1]


def violations_by_group(df: DataFrame, group: str, ranges) -> DataFrame:
    """``group, feature, ord, violations`` for each group and broken rule."""
    rules = [(c, lo, hi) for c, lo, hi in ranges if c in df.columns]
    agg = df.groupBy(group).agg(*[F.count_if(out_of_range(c, lo, hi)).alias(f"v{i}")
                                  for i, (c, lo, hi) in enumerate(rules)])
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("ord"),
                               F.col(f"v{i}").cast("bigint").alias("violations"))
                      for i, (c, _, _) in enumerate(rules)])
    return agg.select(group, F.inline(items)).filter(F.col("violations") > 0)


def violated_list(ranges, present=None) -> F.Column:
    """Array of the names of broken rules, in rule order, per row."""
    rules = [(c, lo, hi) for c, lo, hi in ranges if present is None or c in present]
    return F.filter(F.array(*[F.when(out_of_range(c, lo, hi), F.lit(c)) for c, lo, hi in rules]),
                    lambda x: x.isNotNull())


def quarantine(df: DataFrame, ranges, keep) -> DataFrame:
    """Rows breaking at least one rule, with the list of broken rules."""
    flagged = df.select(*keep, violated_list(ranges, df.columns).alias("violated"))
    return flagged.filter(F.size("violated") > 0)
