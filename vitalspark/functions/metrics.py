"""Classification metrics as aggregate and scalar column expressions.

All metrics derive from the four confusion counts, so any grouping (model,
batch, fold, day) computes them in one partial-aggregated pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.columns import col_or_name


def confusion_counts(label="label", prediction="prediction") -> list[Column]:
    """Aggregates ``tn, fp, fn, tp`` (rows are actual, columns predicted)."""
    y, p = col_or_name(label), col_or_name(prediction)
    return [
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def balanced_accuracy(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """Mean recall over the classes present among the labels; NULL if none."""
    tn, fp, fn, tp = (col_or_name(c) for c in (tn, fp, fn, tp))
    n0, n1 = tn + fp, fn + tp
    r0 = F.when(n0 > 0, tn / n0)
    r1 = F.when(n1 > 0, tp / n1)
    present = F.when(n0 > 0, 1).otherwise(0) + F.when(n1 > 0, 1).otherwise(0)
    return F.when(present > 0,
                  (F.coalesce(r0, F.lit(0.0)) + F.coalesce(r1, F.lit(0.0))) / present)


def precision(tp="tp", fp="fp") -> Column:
    tp, fp = col_or_name(tp), col_or_name(fp)
    return _ratio_or_zero(tp, tp + fp)


def recall(tp="tp", fn="fn") -> Column:
    tp, fn = col_or_name(tp), col_or_name(fn)
    return _ratio_or_zero(tp, tp + fn)


def f1(tp="tp", fp="fp", fn="fn") -> Column:
    tp, fp, fn = col_or_name(tp), col_or_name(fp), col_or_name(fn)
    return _ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def with_binary_metrics(df, prefix: str = ""):
    """Add balanced accuracy, precision, recall and F1 from confusion columns."""
    return df.withColumns({
        f"{prefix}balanced_accuracy": balanced_accuracy(),
        f"{prefix}precision": precision(),
        f"{prefix}recall": recall(),
        f"{prefix}f1": f1(),
    })
