"""Exact order statistics without gathering a column into one task.

Quantiles here interpolate linearly between order statistics (position
``p * (n - 1)`` from 0), as pandas and NumPy do.  The input is a table of
value counts (one row per distinct value per group), which the scan reduces
with map-side combining, so repeated values never travel twice.

To rank values exactly without one task sorting a whole group, each group's
distinct values are cut into buckets at approximate quantiles; bucket totals
(a tiny table) give every bucket's rank offset, and only the few buckets that
hold a wanted rank are sorted, each on its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null


def long_values(df: DataFrame, columns, ids=(), name: str = "feature",
                value: str = "value") -> DataFrame:
    """Unpivot numeric columns to ``ids..., feature, value`` dropping NULL and NaN."""
    ids = list(ids)
    wide = df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    return (wide.unpivot(ids, list(columns), name, value)
            .filter(F.col(value).isNotNull()))


def value_counts(long_df: DataFrame, keys, value: str = "value") -> DataFrame:
    """``keys..., value, cnt``: one row per distinct value per group."""
    return long_df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def _bucketed(counts: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx("value", cuts, 4 * buckets).alias("bounds"))
    return (counts.join(bounds, keys)
            .withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("value"))))
            .drop("bounds"))


def values_at_ranks(counts: DataFrame, targets: DataFrame, keys, buckets: int = 64) -> DataFrame:
    """Value at 0-based rank ``k`` of each group, for every row of ``targets``.

    ``counts`` holds ``keys..., value, cnt``; ``targets`` holds ``keys..., k``
    plus any other columns, which are carried through.  Ranks count repeated
    values as many times as they occur.
    """
    keys = list(keys)
    cb = _bucketed(counts, keys, buckets)
    totals = cb.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("bcnt"))
    per_group = Window.partitionBy(*keys).orderBy("bucket")
    totals = totals.withColumn("offset", F.sum("bcnt").over(per_group) - F.col("bcnt"))
    located = (targets.join(totals, keys)
               .filter((F.col("k") >= F.col("offset")) & (F.col("k") < F.col("offset") + F.col("bcnt")))
               .drop("bcnt"))
    wanted = located.select(*keys, "bucket", "offset").distinct()
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked = (cb.join(wanted, keys + ["bucket"])
              .withColumn("upto", F.col("offset") + F.sum("cnt").over(in_bucket))
              .withColumn("from", F.col("upto") - F.col("cnt"))
              .select(*keys, "bucket", "value", "from", "upto"))
    return (located.drop("offset").join(ranked, keys + ["bucket"])
            .filter((F.col("k") >= F.col("from")) & (F.col("k") < F.col("upto")))
            .drop("bucket", "from", "upto"))


def exact_quantiles(counts: DataFrame, keys, probs, buckets: int = 64) -> DataFrame:
    """``keys..., p, n, quantile`` with linear interpolation between order
    statistics; groups are those present in ``counts``."""
    keys = list(keys)
    sizes = counts.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    pos = sizes.select(*keys, "n", F.explode(ps).alias("p")).withColumn(
        "pos", F.col("p") * (F.col("n") - 1))
    lo_hi = pos.select(*keys, "n", "p", "pos", F.explode(F.array(
        F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("k")).distinct()
    at = values_at_ranks(counts, lo_hi, keys, buckets)
    wide = at.groupBy(*keys, "n", "p", "pos").agg(
        F.min("value").alias("v_lo"), F.max("value").alias("v_hi"))
    frac = F.col("pos") - F.floor("pos")
    return wide.select(*keys, "p", "n",
                       (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"))


def quantiles_wide(counts: DataFrame, keys, named_probs: dict, buckets: int = 64) -> DataFrame:
    """``keys..., n`` plus one column per name in ``named_probs``."""
    keys = list(keys)
    q = exact_quantiles(counts, keys, list(named_probs.values()), buckets)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    return q.groupBy(*keys, "n").agg(*aggs)


def prefix_sums(counts: DataFrame, keys, columns, buckets: int = 64) -> DataFrame:
    """Add ``<c>_le``: the running total of each count column over the
    value order within each group (inclusive of the row's own value).

    ``counts`` has one row per distinct ``value`` per group.  Buckets cut at
    approximate quantiles keep every window to one bucket; a tiny table of
    bucket totals supplies the offsets.
    """
    keys, columns = list(keys), list(columns)
    cb = _bucketed(counts, keys, buckets)
    totals = cb.groupBy(*keys, "bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    per_group = Window.partitionBy(*keys).orderBy("bucket")
    offsets = totals.select(*keys, "bucket", *[
        (F.sum(f"_t_{c}").over(per_group) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in columns])
    in_bucket = Window.partitionBy(*keys, "bucket").orderBy("value")
    return (cb.join(offsets, [*keys, "bucket"])
            .select(*cb.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(in_bucket)).alias(f"{c}_le")
                                   for c in columns])
            .drop("bucket"))


def global_row_number(df: DataFrame, numeric_key: str, order, keys=(), buckets: int = 64,
                      out: str = "seq") -> DataFrame:
    """Number rows from 1 in ``order`` within each group of ``keys``.

    ``numeric_key`` must be numeric and ascending with the first ordering
    column.  Rows are cut into buckets at approximate quantiles of that key,
    so each ordering window covers one bucket; bucket sizes supply offsets.
    """
    keys = list(keys)
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(numeric_key, cuts, 4 * buckets).alias("_bounds"))
    if keys:
        rows = df.join(bounds, keys)
    else:
        # A single group: its ``buckets - 1`` cut points become literals.
        cut_points = bounds.first()
        values = [float(v) for v in (cut_points["_bounds"] or [])] if cut_points else []
        rows = df.withColumn("_bounds", F.array(*[F.lit(v) for v in values]).cast("array<double>"))
    rows = rows.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(numeric_key)))).drop("_bounds")
    sizes = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_n")).drop("_n")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (rows.join(offsets, [*keys, "_bucket"])
            .withColumn(out, F.col("_off") + F.row_number().over(in_bucket))
            .drop("_bucket", "_off"))
