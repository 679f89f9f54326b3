"""Profiles of raw and prepared tables: missing values, duplicates, balance,
distributions, outliers, correlations and range checks.

Each profile reads its table once: one aggregate holds a count per column,
which is then unpivoted into one row per column.  Distribution summaries work
on value counts (one row per distinct value), never on raw rows gathered in a
task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalspark.functions.columns import is_missing, nan_to_null, round_half_even
from vitalspark.operators.quantiles import long_values, quantiles_wide, value_counts

_FRACTIONAL = (T.DoubleType, T.FloatType)


def _missing(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, _FRACTIONAL):
        return is_missing(F.col(name))
    return F.col(name).isNull()


def _stack(agg: DataFrame, names, fields: dict, label: str = "column_name") -> DataFrame:
    """Turn ``<field>__<name>`` columns of a one-row (or grouped) aggregate into
    one row per name."""
    items = F.array(*[
        F.struct(F.lit(n).alias(label), *[F.col(f"{f}__{n}").cast(t).alias(f) for f, t in fields.items()])
        for n in names])
    keep = [c for c in agg.columns if "__" not in c]
    return agg.select(*keep, F.inline(items))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: type name, missing count (NULL, or NaN for doubles), share of
    rows in percent (2 places, half to even) and rank by missing count
    descending, then type, then name."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(_missing(df, n)).alias(f"missing_count__{n}") for n in names])
    types = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(df.schema[n].dataType.simpleString()))])
    rows = _stack(agg, names, {"missing_count": "bigint"})
    rows = rows.select(
        "column_name", types[F.col("column_name")].alias("data_type"), "missing_count",
        round_half_even(100.0 * F.col("missing_count") / F.col("total"), 2).alias("missing_pct"))
    # One row per column: ranking this tiny table in a single window is cheap.
    order = Window.orderBy(F.col("missing_count").desc(), "data_type", "column_name")
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def sparse_columns(df: DataFrame, columns, threshold_pct: float = 30.0) -> DataFrame:
    """Missing share per column and whether it exceeds the threshold."""
    agg = df.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(_missing(df, c)).alias(f"m__{c}") for c in columns])
    rows = _stack(agg, columns, {"m": "bigint"})
    share = 100.0 * F.col("m") / F.col("total")
    return rows.select("column_name", round_half_even(share, 2).alias("missing_pct"),
                       (share > F.lit(threshold_pct)).alias("sparse"))


def duplicate_count(df: DataFrame, dedupe_columns, all_columns=None) -> DataFrame:
    """Total rows, rows left after dropping copies equal in ``dedupe_columns``,
    rows dropped that way, and copies equal in every column.

    One shuffle groups exact copies; a second one, over the already reduced
    groups, merges them into the coarser duplicate groups.
    """
    all_columns = list(all_columns or df.columns)
    dedupe_columns = list(dedupe_columns)
    cleaned = df.select(*[nan_to_null(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, _FRACTIONAL)
                          else F.col(c) for c in all_columns])
    exact = cleaned.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("cnt"))
    coarse = exact.groupBy(*dedupe_columns).agg(
        F.sum("cnt").alias("cnt"), F.sum(F.col("cnt") - 1).alias("repeats"))
    out = coarse.agg(F.sum("cnt").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                     F.sum("repeats").alias("exact_repeats"))
    return out.select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"))


def value_counts_of(df: DataFrame, whole_number_column: str, text_column: str) -> DataFrame:
    """Rows per value of a numeric code column (written as a whole number,
    missing included) and per value of a text column."""
    code = nan_to_null(F.col(whole_number_column))
    a = (df.groupBy(code.cast("bigint").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit(whole_number_column).alias("column_name"), "value", "rows"))
    b = (df.groupBy(F.col(text_column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit(text_column).alias("column_name"), "value", "rows"))
    return a.unionByName(b)


def missing_by_group(df: DataFrame, group: str, columns) -> DataFrame:
    """Per group and column: rows, missing values and their share."""
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                *[F.count_if(_missing(df, c)).alias(f"missing__{c}") for c in columns])
    rows = _stack(agg, columns, {"missing": "bigint"})
    return rows.select(group, "column_name", F.col("rows").cast("bigint"), "missing",
                       (F.col("missing") / F.col("rows")).alias("missing_share"))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-missing values per column (HyperLogLog++)."""
    names = df.columns
    exprs = []
    for n in names:
        c = nan_to_null(F.col(n)) if isinstance(df.schema[n].dataType, _FRACTIONAL) else F.col(n)
        exprs.append(F.approx_count_distinct(c, rsd).alias(f"distinct_approx__{n}"))
    return _stack(df.agg(*exprs), names, {"distinct_approx": "bigint"})


def label_rate_by_group(rows: DataFrame, group: str, label: str = "label") -> DataFrame:
    """Per group: rows and the share of each class."""
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(F.col(label) == 0).alias("n0"),
                                  F.count_if(F.col(label) == 1).alias("n1"))
    return agg.select(group, "rows", (F.col("n0") / F.col("rows")).alias("share_0"),
                      (F.col("n1") / F.col("rows")).alias("share_1"))


def class_balance(rows: DataFrame, label: str = "label") -> DataFrame:
    """Rows and percentage (2 places, half to even) of each class."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: a global window over this tiny table is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", round_half_even(100.0 * F.col("rows") / total, 2).alias("pct"))


def for_every_feature(stats: DataFrame, columns, counts) -> DataFrame:
    """``stats`` with a row for each column, also for those without values:
    their ``counts`` are 0 and the rest is NULL."""
    names = stats.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(stats, "feature", "left").fillna(0, counts)


def describe_numeric(rows: DataFrame, columns) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column."""
    lv = long_values(rows, columns)
    moments = lv.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = quantiles_wide(value_counts(lv, ["feature"]), ["feature"],
                       {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return (for_every_feature(moments.join(q, "feature"), columns, ["count"])
            .select("feature", "count", "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def iqr_outliers(rows: DataFrame, columns, k: float = 1.5) -> DataFrame:
    """Quartiles, fences at ``k`` IQR (3 places) and counts strictly outside
    the unrounded fences, with their share of all rows (2 places)."""
    lv = long_values(rows, columns)
    q = quantiles_wide(value_counts(lv, ["feature"]), ["feature"], {"q1": 0.25, "q3": 0.75})
    fences = q.select("feature", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")).withColumns({
        "lower": F.col("q1") - k * F.col("iqr"), "upper": F.col("q3") + k * F.col("iqr")})
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    # One row per feature: the fences are broadcast to the scan.
    outside = (lv.join(F.broadcast(fences.select("feature", "lower", "upper")), "feature")
               .groupBy("feature").agg(F.count_if((F.col("value") < F.col("lower"))
                                                  | (F.col("value") > F.col("upper"))).alias("n_outliers")))
    out = for_every_feature(fences.join(outside, "feature"), columns, ["n_outliers"]).join(F.broadcast(total))
    return out.select(
        "feature", *[round_half_even(c, 3).alias(c) for c in ("q1", "q3", "iqr", "lower", "upper")],
        "n_outliers", round_half_even(100.0 * F.col("n_outliers") / F.col("total"), 2).alias("pct"))


def category_label_counts(rows: DataFrame, columns, label: str = "label") -> DataFrame:
    """Rows per (feature, value, class), missing values left out."""
    lv = long_values(rows, columns, ids=[label])
    return (lv.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("rows"))
            .select("feature", "value", label, "rows"))


def correlation_long(rows: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    NULL when fewer than two rows pair up or either side is constant on them.
    All pairs come from one aggregate over one scan.
    """
    cols = list(columns)
    vals = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = vals[a], vals[b]
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.covar_pop(x, y).alias(f"c{i}"),
                 F.regr_sxx(y, x).alias(f"sx{i}"), F.regr_syy(y, x).alias(f"sy{i}")]
    agg = rows.agg(*aggs)
    items = []
    for i, (a, b) in enumerate(pairs):
        corr = F.try_divide(F.col(f"c{i}"), F.sqrt(F.col(f"sx{i}") * F.col(f"sy{i}")) / F.col(f"n{i}"))
        corr = F.when(F.col(f"n{i}") >= 2, corr)
        for va, vb in {(a, b), (b, a)}:
            items.append(F.struct(F.lit(va).alias("var_a"), F.lit(vb).alias("var_b"),
                                  F.col(f"n{i}").cast("bigint").alias("n_pairs"), corr.alias("corr")))
    return agg.select(F.inline(F.array(*items)))


def range_summary(rows: DataFrame, ranges) -> DataFrame:
    """Allowed against observed minimum and maximum, and violations, per rule."""
    aggs = []
    for c, lo, hi in ranges:
        v = nan_to_null(F.col(c))
        aggs += [F.min(v).alias(f"observed_min__{c}"), F.max(v).alias(f"observed_max__{c}"),
                 F.count_if((v < lo) | (v > hi)).alias(f"n_violations__{c}")]
    agg = rows.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(c).alias("feature"), F.lit(float(lo)).alias("allowed_min"),
                 F.lit(float(hi)).alias("allowed_max"), F.col(f"observed_min__{c}").alias("observed_min"),
                 F.col(f"observed_max__{c}").alias("observed_max"),
                 F.col(f"n_violations__{c}").cast("bigint").alias("n_violations"))
        for i, (c, lo, hi) in enumerate(ranges)])
    return agg.select(F.inline(items))


def _class_stats(lv: DataFrame, label: str) -> DataFrame:
    return lv.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("cmin"), F.max("value").alias("cmax"))


def histogram_by_label(rows: DataFrame, columns, label: str = "label", classes=(0, 1)) -> DataFrame:
    """Density histogram of each class on shared bins per feature.

    The bin width is the smaller of the Sturges and Freedman-Diaconis widths
    (Sturges alone when the IQR is 0); each bin is closed on the left and the
    last also on the right; a constant feature gets one bin of width 1.
    """
    lv = long_values(rows, columns, ids=[label])
    q = quantiles_wide(value_counts(lv, ["feature"]), ["feature"], {"q1": 0.25, "q3": 0.75})
    ext = lv.groupBy("feature").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    n, rng = F.col("n").cast("double"), F.col("vmax") - F.col("vmin")
    sturges = rng / (F.log2(n) + 1)
    fd = 2 * (F.col("q3") - F.col("q1")) * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = (q.join(ext, "feature")
            .withColumn("nbins", F.when(rng > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(1).cast("int"))
            .withColumn("lo0", F.when(rng > 0, F.col("vmin")).otherwise(F.col("vmin") - 0.5))
            .withColumn("w", F.when(rng > 0, rng / F.col("nbins")).otherwise(F.lit(1.0)))
            .withColumn("hi_last", F.when(rng > 0, F.col("vmax")).otherwise(F.col("vmax") + 0.5))
            .select("feature", "nbins", "lo0", "w", "hi_last"))
    # One row per feature: broadcast the bin layout to the scan.
    binned = (lv.join(F.broadcast(bins), "feature")
              .withColumn("bin", F.least(F.floor((F.col("value") - F.col("lo0")) / F.col("w")).cast("int"),
                                         F.col("nbins") - 1))
              .groupBy("feature", label, "bin").agg(F.count(F.lit(1)).alias("rows")))
    sizes = lv.groupBy("feature", label).agg(F.count(F.lit(1)).alias("class_n"))
    grid = (bins.withColumn(label, F.explode(F.array(*[F.lit(c) for c in classes])))
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("nbins") - 1))))
    out = (grid.join(binned, ["feature", label, "bin"], "left")
           .join(sizes, ["feature", label], "left")
           .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint")))
    lo = F.col("lo0") + F.col("bin") * F.col("w")
    hi = F.when(F.col("bin") == F.col("nbins") - 1, F.col("hi_last")).otherwise(
        F.col("lo0") + (F.col("bin") + 1) * F.col("w"))
    return out.select("feature", F.col(label).cast("int").alias(label), "bin", lo.alias("lo"), hi.alias("hi"),
                      "rows", (F.col("rows") / (F.col("class_n") * F.col("w"))).alias("density"))


def kde_by_label(rows: DataFrame, columns, label: str = "label", points: int = 200) -> DataFrame:
    """Gaussian kernel density of each class on a shared grid per feature.

    Bandwidth is Scott's rule, ``s * n^(-1/5)``; classes with fewer than two
    values or no spread get no curve.  Each distinct value contributes to the
    grid points through a generator, and the sums are combined map-side.
    """
    lv = long_values(rows, columns, ids=[label])
    stats = _class_stats(lv, label)
    per_feature = Window.partitionBy("feature")
    stats = (stats.withColumn("gmin", F.min("cmin").over(per_feature))
             .withColumn("gmax", F.max("cmax").over(per_feature))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("b", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .select("feature", label, "n", "b", "gmin", "gmax"))
    counts = value_counts(lv, ["feature", label])
    step = (F.col("gmax") - F.col("gmin")) / F.lit(points - 1)
    x = F.col("gmin") + F.col("point") * step
    z = (x - F.col("value")) / F.col("b")
    contrib = (counts.join(F.broadcast(stats), ["feature", label])
               .select("feature", label, "n", "b", "gmin", "gmax", "value", "cnt",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .select("feature", label, "n", "b", "point", x.alias("x"),
                       (F.col("cnt") * F.exp(-0.5 * z * z)).alias("k")))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    dens = contrib.groupBy("feature", label, "point", "n", "b", "x").agg(F.sum("k").alias("ksum"))
    return dens.select("feature", F.col(label).cast("int").alias(label), F.col("point").cast("int").alias("point"),
                       "x", (F.col("ksum") * inv_sqrt_2pi / (F.col("n") * F.col("b"))).alias("density"))


def box_stats(rows: DataFrame, columns, label: str = "label", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per feature, overall and per class."""
    lv = long_values(rows, columns, ids=[label])
    by_class = value_counts(lv, ["feature", label]).select(
        "feature", F.col(label).cast("string").alias("grp"), "value", "cnt")
    overall = (by_class.groupBy("feature", "value").agg(F.sum("cnt").alias("cnt"))
               .select("feature", F.lit("all").alias("grp"), "value", "cnt"))
    counts = by_class.unionByName(overall)
    q = quantiles_wide(counts, ["feature", "grp"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumns({"flo": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                            "fhi": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    v = F.col("value")
    whiskers = (counts.join(fences.select("feature", "grp", "flo", "fhi"), ["feature", "grp"])
                .groupBy("feature", "grp").agg(
                    F.min(F.when(v >= F.col("flo"), v)).alias("whisker_low"),
                    F.max(F.when(v <= F.col("fhi"), v)).alias("whisker_high"),
                    F.sum(F.when((v < F.col("flo")) | (v > F.col("fhi")), F.col("cnt")).otherwise(0))
                    .cast("bigint").alias("n_outliers")))
    return q.join(whiskers, ["feature", "grp"]).select(
        "feature", "grp", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def approx_quantiles(rows: DataFrame, columns, probs, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about ``1/accuracy`` of n) and the
    exact count per column, from mergeable sketches built map-side."""
    lv = long_values(rows, columns)
    agg = lv.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("value", list(probs), accuracy).alias("qs"))
    return agg.select("feature", F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("qs").alias("value"))), "n") \
        .select("feature", "p", "n", "value")


def approx_iqr_outliers(rows: DataFrame, columns, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Outlier counts, exact for fences from approximate quartiles."""
    lv = long_values(rows, columns)
    q = lv.groupBy("feature").agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("qs")).select(
        "feature", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))
    fences = q.withColumns({"lower": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                            "upper": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    counted = (lv.join(F.broadcast(fences), "feature")
               .groupBy("feature", "q1", "q3", "lower", "upper")
               .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                    .alias("n_outliers")))
    return for_every_feature(counted, columns, ["n_outliers"]).select("feature", "q1", "q3", "lower", "upper", "n_outliers")

