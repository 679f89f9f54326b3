"""Seeded, partition-independent sampling: stratified splits, folds and noise.

Randomness comes from hashing ``(seed, key)`` so the same seed and input give
the same answer under any partitioning or row order.  Ranking within a class
never puts a whole class on one task: rows are cut into hash buckets (the top
bits of the same hash that orders them), bucket sizes give each bucket's rank
offset, and rows are ranked inside their bucket only.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.columns import nan_to_null

_MASK63 = 0x7FFFFFFFFFFFFFFF
_MASK52 = (1 << 52) - 1


def seeded_hash(seed: int, *cols, salt: str = "") -> Column:
    """A non-negative 63-bit hash of the seed, a salt and the given columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols).bitwiseAND(F.lit(_MASK63))


def seeded_uniform(seed: int, *cols, salt: str = "") -> Column:
    """A uniform number in (0, 1), never 0, from the low 52 bits of a hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols).bitwiseAND(F.lit(_MASK52))
    return (h.cast("double") + 0.5) / float(1 << 52)


def seeded_normal(seed: int, *cols, salt: str = "") -> Column:
    """A standard normal draw per row (Box-Muller on two seeded uniforms)."""
    u1 = seeded_uniform(seed, *cols, salt=salt + "/u1")
    u2 = seeded_uniform(seed, *cols, salt=salt + "/u2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def rank_within(df: DataFrame, groups, key: str, seed: int, bucket_bits: int = 16,
                rank_col: str = "rank") -> DataFrame:
    """Add a 0-based random rank within each group, fixed by ``seed`` and ``key``.

    Rows are ordered by a seeded hash of the key (then the key).  The top
    ``bucket_bits`` bits of that hash cut each group into buckets that hold
    consecutive ranks, so each window sorts one bucket.
    """
    groups = list(groups)
    h = seeded_hash(seed, F.col(key))
    rows = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 63 - bucket_bits))
    sizes = rows.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.withColumn(
        "_off", F.sum("_bn").over(Window.partitionBy(*groups).orderBy("_b")) - F.col("_bn")).drop("_bn")
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_h", key)
    return (rows.join(offsets, [*groups, "_b"])
            .withColumn(rank_col, F.col("_off") + F.row_number().over(in_bucket) - 1)
            .drop("_h", "_b", "_off"))


def class_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Test rows per class: ``t = ceil(fraction * N)`` shared by the floor of
    each class's proportional share, the larger remainder taking what is left
    (class 1 first on a tie).  Returns ``label, n_class, quota``.

    The fraction is taken as an exact ratio, so the counts are computed in
    integers (0.2 of 15 rows is exactly 3).
    """
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    num, den = ratio.numerator, ratio.denominator
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # One row per class: a window over the whole (tiny) table is cheap.
    whole = Window.partitionBy()
    # Exact integer arithmetic in DECIMAL(38,0): t * n_class overflows 64 bits
    # long before a class reaches a billion rows.
    dec = "decimal(38,0)"
    n = F.sum("n_class").over(whole).cast(dec)
    t = F.floor((n * F.lit(num).cast(dec) + F.lit(den - 1).cast(dec)) / F.lit(den).cast(dec)).cast(dec)
    share = F.col("t") * F.col("n_class").cast(dec)
    q = (counts.withColumn("n", n).withColumn("t", t)
         .withColumn("base", F.floor(share / F.col("n")).cast(dec))
         .withColumn("rem", F.pmod(share, F.col("n")))
         .withColumn("left", F.col("t") - F.sum("base").over(whole)))
    # The class with the larger remainder (label 1 first on ties) takes leftovers.
    order = Window.orderBy(F.col("rem").desc(), F.col(label).desc())
    q = q.withColumn("_r", F.row_number().over(order) - 1)
    return q.select(label, "n_class",
                    (F.col("base") + F.when(F.col("_r") < F.col("left"), 1).otherwise(0)).cast("long").alias("quota"))


def stratified_split(df: DataFrame, key: str, label: str, fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Mark each row ``train`` or ``test`` with exact class proportions."""
    ranked = rank_within(df, [label], key, seed)
    quotas = class_quotas(df, label, fraction).select(label, "quota")
    # One row per class: broadcast the quotas.
    return (ranked.join(F.broadcast(quotas), label)
            .withColumn(split_col, F.when(F.col("rank") < F.col("quota"), "test").otherwise("train"))
            .drop("rank", "quota"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Assign k folds whose sizes differ by at most one within each class."""
    ranked = rank_within(df, [label], key, seed)
    return ranked.withColumn(fold_col, F.pmod(F.col("rank"), F.lit(k)).cast("int")).drop("rank")


def perturb(df: DataFrame, column: str, key: str, shift: float = 30.0, sigma: float = 15.0,
            seed: int = 42, out: str | None = None) -> DataFrame:
    """Add ``shift`` plus seeded N(0, sigma^2) noise to a column; NULL (and NaN)
    stay NULL."""
    value = nan_to_null(F.col(column))
    noise = F.lit(sigma) * seeded_normal(seed, F.col(key), salt=f"perturb/{column}")
    return df.withColumn(out or column, value + F.lit(shift) + noise)
