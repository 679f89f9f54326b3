"""Column expressions shared by the jobs.  All stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark import spec


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double with NaN turned into NULL; both mean missing."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def is_missing(c) -> Column:
    """True for NULL and for NaN."""
    c = col_or_name(c)
    return c.isNull() | F.isnan(c)


def binarize(target, threshold: float = 0.0) -> Column:
    """1 when the raw severity is above the threshold, else 0; NULL and NaN give 0."""
    return F.when(nan_to_null(target) > threshold, 1).otherwise(0).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col_or_name(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def parse_utc_timestamp(text) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a UTC instant; NULL when unreadable."""
    text = col_or_name(text)
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                          F.lit("yyyy-MM-dd HH:mm:ss Z")))


def model_version_or_default(c="model_version") -> Column:
    return F.coalesce(col_or_name(c), F.lit(spec.DEFAULT_MODEL_VERSION))


def context_or_default(c="context") -> Column:
    return F.coalesce(col_or_name(c), F.lit(spec.DEFAULT_CONTEXT))


def round_half_even(c, places: int) -> Column:
    """Round half to even, as NumPy does (0.125 -> 0.12)."""
    return F.bround(col_or_name(c), places)


def out_of_range(c, lo: float, hi: float) -> Column:
    """True when a present value lies outside the inclusive range.

    NULL and NaN are not violations (NaN compares above every number in Spark,
    so it is excluded explicitly).
    """
    c = col_or_name(c)
    return F.coalesce(~F.isnan(c) & ((c < F.lit(lo)) | (c > F.lit(hi))), F.lit(False))
