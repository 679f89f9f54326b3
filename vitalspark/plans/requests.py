"""Checks and stress tests over scoring requests.

Jobs take a session and the folder holding the tables.  The ``*_SQL``
constants state the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.functions.columns import nan_to_null
from vitalspark.operators import ranges, sampling
from vitalspark.plans.sqltext import nan_as_null
from vitalspark.sources.tables import read_table


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_batches")


def validate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring batch, the features with out-of-range values and how many
    rows break each."""
    return ranges.violations_by_group(requests(spark, folder), "batch_id", spec.VALID_RANGES)


def quarantine_out_of_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request holding an out-of-range value and the rules it breaks."""
    return ranges.quarantine(requests(spark, folder), spec.VALID_RANGES, ["request_id", "batch_id"])


def write_quarantine(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the quarantined requests to their own table and return it."""
    quarantine_out_of_range_requests(spark, folder).write.parquet(out_path)
    return spark.read.parquet(out_path)


def perturb_column(spark: SparkSession, folder: str, column: str = "chol", shift: float = 30.0,
                   sigma: float = 15.0, seed: int = spec.SEED) -> DataFrame:
    """Stress-test copy of the requests: the column shifted by ``shift`` plus
    seeded Gaussian noise."""
    shifted = sampling.perturb(requests(spark, folder), column, "request_id", shift, sigma, seed,
                               out=f"{column}_shifted")
    return shifted.select("request_id", nan_to_null(F.col(column)).alias(column), f"{column}_shifted")


def _violation_sql(c: str, lo: float, hi: float) -> str:
    v = nan_as_null(c)
    return f"coalesce(({v}) < {lo} OR ({v}) > {hi}, false)"


VALIDATE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{c}' AS feature, {i + 1} AS ord, count(*) AS violations FROM scoring_batches "
    f"WHERE {_violation_sql(c, lo, hi)} GROUP BY batch_id"
    for i, (c, lo, hi) in enumerate(spec.VALID_RANGES))

QUARANTINE_OUT_OF_RANGE_REQUESTS_SQL = f"""
WITH f AS (
  SELECT request_id, batch_id,
         list_filter([{", ".join(f"CASE WHEN {_violation_sql(c, lo, hi)} THEN '{c}' END" for c, lo, hi in spec.VALID_RANGES)}],
                     lambda x: x IS NOT NULL) AS violated
  FROM scoring_batches)
SELECT request_id, batch_id, violated FROM f WHERE len(violated) > 0
"""
