"""Turning raw exam rows into the model-ready training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import binarize, nan_to_null
from vitalspark.spec import HEART, TableSpec


def require_columns(df: DataFrame, columns) -> None:
    """Fail naming every absent column and those that are there."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"The table has no column {', '.join(absent)}; it has {', '.join(df.columns)}")


def clean_doubles(df: DataFrame, columns) -> DataFrame:
    """NaN becomes NULL in the given double columns; both mean missing."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def dedupe_raw(exams: DataFrame, spec: TableSpec = HEART) -> DataFrame:
    """Raw rows equal in the site and all measurements, kept once.

    Identifiers and timestamps are ignored, so two deliveries of the same
    exam collapse.  ``distinct`` groups NULL with NULL and is combined on the
    map side, so a value pattern shared by a third of all rows still shuffles
    one row per map task.
    """
    require_columns(exams, [spec.group, *spec.raw])
    cleaned = exams.select(spec.group, *[nan_to_null(F.col(c)).alias(c) for c in spec.raw])
    return cleaned.distinct()


def training_table(exams: DataFrame, spec: TableSpec = HEART,
                   drop_unlabeled_first: bool = False, keep_group: bool = False) -> DataFrame:
    """Deduplicate, drop unused columns, binarize the label, order the features.

    Deduplication comes before the drops, so rows that differed only in the
    site or a dropped column both stay.  A missing target becomes class 0; with
    ``drop_unlabeled_first`` such rows are removed before binarizing instead.
    With ``keep_group`` the site comes first.
    """
    require_columns(exams, spec.features)
    rows = dedupe_raw(exams, spec)
    if drop_unlabeled_first:
        rows = rows.filter(F.col(spec.target).isNotNull())
    return rows.select(*([spec.group] if keep_group else []), *[F.col(c) for c in spec.features],
                       binarize(spec.target).alias(spec.label))
