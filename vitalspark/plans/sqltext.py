"""Fragments shared by the SQL statements that restate the jobs' results.

A double read from Parquet may be NaN even where the file's column
statistics record none, so NaN is tested on the value's text form, which no
statistics-based rewrite can fold away.
"""


def nan_as_null(c: str) -> str:
    return f"CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END"


def is_missing(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)))"
