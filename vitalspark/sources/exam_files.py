"""Raw headerless exam files stored one physical line per row
(``file_name, line_no, line``), and the manifest of which sites sent files.

A line is a record when, after one trailing carriage return is removed, it
splits on commas into exactly 14 fields, each of which (trimmed of blanks) is
``?`` or a plain decimal number.  Everything else is set aside with a reason.
Classification, parsing and typing happen in one projection inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark import spec

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FIELD = r"[ \t]*(?:\?|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t]*"
FILE_PREFIX = "processed"


def site_of(file_name: Column) -> Column:
    """Text between the first and second dot of a file name."""
    return F.substring_index(F.substring_index(file_name, ".", 2), ".", -1)


def _fields(line: Column) -> Column:
    body = F.regexp_replace(line, "\r$", "")
    return F.transform(F.split(body, ","), lambda f: F.regexp_replace(f, r"^[ \t]+|[ \t]+$", ""))


def classify_lines(lines: DataFrame, columns=spec.RAW_MEASUREMENTS) -> DataFrame:
    """Every line with a ``reason`` (NULL for valid records).  One expression
    tells most records; only other lines are taken apart to find their reason."""
    n = len(columns)
    record = F.col("line").rlike(rf"\A{FIELD}(?:,{FIELD}){{{n - 1}}}\r?\z")
    fields = _fields(F.col("line"))
    stripped = F.regexp_replace(F.col("line"), r"(?U)^\s+|\s+$", "")
    numeric = F.forall(fields, lambda f: (f == "?") | f.rlike(NUMBER))
    reason = (F.when(record, F.lit(None))
              .when(stripped == "", "blank")
              .when(stripped.startswith("#"), "comment")
              .when(F.size(fields) != n, "field_count")
              .when(~numeric, "not_numeric"))
    return lines.withColumn("reason", reason)


def typed_records(classified: DataFrame, columns=spec.RAW_MEASUREMENTS) -> DataFrame:
    """Valid lines as typed rows tagged with their site; ``?`` is NULL."""
    fields = [F.btrim(F.col("fields")[i], F.lit(" \t\r")) for i in range(len(columns))]
    values = [F.when(f != "?", f.try_cast("double")).alias(c) for f, c in zip(fields, columns)]
    return classified.filter(F.col("reason").isNull()).withColumn("fields", F.split("line", ",")).select(
        "file_name", "line_no", site_of(F.col("file_name")).alias("site_code"), *values)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are not records, with file name, line number and reason."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: its site, line count and bytes (UTF-8 plus one line break
    per line)."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("line") + 1).alias("n_bytes"))
    belongs = F.col("file_name").startswith(FILE_PREFIX + ".") & F.col("file_name").rlike(r"^[^.]*\.[^.]*\.")
    return per_file.filter(belongs).withColumn("site_code", site_of(F.col("file_name")))


def source_manifest(sites: DataFrame, lines: DataFrame) -> DataFrame:
    """Per expected site: whether files arrived, and their files, lines and
    bytes.  The site list is small and fixed, so it is broadcast."""
    files = file_summary(lines).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"), F.sum("n_bytes").alias("n_bytes"))
    out = sites.select("site_code", "file_name").join(files, "site_code", "left")
    return out.select(
        "site_code", "file_name", (F.coalesce("n_files", F.lit(0)) > 0).alias("present"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.col("n_lines").cast("bigint"), F.col("n_bytes").cast("bigint"))
