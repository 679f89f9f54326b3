"""Reading raw files from storage into the line and request tables the jobs
expect.

Raw exam files and text inference logs become numbered physical lines, the
``file_name, line_no, line`` layout the parsers take.  Large files are read in
blocks by many tasks; a line's number is its place in its block after the lines
of the blocks before.  Scoring CSV files have
a header, may start with a byte-order mark and may order columns freely, so
they are read as text columns and bound by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark import spec
from vitalspark.operators.prepare import require_columns


def with_places(lines: DataFrame) -> DataFrame:
    """Lines read from text files with the file and block that each comes from."""
    return lines.select("value", F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block"))


def number_lines(lines: DataFrame, name_col: str = "file_name") -> DataFrame:
    """``<name_col>, line_no, line`` of lines ``with_places``, as they were read.

    A task reads a block's lines in a row, so their running ids differ from the
    block's first by their places.  Only one row per block is counted and sorted;
    the lines themselves are not.
    """
    placed = lines.withColumn("_id", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_path", "block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
                           .alias("_shift"))
    return placed.join(blocks, ["file_path", "block"]).select(
        F.col("file_name").alias(name_col), (F.col("_id") + F.col("_shift")).alias("line_no"), F.col("value").alias("line"))


def lines_of_files(spark: SparkSession, path: str, name_col: str = "file_name") -> DataFrame:
    """``<name_col>, line_no, line``: every physical line of every file
    (1-based line numbers; a final line break adds no empty line)."""
    return number_lines(with_places(spark.read.option("lineSep", "\n").text(path)), name_col)


def read_scoring_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scoring requests from header CSV files: a ``target`` column is
    dropped, the ten features are bound by name and read as doubles (``?``
    and empty fields are missing); an absent feature column fails."""
    raw = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    renamed = raw.toDF(*[c.lstrip("﻿").strip() for c in raw.columns])
    require_columns(renamed, spec.FEATURES)
    values = [F.when(F.trim(F.col(c)).isin("?", ""), None).otherwise(F.trim(F.col(c)))
              .try_cast("double").alias(c) for c in spec.RAW_MEASUREMENTS[:10]]
    return renamed.select(*values)


def as_requests(rows: DataFrame, batch_id: str) -> DataFrame:
    """Rows of one scoring run as requests of a batch, sent now.  Their ids are
    hashes of the run and the row, so those of different runs differ."""
    run = F.lit(uuid.uuid4().hex)
    return rows.withColumns({"request_id": F.xxhash64(run, F.monotonically_increasing_id()), "batch_id": F.lit(batch_id),
                             "submitted_at": F.current_timestamp()})
