"""Add raw exam files to the typed exams as they land on storage.

Spark's file stream remembers which files it has read.  Rows carry the number of
the micro-batch that added them, and a repeated micro-batch adds only what its
first attempt did not write, so a run may fail and start again at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.sinks import append_new_rows
from vitalspark.sources import exam_files
from vitalspark.sources.files import number_lines, with_places
from vitalspark.streaming.common import run_to_end, start

ADDED_IN = "added_in"


def require_expected_file(spark: SparkSession, source: str, sites: DataFrame) -> None:
    """Fail unless a file of an expected site is in the folder; only names are read."""
    names = spark.read.format("binaryFile").load(source).select(F.element_at(F.split("path", "/"), -1).alias("name"))
    sent = names.where(F.col("name").startswith(exam_files.FILE_PREFIX + ".")).select(
        exam_files.site_of(F.col("name")).alias("site_code"))
    if sent.join(sites, "site_code", "left_semi").isEmpty():
        raise FileNotFoundError(f"No raw exam file of any expected site was found in {source}")


def add_landed_files(spark: SparkSession, source: str, sites: DataFrame, out_dir: str) -> DataFrame:
    """Read the files in ``source`` that no earlier run has read and return all
    typed exams so far.

    ``out_dir`` gets ``exams``, ``quarantine`` (lines that are no records, with
    their reason) and the progress of the stream.  Line numbers are places in
    the file from 1, whatever the line holds.
    """
    require_expected_file(spark, source, sites)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = exam_files.classify_lines(number_lines(batch)).persist()
        for name, rows in (("exams", exam_files.typed_records(lines)), ("quarantine", exam_files.rejected_lines(lines))):
            append_new_rows(spark, rows.withColumn(ADDED_IN, F.lit(batch_id).cast("long")), f"{out_dir}/{name}",
                            ["file_name", "line_no"], ADDED_IN)
        lines.unpersist()

    stream = with_places(spark.readStream.option("lineSep", "\n").text(source))
    run_to_end(start(stream, handle, f"{out_dir}/progress"))
    nothing = spark.createDataFrame([], "file_name string, line_no long, line string")
    schema = exam_files.typed_records(exam_files.classify_lines(nothing)).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/exams").select(*schema.names)
