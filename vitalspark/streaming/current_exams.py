"""Keep the current version of every exam up to date as deliveries stream in.

Each micro-batch is merged into a current table keyed by exam id (see
:class:`vitalspark.operators.versions.CurrentTable`): versions the table does
not hold yet are appended, so a replayed batch adds nothing, and reading
keeps the latest version per exam.  No streaming state store is needed; the
table is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators.versions import CurrentTable, exam_columns
from vitalspark.session import new_work_dir
from vitalspark.sources.tables import table_path
from vitalspark.streaming.common import read_stream, run_to_end, start


def stream_current_exams(spark: SparkSession, source: str, work_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, buckets: int = 64):
    """Start the merging stream; returns the query and the current table."""
    table = CurrentTable(spark, f"{work_dir}/current", buckets=buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*exam_columns()))

    query = start(read_stream(spark, source, max_files_per_trigger), merge, f"{work_dir}/checkpoint",
                  available_now)
    return query, table


def streaming_current_exams(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every stored exam version into the current table and return it."""
    work = new_work_dir(spark, "streaming_current_exams")
    query, table = stream_current_exams(spark, table_path(folder, "exam_records"), work)
    run_to_end(query)
    return table.read().select(*exam_columns())
