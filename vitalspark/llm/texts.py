"""Running Python code over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

ASCII_SPACE = " \t\n\x0b\x0c\r"


def map_texts(docs: DataFrame, compute: Callable[[list[str | None]], Sequence[Sequence]], fields: list[StructField],
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` followed by what ``compute`` returns.

    ``compute`` gets the texts of a batch (None for null) and returns one
    sequence of values for each of ``fields``.  Other columns of ``docs`` are
    not read, so their names cannot clash.
    """
    keep = list(keep)
    source = docs.select(*keep, text)
    schema = StructType([source.schema[name] for name in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            results = compute(batch.column(len(keep)).to_pylist())
            made = [pa.array(values, type=arrow.field(len(keep) + i).type) for i, values in enumerate(results)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=arrow.names)

    return source.mapInArrow(run, schema)
