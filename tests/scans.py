"""Test helper for counting the input rows a job reads."""

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame


def attach_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented each time any job reads a row."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_batch_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows_read.add(batch.num_rows)
        return batch

    return (
        df.mapInArrow(lambda batches: map(count_batch_rows, batches), df.schema),
        rows_read,
    )
