"""Running a per-text Python function over Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_PER_BATCH = 2_000


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], list[list]]], schema: str
) -> DataFrame:
    """Apply ``make()`` once per task, then its result to every slice of at most 2,000 rows.

    The function returns one list of values per output column.  The output is
    typed by ``schema``; empty partitions give no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                columns = work(batch.slice(start, ROWS_PER_BATCH))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)],
                    schema=target,
                )

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> Iterator[str]:
    """The column's strings one at a time, null as the empty string."""
    for value in batch.column(column):
        yield value.as_py() or ""
