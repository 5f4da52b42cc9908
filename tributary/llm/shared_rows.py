"""Finding rows that have a value in common with another row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_in_company(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value of the integer ``column`` occurs twice or more.

    Rows are sorted by the value in their partition and streamed; only one row
    waits for its successor, however often a value occurs.
    """
    at = rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, False  # the last row so far, and whether it has company already
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            values = table.column(at).to_numpy()
            same = values[1:] == values[:-1]
            shared = np.append(same, False) | np.append(known, same)
            yield from table.slice(0, len(values) - 1).filter(pa.array(shared[:-1])).to_batches()
            last, known = table.slice(len(values) - 1).to_batches()[0], bool(shared[-1])
        if known:
            yield last

    return rows.repartition(column).sortWithinPartitions(column).mapInArrow(run, rows.schema)
