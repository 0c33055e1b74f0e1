"""Sums of equally long arrays over all tasks of a job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tasks that add up the arrays of all others before one task adds up theirs.
ADDERS = 32


def sum_arrays(parts: DataFrame, dtype: str) -> np.ndarray | None:
    """The sum of the arrays in the one binary column of ``parts``; nothing if there are none.

    Arrays are added in two steps, each holding one array at a time, and a single one reaches the driver.
    """
    name = parts.columns[0]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                part = np.frombuffer(value.as_buffer(), dtype=dtype)
                total = part.copy() if total is None else np.add(total, part, out=total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=[name])

    schema = f"{name} binary"
    found = parts.repartition(ADDERS).mapInArrow(add, schema).repartition(1).mapInArrow(add, schema).first()
    return None if found is None else np.frombuffer(found[0], dtype=dtype)
