"""Apply a function to millions of small groups in batches, avoiding per-group call overhead."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def apply_to_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by the integer `key` and call `func` with batches of complete groups and their offsets.

    The caller must ensure that every group fits in a task's memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            buffer = pa.concat_batches([*carryover, batch])
            keys = buffer[key].to_numpy()
            offsets = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            carryover = [buffer.slice(offsets[-1])]
            if offsets[-1]:
                yield func(buffer.slice(0, offsets[-1]), offsets)
        for buffer in carryover:
            yield func(buffer, np.array([0, len(buffer)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
