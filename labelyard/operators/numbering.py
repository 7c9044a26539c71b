"""Assign consecutive global row numbers without shuffling to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from labelyard.storage.scratch import checkpoint, materialize

# Row id with the partition id in the upper bits and the offset within it in the lower 33 bits.
SLOT = "_slot"
_ROW_OFFSET_BITS = 33


def with_slots(df: DataFrame) -> DataFrame:
    """Add a unique row id as `SLOT`. The ids are only stable once the result is materialized."""
    return df.withColumn(SLOT, monotonically_increasing_id())


def number_slots(materialized_df: DataFrame, output_column: str) -> DataFrame:
    """Replace materialized `SLOT` ids with consecutive zero-based row numbers, in id order.

    `materialized_df` may be filtered, provided it retains a contiguous prefix of each partition.
    """
    partition_id = shiftright(SLOT, _ROW_OFFSET_BITS)
    row_offset = col(SLOT) % 2**_ROW_OFFSET_BITS
    # One row per write task, so this is small enough to collect and embed in the query plan.
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    preceding_counts = [row_counts.get(i, 0) for i in range(max(row_counts, default=0))]
    partition_offsets = from_json(
        lit(json.dumps([0, *accumulate(preceding_counts)])), "array<bigint>"
    )
    return materialized_df.withColumn(
        output_column, partition_offsets[partition_id] + row_offset
    ).drop(SLOT)


def number_in_order(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Return `df` sorted by `order_by` (ascending, nulls first) with zero-based row numbers."""
    # Use the row id as a tiebreaker to spread a skewed sort key over several range partitions.
    materialized_df = materialize(with_slots(df), "unsorted")
    sorted_df = materialized_df.repartitionByRange(
        *order_by, SLOT
    ).sortWithinPartitions(*order_by)
    return number_slots(checkpoint(with_slots(sorted_df)), output_column)
