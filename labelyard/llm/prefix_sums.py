"""Distributed prefix sums over groups of any size, ordered by a uniformly distributed sort key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

# Use several ranges per shuffle partition to keep the partitions balanced.
_RANGES_PER_PARTITION = 16


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_col: str,
    tiebreakers: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add each group's exclusive prefix sum of `value` as `before`, and its sum as `total`.

    Rows are ordered by `sort_col`, which must be uniform over [0, 1), and then by `tiebreakers`.
    Equal-width ranges therefore split a group of any size evenly. Each range is sorted and summed
    independently, and only one row per range is needed to compute the offsets. Range boundaries are
    not sampled, so task retries give the same sums. `group_cols` must not contain nulls, and `df`
    is read twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn(
        "range", floor(col(sort_col) * _RANGES_PER_PARTITION * n_partitions)
    )
    keys = [*group_cols, "range"]
    preceding_rows = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*group_cols)
    range_sums = bucketed.groupBy(*keys).agg(F.sum(value).alias("sum"))
    offsets = range_sums.select(
        *keys,
        F.sum("sum")
        .over(group_window.orderBy("range").rowsBetween(*preceding_rows))
        .alias("offset"),
        F.sum("sum").over(group_window).alias("total"),
    )
    range_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_col, *tiebreakers)
        .rowsBetween(*preceding_rows)
    )
    return (
        bucketed.withColumn("before", F.sum(value).over(range_window))
        .join(offsets, keys)
        .withColumn("before", zeroifnull("before") + zeroifnull("offset"))
        .drop("range", "offset")
    )
