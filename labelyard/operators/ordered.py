"""Window functions for skewed groups that may be too large for one task.

`Window.partitionBy(key)` sends all rows for a key to one task, and a single job, track or upload
may account for a third of a table. `SlicedWindow` computes the same results by splitting each group
into *slices* of consecutive rows. Slices are processed independently, and only one or two rows per
slice are shuffled to a shared task to propagate results across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from labelyard.storage.scratch import materialize

# Session config: groups with at most this many rows aren't worth slicing.
LARGE_GROUP_SETTING = "spark.labelyard.largeGroupRows"
_LARGE_GROUP_ROWS = 100_000

# With distinct 32-bit positions, this gives at most 2^14 rows per slice and 2^18 slices.
_POSITION_SHIFT = 14

_SLICE = "_slice"
_RANGE = "_range"

ColumnAliases = Mapping[str, str]


def _lag_lead_specs(
    previous: ColumnAliases | None, following: ColumnAliases | None
) -> list[tuple[str, Callable, str]]:
    directions = [(lag, previous or {}), (lead, following or {})]
    return [
        (alias, shift_fn, column)
        for shift_fn, aliases in directions
        for alias, column in aliases.items()
    ]


@dataclass(frozen=True)
class WholeWindow:
    """A window partitioned by `keys` and sorted by `order` (no ties). Each group must fit in a task."""

    keys: Sequence[str | Column]
    order: Sequence[str]

    def neighbours(
        self,
        df: DataFrame,
        previous: ColumnAliases | None = None,
        following: ColumnAliases | None = None,
    ) -> DataFrame:
        """Add `lag` (`previous`) and `lead` (`following`) columns, given as {alias: source column}.

        Values are null where the group has no previous or following row.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        specs = _lag_lead_specs(previous, following)
        return df.withColumns(
            {alias: shift_fn(column).over(window) for alias, shift_fn, column in specs}
        )

    def sum_before(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """Add the running sum of `value` over the group's preceding rows (0 for the first row)."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(
            output_column, zeroifnull(F.sum(value).over(preceding_window))
        )

    def mark_repeats(
        self, df: DataFrame, output_column: str, columns: Sequence[str]
    ) -> DataFrame:
        """Flag rows whose values in `columns` duplicate an earlier row in the group."""
        window = Window.partitionBy(*self.keys, *columns).orderBy(*self.order)
        return df.withColumn(output_column, row_number().over(window) > 1)


@dataclass(frozen=True)
class SlicedWindow:
    """An equivalent of `WholeWindow` for groups of any size. Keys must not be null.

    `slicer` computes each row's slice id and must be non-decreasing in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slicer: Column

    def neighbours(
        self,
        df: DataFrame,
        previous: ColumnAliases | None = None,
        following: ColumnAliases | None = None,
    ) -> DataFrame:
        """See `WholeWindow.neighbours`."""
        slice_window = Window.partitionBy(*self.keys, self.slicer).orderBy(*self.order)
        boundary_flags = {lag: "_opens", lead: "_closes"}
        specs = _lag_lead_specs(previous, following)
        slice_columns = {
            flag: shift_fn(lit(False), 1, True).over(slice_window)
            for shift_fn, flag in boundary_flags.items()
        }
        slice_columns |= {
            alias: shift_fn(column).over(slice_window)
            for alias, shift_fn, column in specs
        }

        # The first and last rows of a group's slices share a partition; other rows stay by slice.
        interior_slice_id = when(~(col("_opens") | col("_closes")), self.slicer)
        cross_slice_window = Window.partitionBy(*self.keys, interior_slice_id).orderBy(
            *self.order
        )
        cross_slice_columns = {
            alias: when(
                col(boundary_flags[shift_fn]), shift_fn(column).over(cross_slice_window)
            ).otherwise(col(alias))
            for alias, shift_fn, column in specs
        }
        return (
            df.withColumns(slice_columns)
            .withColumns(cross_slice_columns)
            .drop(*boundary_flags.values())
        )

    def sum_before(self, df: DataFrame, output_column: str, value: Column) -> DataFrame:
        """See `WholeWindow.sum_before`. `df` is evaluated twice."""
        df = df.withColumn(_SLICE, self.slicer)
        running_sums = WholeWindow([*self.keys, _SLICE], self.order).sum_before(
            df, output_column, value
        )
        slice_totals = df.groupBy(*self.keys, _SLICE).agg(
            F.sum(value).alias(output_column)
        )
        return add_slice_offsets(
            running_sums, slice_totals, self.keys, _SLICE, output_column
        )

    def mark_repeats(
        self, df: DataFrame, output_column: str, columns: Sequence[str]
    ) -> DataFrame:
        """See `WholeWindow.mark_repeats`."""
        slice_window = WholeWindow([*self.keys, self.slicer], self.order)
        # Only the first occurrence within each slice is compared across slices.
        cross_slice_window = WholeWindow(
            [*self.keys, when(col("_near"), self.slicer)], self.order
        )
        flagged = cross_slice_window.mark_repeats(
            slice_window.mark_repeats(df, "_near", columns), output_column, columns
        )
        return flagged.withColumn(
            output_column, col(output_column) | col("_near")
        ).drop("_near")


AnyWindow = WholeWindow | SlicedWindow


def add_slice_offsets(
    df: DataFrame,
    slice_totals: DataFrame,
    keys: Sequence[str],
    slice_column: str,
    sum_column: str,
) -> DataFrame:
    """Convert `sum_column` from a per-slice to a per-group running sum and drop `slice_column`.

    `slice_totals` has one row per `keys` and `slice_column`, with the slice total in `sum_column`.
    """
    slice_keys = [*keys, slice_column]
    offsets = WholeWindow(keys, [slice_column]).sum_before(
        slice_totals, "_offset", col(sum_column)
    )
    return (
        df.join(offsets.filter("_offset != 0").drop(sum_column), slice_keys, "left")
        .withColumn(sum_column, col(sum_column) + zeroifnull("_offset"))
        .drop(slice_column, "_offset")
    )


def position_bucket(position: str | Column) -> Column:
    """Return the index of the fixed-width bucket containing `position`."""
    return shiftright(position, _POSITION_SHIFT)


def position_window(keys: Sequence[str], position: str) -> SlicedWindow:
    """Build a window ordered by an integer `position` that is unique per group, such as a frame."""
    return SlicedWindow(keys, [position], position_bucket(position))


def apply_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[AnyWindow, DataFrame], DataFrame],
    group_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply a window `transform` to each group, handling skewed keys.

    A counting pass finds the large groups. Their rows are range-partitioned in sort order, one
    slice per range, and materialized so that the sampled boundaries can't change. Other groups are
    not sliced. The number of sliced groups is capped at the shuffle partition count, since any
    further group is smaller than an average partition. `df` is evaluated several times, so it
    should be cheap to read. Pass `group_counts`, with a `count` per group, to skip the counting.
    """
    conf = df.sparkSession.conf
    group_hash = xxhash64(*keys)
    if group_counts is None:
        group_counts = df.groupBy(*keys).count()
    large_groups = (
        group_counts.select(group_hash.alias("group"), "count")
        .filter(
            col("count") > int(conf.get(LARGE_GROUP_SETTING, str(_LARGE_GROUP_ROWS)))
        )
        .orderBy(desc("count"))
        .take(int(conf.get("spark.sql.shuffle.partitions")))
    )
    if not large_groups:
        return transform(WholeWindow(keys, order_by), df)
    is_large = group_hash.isin([row.group for row in large_groups])
    partitioned = df.filter(is_large).repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        partitioned.withColumn(_RANGE, spark_partition_id()), "slices"
    )
    sliced_result = transform(
        SlicedWindow(keys, order_by, col(_RANGE)), partitioned
    ).drop(_RANGE)
    return transform(WholeWindow(keys, order_by), df.filter(~is_large)).unionByName(
        sliced_result
    )


def with_row_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each group, for groups of any size."""
    return apply_ordered_window(
        df,
        keys,
        order_by,
        lambda window, subset: window.sum_before(subset, output_column, lit(1)),
    )
