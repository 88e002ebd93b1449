"""Skew-aware window functions that avoid sorting a hot key in a single task.

Regular keys use one shuffle and a standard window. Rows of hot keys are range-partitioned into slices that are
windowed in parallel. Each slice is also aggregated to one summary row. A window over the summaries gives the
contribution of preceding and following slices, which is merged into each row. The result matches a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column
from rosterlake.operators.latest import get_latest_per_key
from rosterlake.operators.skew import HotKeys
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.scratch import materialize

SLICES_PER_TASK = 2


class OrderedWindow:
    """Window functions over the rows of each partition, sorted in ascending order."""

    def __init__(self, partition_cols: Sequence[str], order: Sequence[str]):
        self._group = Window.partitionBy(*partition_cols)
        self._order = order
        self._forward = self._group.orderBy(*order)

    def lag(self, value: Column) -> Column:
        return F.lag(value).over(self._forward)

    def lead(self, value: Column) -> Column:
        return F.lead(value).over(self._forward)

    def sum_overall(self, value: Column) -> Column:
        return F.sum(value).over(
            self._forward.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def sum_so_far(self, value: Column) -> Column:
        return F.sum(value).over(
            self._forward.rowsBetween(Window.unboundedPreceding, 0)
        )

    def sum_before(self, value: Column) -> Column:
        return F.sum(value).over(
            self._forward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def last_so_far(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(
            self._forward.rowsBetween(Window.unboundedPreceding, 0)
        )

    def last_before(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(
            self._forward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def max_before(self, value: Column) -> Column:
        return F.max(value).over(
            self._forward.rowsBetween(Window.unboundedPreceding, -1)
        )

    def max_after(self, value: Column) -> Column:
        # Spark recomputes an unbounded following frame for every row, so use a preceding frame in reverse order.
        descending_window = self._group.orderBy(*map(F.desc, self._order))
        return F.max(value).over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        value: the input expression, evaluated for each row.
        within: the window function applied within one slice, or to all rows of a regular key.
        summary: the aggregate that summarizes a slice for other slices, given the value and the sort key.
        across: the window function applied to a key's slice summaries.
        combine: merges ``within`` and ``across`` into the final value. ``across`` is null for a regular key.
    """

    value: Column
    within: Callable[[OrderedWindow, Column], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[OrderedWindow, Column], Column]
    combine: Callable[[Column, Column], Column]


WindowStep = Mapping[str, WindowMeasure]


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum a non-null value over the current row and all preceding rows."""
    return WindowMeasure(
        as_column(value),
        OrderedWindow.sum_so_far,
        _agg_sum,
        OrderedWindow.sum_before,
        _merge_sums,
    )


def row_number() -> WindowMeasure:
    """Number each key's rows, starting at 1."""
    return running_sum(F.lit(1))


def overall_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum a value over all rows of the key."""
    return WindowMeasure(
        as_column(value),
        OrderedWindow.sum_overall,
        _agg_sum,
        OrderedWindow.sum_overall,
        _prefer_across_slices,
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the previous row, or null for the first row."""
    return WindowMeasure(
        _wrap_in_struct(value),
        OrderedWindow.lag,
        F.max_by,
        OrderedWindow.lag,
        _merge_and_unwrap,
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Get the value from the next row, or null for the last row."""
    return WindowMeasure(
        _wrap_in_struct(value),
        OrderedWindow.lead,
        F.min_by,
        OrderedWindow.lead,
        _merge_and_unwrap,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the last non-null value up to and including the current row."""
    return WindowMeasure(
        as_column(value),
        OrderedWindow.last_so_far,
        _agg_last_non_null,
        OrderedWindow.last_before,
        F.coalesce,
    )


def last_non_null_before(value: ColumnOrName) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        as_column(value),
        OrderedWindow.last_before,
        _agg_last_non_null,
        OrderedWindow.last_before,
        F.coalesce,
    )


def earlier_max(value: ColumnOrName) -> WindowMeasure:
    """Get the maximum value before the current row."""
    return WindowMeasure(
        as_column(value),
        OrderedWindow.max_before,
        _agg_max,
        OrderedWindow.max_before,
        F.greatest,
    )


def later_max(value: ColumnOrName) -> WindowMeasure:
    """Get the maximum value after the current row."""
    return WindowMeasure(
        as_column(value),
        OrderedWindow.max_after,
        _agg_max,
        OrderedWindow.max_after,
        F.greatest,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: WindowStep,
    tiebreaks: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted by ``order`` ascending with nulls first.

    Args:
        steps: mappings from new column names to measures. A step may reference columns from earlier steps.
        tiebreaks: columns used to deduplicate rows with the same key and order, keeping the greatest. If omitted,
            ``order`` must be unique within each key.
        hot: precomputed hot keys, for when they can be found more cheaply than by recomputing ``df``.
    """
    hot = hot or HotKeys.find(df, keys)
    if not hot.salts:
        return _apply_unsliced_windows(df, keys, order, tiebreaks, steps)
    regular_df = _apply_unsliced_windows(
        df.filter(~hot.is_hot()), keys, order, tiebreaks, steps
    )
    return regular_df.unionByName(
        _apply_sliced_windows(df.filter(hot.is_hot()), keys, order, tiebreaks, steps)
    )


def _apply_unsliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiebreaks: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    """Apply all windows with one shuffle and one sort, using the key's hash as the first column to speed up the sort."""
    df = df.repartition(*keys).withColumn("_hash", F.hash(*keys))
    partition_cols = ["_hash", *keys]
    if tiebreaks:
        is_superseded = (
            OrderedWindow(partition_cols, [*order, *tiebreaks])
            .lead(F.struct(*order))
            .eqNullSafe(F.struct(*order))
        )
        df = (
            df.withColumn("_overruled", is_superseded)
            .filter("NOT _overruled")
            .drop("_overruled")
        )
    key_window = OrderedWindow(partition_cols, order)
    for step in steps:
        df = df.withColumns(
            {
                name: _result(measure, key_window, F.lit(None))
                for name, measure in step.items()
            }
        )
    return df.drop("_hash")


def _apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiebreaks: Sequence[str],
    steps: Sequence[WindowStep],
) -> DataFrame:
    if tiebreaks:
        df = get_latest_per_key(df, [*keys, *order], tiebreaks)
    # Range boundaries are sampled. Checkpoint the result so that a retried task sees the same slices.
    partitioned = df.repartitionByRange(
        SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession), *keys, *order
    )
    df = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_window = OrderedWindow(["_slice", *keys], order)
    summary_window = OrderedWindow(keys, ["_slice"])
    slice_id = F.struct("_slice", *keys)
    for step in steps:
        summaries = (
            measure.summary(measure.value, F.struct(*order)).alias(name)
            for name, measure in step.items()
        )
        across = F.struct(
            *(
                measure.across(summary_window, F.col(name)).alias(name)
                for name, measure in step.items()
            )
        )
        # The broadcast size is bounded: there are only a few slices per task and fewer hot keys than tasks.
        across_df = (
            df.groupBy("_slice", *keys)
            .agg(*summaries)
            .select(slice_id.alias("_id"), across.alias("_across"))
        )
        results = {
            name: _result(measure, slice_window, F.col("_across")[name])
            for name, measure in step.items()
        }
        df = (
            df.join(F.broadcast(across_df), slice_id == F.col("_id"))
            .withColumns(results)
            .drop("_id", "_across")
        )
    return df.drop("_slice")


def _result(measure: WindowMeasure, window: OrderedWindow, across: Column) -> Column:
    return measure.combine(measure.within(window, measure.value), across)


def _agg_sum(value: Column, _order: Column) -> Column:
    return F.sum(value)


def _agg_max(value: Column, _order: Column) -> Column:
    return F.max(value)


def _agg_last_non_null(value: Column, order: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), order))


def _merge_sums(within: Column, across: Column) -> Column:
    return within + F.coalesce(across, F.lit(0))


def _prefer_across_slices(within: Column, across: Column) -> Column:
    return F.coalesce(across, within)


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap the value in a struct to distinguish a null in the adjacent row from a missing adjacent row."""
    return F.struct(as_column(value).alias("value"))


def _merge_and_unwrap(within: Column, across: Column) -> Column:
    return F.coalesce(within, across)["value"]
