"""Exact medians for groups of any size.

Spark's built-in ``median`` collects all of a group's values in one task. This module counts each distinct value
first, then locates the median with a running sum of the counts, sliced across tasks for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.sequences import (
    with_window_measures,
    overall_sum,
    running_sum,
)
from rosterlake.operators.skew import HotKeys


def with_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per group and non-null value, with its ``frequency``, ``last_rank`` and ``group_size``."""
    return with_window_measures(
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency")),
        keys,
        [value_col],
        {"last_rank": running_sum("frequency"), "group_size": overall_sum("frequency")},
        hot=hot_keys or HotKeys.find(df, keys),
    )


def median_of_ranked(value_col: str) -> Column:
    """Build the median aggregate over :func:`with_ranks` output: the mean of the one or two middle values."""
    midpoint_offset = 2 * F.col("last_rank") - F.col("group_size")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(value_col)))
    upper = F.min(F.when(midpoint_offset > 0, F.col(value_col)))
    return (lower + upper) / 2


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the ``median`` and ``group_size`` of each group that has a non-null value."""
    ranked = with_ranks(df, keys, value_col, hot_keys)
    return ranked.groupBy(*keys).agg(
        median_of_ranked(value_col).alias("median"),
        F.sum("frequency").alias("group_size"),
    )
